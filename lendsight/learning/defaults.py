"""Score weight fitting, score calibration and default prediction from observed loan defaults."""

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.dates import parse_iso_date
from lendsight.functions.numbers import clamp
from lendsight.functions.scoring import TIERED, ScoreModel
from lendsight.learning.linear import LinearFit, to_feature_columns
from lendsight.risk.backtest import outcome_counts, read_labelled
from lendsight.session import pinned, scratch_folder

# Just enough L2 regularization to keep coefficients finite on a small, perfectly separable book.
_REG_PARAM = 1e-4


def fit_score_weights(labelled_df: DataFrame, model: ScoreModel = TIERED) -> DataFrame:
    """Return odds ratios from an unpenalised logistic regression of default on score components."""
    rate = F.col("interest_rate")
    factors = model.factors()
    # The rate factor has no lower bound and can overflow, so scale it down before fitting.
    rate_scale = max(abs(model.rate_weight), 1.0)
    scaled_weight = model.rate_weight / rate_scale
    features = {
        "mid_tier": (rate > model.low_rate_limit) & (rate <= model.mid_rate_limit),
        "high_tier": rate > model.mid_rate_limit,
        "term_factor": factors["term_factor"],
        "amount_factor": factors["amount_factor"],
        "rate_factor": F.least(
            F.lit(model.rate_cap / rate_scale), rate * scaled_weight
        ),
    }
    train_df = labelled_df.select(
        F.col("defaulted").alias("label"), *to_feature_columns(features)
    )
    fit = LinearFit.train(train_df, "binomial")
    scale = F.when(F.col("feature") == "rate_factor", rate_scale).otherwise(1.0)
    return fit.as_table(labelled_df.sparkSession).select(
        "feature",
        F.exp(F.col("coefficient") / scale).alias("odds_ratio"),
        F.col("observations").alias("training_loans"),
    )


def calibrate_scores(labelled_df: DataFrame) -> DataFrame:
    """Fit a default probability per score that is monotonically non-increasing in the score.

    Isotonic regression on the per-score counts (551 rows at most) equals a fit on all loans.
    """
    score_counts = pinned(
        labelled_df.groupBy("credit_risk_score").agg(*outcome_counts())
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("default_probability", F.lit(0.0))
    train_df = score_counts.withColumns(
        {
            "features": F.col("credit_risk_score").cast("double"),
            "label": F.col("defaults") / F.col("loans"),
        }
    )
    regression = IsotonicRegression(
        isotonic=False, weightCol="loans", predictionCol="default_probability"
    )
    return regression.fit(train_df).transform(train_df).drop("features", "label")


def _risk_features() -> dict[str, Column]:
    """Build rate, amount and term features, clipped to plausible ranges and discretized.

    Clipping keeps data entry errors from distorting the fit. Discretizing lets a loan book of any
    size be aggregated into a bounded table of counts before iterative fitting.
    """
    log_amount = F.rint(F.log(clamp(F.col("loan_amount"), 100.0, 1e6) / 10_000) * 8) / 8
    log_term = F.rint(F.log(clamp(F.col("loan_term"), 1, 480) / 48) * 16) / 16
    rate = F.rint(clamp(F.col("interest_rate"), 0.0, 30.0) * 4) / 4
    return {
        "rate": rate,
        "log_rate": F.log1p(rate),
        "log_amount": log_amount,
        "log_amount_squared": log_amount * log_amount,
        "log_term": log_term,
        "log_term_squared": log_term * log_term,
    }


def train_default_model(labelled_df: DataFrame) -> LinearFit:
    """Train a logistic regression of default on rate, amount and term."""
    binned_df = labelled_df.groupBy(to_feature_columns(_risk_features())).agg(
        F.avg("defaulted").alias("label"), F.count("*").alias("count")
    )
    return LinearFit.train(binned_df, "binomial", _REG_PARAM)


def with_default_probability(book: DataFrame, model: LinearFit) -> DataFrame:
    """Add ``default_probability`` using a model from ``train_default_model``."""
    log_odds = model.predictor(_risk_features())
    return book.withColumn("default_probability", 1 / (1 + F.exp(-log_odds)))


def score_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weights for the tiered score's components; an odds ratio above 1 means riskier."""
    return fit_score_weights(read_labelled(spark, data_dir))


def score_default_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calibration table that maps scores to default probabilities."""
    return calibrate_scores(read_labelled(spark, data_dir))


def default_probability_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on the labelled loans issued before a cutoff, save the model and score all others."""
    is_before_cutoff = F.coalesce(
        parse_iso_date(F.col("issue_date")) < cutoff, F.lit(False)
    )
    # Keep only the labels eligible for training, and materialize so that the join runs once.
    loans = pinned(
        read_labelled(spark, data_dir, "left").select(
            *(
                "loan_id",
                "loan_amount",
                "interest_rate",
                "loan_term",
                "credit_risk_score",
            ),
            F.when(is_before_cutoff, F.col("defaulted")).alias("defaulted"),
        )
    )
    is_training = F.col("defaulted").isNotNull()

    model_dir = scratch_folder(spark, "default-model")
    train_default_model(loans.filter(is_training)).save(spark, model_dir)
    scored_df = with_default_probability(
        loans.filter(~is_training), LinearFit.load(spark, model_dir)
    )
    return scored_df.select("loan_id", "credit_risk_score", "default_probability")
