"""Backtest credit scores against observed defaults.

After a single join with the outcomes, every metric is computed from counts per score or loan age,
so exact curves and ranks need no loan-level sort or pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import year_label
from lendsight.functions.scoring import BUILTIN_MODELS
from lendsight.operators.rollup import sum_columns
from lendsight.operators.scoring import read_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned
from lendsight.sources.tables import read_table

ALL_YEARS = "ALL"

_BUCKET_WIDTH = 25


def with_outcomes(
    book: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join loans to their known outcomes. ``how="left"`` keeps unlabelled loans, with nulls."""
    return salted_lookup_join(
        book, outcomes.filter(F.col("defaulted").isin(0, 1)), "loan_id", how
    )


def read_labelled(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Read the loan book and join it to the loan outcomes. See ``with_outcomes``."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return with_outcomes(read_book(spark, data_dir), outcomes, how)


def outcome_counts() -> list[Column]:
    """Return aggregates that count the labelled ``loans`` and the ``defaults`` among them."""
    defaulted = F.col("defaulted")
    return [
        F.count(defaulted).alias("loans"),
        F.count_if(defaulted == 1).alias("defaults"),
    ]


def _score_bucket() -> Column:
    score = F.col("credit_risk_score")
    return (score - score % _BUCKET_WIDTH).alias("score_from")


def compute_bucket_default_rates(labelled: DataFrame) -> DataFrame:
    """Compute default rates and the cumulative share of defaults per 25-point score bucket."""
    amount = F.col("loan_amount")
    defaults = F.col("defaults")
    buckets = labelled.groupBy(_score_bucket()).agg(
        *outcome_counts(),
        F.avg("defaulted").alias("default_rate"),
        (F.sum(amount * F.col("defaulted")) / F.sum(amount)).alias(
            "amount_default_rate"
        ),
    )
    # An unpartitioned window is safe here: there are at most 23 buckets.
    by_score = Window.orderBy("score_from")
    full_window = by_score.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capture_rate = F.try_divide(
        F.sum(defaults).over(by_score), F.sum(defaults).over(full_window)
    )
    return buckets.withColumn("defaults_caught", capture_rate)


def measure_discrimination(labelled: DataFrame) -> DataFrame:
    """Compute exact AUC and Kolmogorov-Smirnov distance per built-in model, by year and overall."""
    scores = [
        F.struct(F.lit(name).alias("model"), model.score().alias("score"))
        for name, model in BUILTIN_MODELS.items()
    ]
    histogram = (
        labelled.withColumn("issue_year", year_label(F.col("issue_date")))
        .select("issue_year", "defaulted", F.inline(F.array(*scores)))
        .groupBy("model", "issue_year", "score")
        .agg(*outcome_counts())
        .withColumn("issue_year", F.explode(F.array("issue_year", F.lit(ALL_YEARS))))
        .groupBy("model", "issue_year", "score")
        .agg(*sum_columns(["loans", "defaults"]))
    )
    group_window = Window.partitionBy("model", "issue_year")
    by_score = group_window.orderBy("score")
    bad = F.col("defaults")
    good = F.col("loans") - F.col("defaults")

    def share(part: Column, counts: Column) -> Column:
        return F.try_divide(part, F.sum(counts).over(group_window))

    cumulative_bad = F.sum(bad).over(by_score)
    cumulative_good = F.sum(good).over(by_score)
    return (
        histogram.withColumns(
            {
                "auc": share(good, good) * share(cumulative_bad - bad / 2, bad),
                "ks": F.abs(share(cumulative_bad, bad) - share(cumulative_good, good)),
            }
        )
        .groupBy("model", "issue_year")
        .agg(*sum_columns(["loans", "defaults", "auc"]), F.max("ks").alias("ks"))
    )


def estimate_default_curves(labelled: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier cumulative default by band and age. Loans are at risk while observed."""
    counts_by_age = (
        labelled.filter(F.col("months_observed") >= 1)
        .groupBy(
            "risk_category", F.col("months_observed").cast("bigint").alias("age_months")
        )
        .agg(*outcome_counts())
    )
    # Each window partition has one row per month of age, regardless of the number of loans.
    band_window = Window.partitionBy("risk_category")
    at_risk = F.sum("loans").over(band_window.orderBy(F.desc("age_months")))
    hazard = F.col("defaults") / F.col("at_risk")
    log_survival = F.sum(F.log1p(-hazard)).over(band_window.orderBy("age_months"))
    # The logarithm is undefined for a hazard of 1, which can only occur at a band's maximum age.
    cumulative = F.when(hazard == 1, 1.0).otherwise(F.abs(F.expm1(log_survival)))
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "risk_category",
        "age_months",
        "at_risk",
        "defaults",
        cumulative.alias("cumulative_default"),
    )


def estimate_expected_defaults(loans: DataFrame) -> DataFrame:
    """Estimate each customer's expected defaulted principal on loans without a known outcome.

    ``loans`` holds labelled and unlabelled loans. Each open loan uses the default rate of its
    score bucket, falling back to the overall rate if the bucket has no labelled loans.
    """
    bucketed = pinned(
        loans.select("customer_id", "loan_amount", "defaulted", _score_bucket())
    )
    # An unpartitioned window is safe here: there are at most 23 buckets.
    full_window = Window.partitionBy()
    rate = F.coalesce(
        F.try_divide("defaults", "loans"),
        F.try_divide(
            F.sum("defaults").over(full_window), F.sum("loans").over(full_window)
        ),
        F.lit(0.0),
    )
    rates = (
        bucketed.groupBy("score_from").agg(*outcome_counts()).withColumn("rate", rate)
    )
    return (
        bucketed.filter(F.col("defaulted").isNull())
        .join(F.broadcast(rates), "score_from")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_loans"),
            F.sum("loan_amount").alias("open_amount"),
            F.sum(F.col("loan_amount") * F.col("rate")).alias(
                "expected_default_amount"
            ),
        )
    )


def default_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed default rates per score bucket and the capture rate at each cut-off."""
    return compute_bucket_default_rates(read_labelled(spark, data_dir))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the tiered and flat scores separate defaulted from non-defaulted loans."""
    return measure_discrimination(read_labelled(spark, data_dir))


def default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative default by loan age and risk category, censoring repaid or active loans."""
    return estimate_default_curves(read_labelled(spark, data_dir))


def expected_default_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's expected default amount, using outcomes of similarly scored loans."""
    return estimate_expected_defaults(read_labelled(spark, data_dir, "left"))
