"""Expected interest rate model, used to detect mispriced loans and impute missing rates."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.dates import parse_iso_date
from lendsight.functions.loans import customer_key
from lendsight.functions.numbers import clamp, is_finite
from lendsight.learning.linear import LinearFit, to_feature_columns
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned
from lendsight.sources.tables import read_table

_MAX_RATE = 100.0

# Smoothing prior: a customer's history nears full weight once its loan count is well above this.
_PRIOR_LOANS = 0.25

# Knots of the piecewise-linear loan amount effect.
_AMOUNT_KNOTS = (2_000, 5_000, 10_000, 25_000, 50_000)

# Dates more than this many years from the cutoff are treated as placeholders.
_TREND_YEARS = 10

_REG_PARAM = 1e-4


def with_expected_rate(loans: DataFrame, cutoff: date) -> DataFrame:
    """Train on priced loans issued before ``cutoff`` and return the rest with ``expected_rate``.

    The model is linear in the log rate. It combines the customer's rates before the cutoff with
    the effects of loan amount and term, plus a time trend.
    Loans need a finite, positive amount and a nonzero term; non-finite rates become null.
    """
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    is_training = F.coalesce(rate.isNotNull() & (F.col("years") < 0), F.lit(False))
    valid_df = loans.filter(
        (amount > 0) & is_finite(amount) & (F.col("loan_term") != 0)
    ).withColumns(
        {
            "customer_id": customer_key(),
            "interest_rate": F.when(is_finite(rate), rate),
            "years": F.datediff(parse_iso_date(F.col("issue_date")), F.lit(cutoff))
            / 365.25,
        }
    )
    label = F.col("label")
    valid_df = valid_df.withColumn(
        "label", F.when(is_training, F.log1p(clamp(rate, 0.0, _MAX_RATE)))
    )
    customer_stats = pinned(
        valid_df.groupBy("customer_id").agg(
            F.count("*").alias("all_loans"),
            F.count(label).alias("known_loans"),
            F.coalesce(F.sum(label), F.lit(0.0)).alias("known_sum"),
        )
    )

    def with_customer_stats(df: DataFrame) -> DataFrame:
        return salted_lookup_join(df, customer_stats, "customer_id", sizes="all_loans")

    # Leave-one-out encoding: exclude each loan from its own customer's stats, as at inference.
    loo_features = _build_features(F.col("known_loans") - 1, F.col("known_sum") - label)
    train_df = with_customer_stats(valid_df.filter(is_training)).select(
        label, *to_feature_columns(loo_features)
    )
    model = LinearFit.train(train_df, "gaussian", _REG_PARAM)

    log_rate = model.predictor(
        _build_features(F.col("known_loans"), F.col("known_sum"))
    )
    expected_rate = F.rint(clamp(F.expm1(log_rate), 0.0, _MAX_RATE) * 100) / 100
    inference_df = with_customer_stats(valid_df.filter(~is_training))
    return inference_df.select(*loans.columns, expected_rate.alias("expected_rate"))


def _build_features(label_count: Column, label_sum: Column) -> dict[str, Column]:
    prior_weight = _PRIOR_LOANS / (label_count + _PRIOR_LOANS)
    log_amount = F.log(clamp(F.col("loan_amount"), 100.0, 250_000.0))
    years = F.col("years")
    hinge_features = {
        f"log_amount_over_{knot}": prior_weight
        * F.greatest(log_amount - math.log(knot), F.lit(0.0))
        for knot in _AMOUNT_KNOTS
    }
    return {
        "customer_level": label_sum / (label_count + _PRIOR_LOANS),
        "novelty": prior_weight,
        "log_amount": prior_weight * (log_amount - math.log(10_000)),
        **hinge_features,
        "log_term": F.log(clamp(F.col("loan_term"), 1, 480)),
        "trend": F.when(F.abs(years) <= _TREND_YEARS, years).otherwise(0.0),
    }


def expected_rate_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the quoted and expected rate of each valid loan outside the training set."""
    predictions = with_expected_rate(read_table(spark, data_dir, "loans"), cutoff)
    return predictions.select("loan_id", "interest_rate", "expected_rate")
