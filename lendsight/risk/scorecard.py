"""Credit scorecard binning, with weight of evidence and information value for each feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.numbers import integer_divide
from lendsight.operators.ordering import OrderedRows
from lendsight.operators.rollup import sum_columns
from lendsight.risk.backtest import outcome_counts, read_labelled

FEATURES = ("loan_amount", "interest_rate", "loan_term", "monthly_payment")

# Smooths the good and bad counts, so a bin without defaults has a finite weight of evidence.
_BIN_PRIOR = 0.5


def bin_features(
    labelled: DataFrame, features: Sequence[str] = FEATURES, num_bins: int = 10
) -> DataFrame:
    """Compute equal-frequency bins and their weight of evidence, which is positive for safer loans.

    Bin edges are exact and tied values share a bin, so bin numbers can have gaps. Loans are
    counted per value first, and the running count over the values is distributed across tasks.
    """
    values = labelled.select(
        "defaulted", *(F.col(name).cast("double") for name in features)
    )
    levels = values.unpivot("defaulted", list(features), "feature", "value")
    levels = levels.groupBy("feature", "value").agg(*outcome_counts())
    ordered = OrderedRows.overall(levels, ["value"], within=["feature"])
    [total] = (
        ordered.rows.filter(F.col("feature") == features[0]).agg(F.sum("loans")).first()
    )

    rank = F.col("reached") - F.col("loans")
    bad = F.col("defaults") + _BIN_PRIOR
    good = F.col("loans") - F.col("defaults") + _BIN_PRIOR
    feature_window = Window.partitionBy("feature")
    bad_share, good_share = (
        count / F.sum(count).over(feature_window) for count in (bad, good)
    )
    return (
        ordered.with_running_sums({"reached": F.col("loans")})
        .rows.groupBy(
            "feature", (1 + integer_divide(num_bins * rank, total or 1)).alias("bin")
        )
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *sum_columns(["loans", "defaults"]),
        )
        .withColumn("weight_of_evidence", F.log(good_share / bad_share))
        .withColumn(
            "information", (good_share - bad_share) * F.col("weight_of_evidence")
        )
        .withColumn("information_value", F.sum("information").over(feature_window))
        .drop("information")
    )


def scorecard_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decile bins of amount, rate, term and payment, with their weight of evidence."""
    return bin_features(read_labelled(spark, data_dir))
