"""Approximate metrics from fixed-size sketches, where exact results would require a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendsight.functions.dates import month_index
from lendsight.operators.scoring import filter_valid_issue_dates, read_book
from lendsight.session import scratch_folder
from lendsight.sources.files import replacing

MONTH_SUMMARIES_SCHEMA = "issue_month date, loans bigint, borrower_sketch binary"

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_MEASURE_COLUMNS = ("loan_amount", "interest_rate", "monthly_payment")


def store_month_summaries(book: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with each issue month's loan count and HyperLogLog sketch of borrowers."""
    # The sketch ignores empty strings, so hash the IDs to count the empty ID as a customer too.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    by_month = filter_valid_issue_dates(book).groupBy(
        F.trunc("issue_day", "month").alias("issue_month")
    )
    summaries = by_month.agg(
        F.count("*").alias("loans"), sketch.alias("borrower_sketch")
    )
    with replacing(summaries, folder, "month-summaries") as writer:
        writer.parquet(folder)


def estimate_borrowers(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct borrowers from the sketches alone."""

    def estimate_distinct(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("borrower_sketch").over(window))

    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy(month_index(F.col("issue_month")))
    return summaries.select(
        "issue_month",
        "loans",
        F.hll_sketch_estimate("borrower_sketch").alias("borrowers"),
        estimate_distinct(month_window.rangeBetween(-11, 0)).alias("borrowers_12m"),
        estimate_distinct(month_window).alias("borrowers_to_date"),
    )


def estimate_quantiles(
    book: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of amount, rate and monthly payment per loan band in a single pass."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
        for name in _MEASURE_COLUMNS
    ]
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        book.groupBy("risk_category")
        .agg(F.count("*").alias("loans"), *sketches)
        .unpivot(
            ["risk_category", "loans"], list(_MEASURE_COLUMNS), "measure", "estimates"
        )
        .select("*", F.explode(estimates).alias("percentile", "estimate"))
        .select("risk_category", "measure", "percentile", "loans", "estimate")
    )


def find_heavy_borrowers(book: DataFrame, share_threshold: float = 0.005) -> DataFrame:
    """Find customers with more than ``share_threshold`` of all loans, without shuffling all customers.

    ``freqItems`` returns at most ``2 / share_threshold`` candidates, with no false negatives.
    A second pass counts each candidate's loans and groups all other customers under a null key.
    """
    candidates = book.freqItems(["customer_id"], share_threshold / 2).first()[0]
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    return (
        book.groupBy(candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("estimated_loans"))
        .withColumn("all_loans", F.sum("estimated_loans").over(Window.partitionBy()))
        .filter(F.col("customer_id").isNotNull())
        .filter(F.col("estimated_loans") > F.col("all_loans") * share_threshold)
    )


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, trailing 12-month and cumulative borrower estimates from stored sketches."""
    folder = scratch_folder(spark, "month-summaries")
    store_month_summaries(read_book(spark, data_dir), folder)
    return estimate_borrowers(spark.read.schema(MONTH_SUMMARIES_SCHEMA).parquet(folder))


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of amounts, rates and monthly payments per risk category."""
    return estimate_quantiles(read_book(spark, data_dir))


def approx_heavy_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who each hold more than 0.5% of all loans."""
    return find_heavy_borrowers(read_book(spark, data_dir))
