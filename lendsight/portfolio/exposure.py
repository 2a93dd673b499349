"""Distribution of principal across customers. All ranks and quantiles are exact.

The ``customers`` argument is the output of ``aggregate_customers``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.numbers import integer_divide
from lendsight.operators.ordering import OrderedRows, rank_descending
from lendsight.operators.rollup import aggregate_customers
from lendsight.operators.scoring import read_book
from lendsight.session import pinned

ALL_CATEGORIES = "ALL"

_CATEGORY = "overall_risk_category"


def _compute_exact_exposures(customers: DataFrame) -> DataFrame:
    total = F.col("exact_total").alias("total_loans")
    return pinned(
        customers.select(
            _CATEGORY, "customer_id", total, "exposure_order", "avg_risk_score"
        )
    )


def rank_top_exposures(customers: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each category's ``top_n`` customers by principal, with their share of its total."""
    exposures = _compute_exact_exposures(customers)
    category_totals = exposures.groupBy(_CATEGORY).agg(
        F.sum("total_loans").alias("category_total")
    )
    # Spark pushes the limit down, so each task shuffles at most top_n rows per category.
    rank_window = Window.partitionBy(_CATEGORY).orderBy("exposure_order", "customer_id")
    return (
        exposures.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(F.broadcast(category_totals), _CATEGORY)
        .select(
            _CATEGORY,
            F.col("place").cast("bigint"),
            "customer_id",
            "total_loans",
            "avg_risk_score",
            F.try_divide("total_loans", "category_total").alias("category_share"),
        )
    )


def _rank_exposures_ascending(exposures: DataFrame) -> DataFrame:
    """Add each row's 1-based ``position`` within its category, and the category's size and total."""
    ordered = OrderedRows.overall(
        exposures, ["total_loans", "tie_breaker"], within=[_CATEGORY]
    )
    category_totals = exposures.groupBy(_CATEGORY).agg(
        F.count("*").alias("customers"), F.sum("total_loans").alias("category_total")
    )
    ranked = ordered.with_running_sums({"position": F.lit(1)}).rows
    return ranked.join(F.broadcast(category_totals), _CATEGORY)


def _materialize_exposures(customers: DataFrame) -> DataFrame:
    # The tie breaker avoids skew by letting rows with equal totals span partitions.
    tie_breaker = F.hash("customer_id").alias("tie_breaker")
    return pinned(customers.select(_CATEGORY, "total_loans", tie_breaker))


def measure_concentration(customers: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, Gini coefficient and top 1% share, per category and overall."""
    groups = F.explode(F.array(_CATEGORY, F.lit(ALL_CATEGORIES)))
    ranked = _rank_exposures_ascending(
        _materialize_exposures(customers).withColumn(_CATEGORY, groups)
    )
    position = F.col("position")
    size = F.col("customers")
    share = F.col("total_loans") / F.col("category_total")
    is_top_percent = position > size - integer_divide(size + 99, 100)
    return ranked.groupBy(_CATEGORY).agg(
        F.count("*").alias("customers"),
        F.sum("total_loans").alias("total_loans"),
        F.sum(share * share).alias("hhi"),
        F.sum((2 * position - size - 1) * share / size).alias("gini"),
        F.sum(F.when(is_top_percent, share)).alias("top_percent_share"),
    )


def exact_quantiles(
    customers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute linearly interpolated quantiles of customer totals per category.

    Spark's built-in exact percentile would collect each category's values in a single task.
    """
    index = F.col("position") - 1
    total = F.col("total_loans")

    def interpolate_quantile(percentile: int) -> Column:
        target_index = (F.col("customers") - 1) * (percentile / 100)
        weight = 1 - F.abs(index - target_index)
        return F.sum(F.when(weight > 0, weight * total)).alias(f"p{percentile}")

    return (
        _rank_exposures_ascending(_materialize_exposures(customers))
        .groupBy(_CATEGORY)
        .agg(
            F.count("*").alias("customers"),
            *map(interpolate_quantile, percentiles),
            F.max(total).alias("largest"),
        )
    )


def rank_customers(customers: DataFrame) -> DataFrame:
    """Compute each customer's rank and cumulative share by principal, and their score percentile."""
    total = F.col("total_loans")
    exposures = _compute_exact_exposures(customers)
    # There are at most 552 distinct scores, so the unpartitioned windows and the broadcast are tiny.
    running_window = Window.orderBy("avg_risk_score")
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = F.sum("customers").over(running_window) / F.sum("customers").over(
        global_window
    )
    score_percentiles = (
        exposures.groupBy("avg_risk_score")
        .agg(F.count("*").alias("customers"), F.sum(total).alias("principal"))
        .select(
            "avg_risk_score",
            percentile.alias("score_percentile"),
            F.sum("principal").over(global_window).alias("book_total"),
        )
    )
    cumulative_share = F.try_divide(F.least("from_top", "book_total"), "book_total")
    return (
        rank_descending(exposures, "total_loans", "exposure_order")
        .join(F.broadcast(score_percentiles), "avg_risk_score")
        .select(
            "customer_id",
            total,
            F.col("rank").alias("exposure_rank"),
            cumulative_share.alias("cumulative_share"),
            "score_percentile",
        )
    )


def top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by principal in each risk category."""
    return rank_top_exposures(aggregate_customers(read_book(spark, data_dir)))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concentration metrics for principal across customers."""
    return measure_concentration(aggregate_customers(read_book(spark, data_dir)))


def category_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of customer totals, which unlike the mean are not skewed by a few dealers."""
    return exact_quantiles(aggregate_customers(read_book(spark, data_dir)))


def customer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exposure rank and score percentile across the whole book."""
    return rank_customers(aggregate_customers(read_book(spark, data_dir)))
