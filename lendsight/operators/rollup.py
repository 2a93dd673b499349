"""Aggregate scored loans into customer records and the portfolio report.

Customer records are derived from sums. These are partially aggregated before the shuffle, so even
a dealer with a third of all loans produces one row per task. Stored sums can also be updated
incrementally by adding or retracting contributions.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales, scale_of, to_fixed_point_weight
from lendsight.functions.reuse import built_once
from lendsight.functions.scoring import BANDS, risk_band, apply_weight
from lendsight.operators.portions import SkewAwareAggregator
from lendsight.operators.scoring import read_book

# Collateral is not recorded; its value is assumed to be this multiple of the principal.
COLLATERAL_COVERAGE_RATIO = 1.25

BOOK_DATE = datetime(2025, 3, 1, tzinfo=UTC)

# Memory per customer key and per exact sum, across the partial and final aggregates combined.
_KEY_BYTES, _SUM_BYTES = 160, 64

MONEY_SUMS = ("total_loans", "total_repayments", "total_monthly_payment")
BAND_COUNTS = ("low_risk_loans", "medium_risk_loans", "high_risk_loans")
UNSCALED_SUMS = ("loans", *MONEY_SUMS, *BAND_COUNTS)
SCALED_SUMS = ("weight", "weighted_score")
ALL_SUMS = (*UNSCALED_SUMS, *SCALED_SUMS)

CUSTOMER_COLUMNS = (
    "customer_id",
    *MONEY_SUMS,
    "avg_risk_score",
    "overall_risk_category",
    *BAND_COUNTS,
)
CUSTOMERS_SCHEMA = (
    "customer_id string, total_loans double, total_repayments double, "
    "total_monthly_payment double, avg_risk_score bigint, overall_risk_category string, "
    "low_risk_loans bigint, medium_risk_loans bigint, high_risk_loans bigint"
)
CUSTOMER_RECORDS_SCHEMA = (
    f"{CUSTOMERS_SCHEMA}, debt_service_ratio double, loan_to_value_ratio double, "
    "processing_timestamp timestamp"
)
EXACT_SUMS_SCHEMA = (
    "loans bigint, scale int, weight decimal(38,0), weighted_score decimal(38,0)"
)
CUSTOMER_SUMS_SCHEMA = (
    f"customer_id string, {EXACT_SUMS_SCHEMA}, total_loans double, total_repayments double, "
    "total_monthly_payment double, low_risk_loans bigint, medium_risk_loans bigint, "
    "high_risk_loans bigint"
)


def with_contributions(book: DataFrame, columns: Sequence[str] = ALL_SUMS) -> DataFrame:
    """Add each scored loan's contribution to the sums named in ``columns``, using the same names.

    ``weight`` is the loan amount in millionths and ``weighted_score`` is the weight times the
    score. Both are expressed at the scale given by the added ``scale`` column.
    """
    contributions = _contribution_expressions()
    return book.withColumns({name: contributions[name] for name in ("scale", *columns)})


@built_once
def _contribution_expressions() -> dict[str, Column]:
    weight = to_fixed_point_weight(F.col("loan_amount"))
    band_indicators = [
        (F.col("risk_category") == band).cast("bigint") for band in BANDS
    ]
    return {
        "loans": F.lit(1).cast("bigint"),
        "total_loans": F.col("loan_amount"),
        "total_repayments": F.col("total_repayment"),
        "total_monthly_payment": F.col("monthly_payment"),
        "scale": scale_of(F.col("loan_amount")),
        "weight": weight,
        "weighted_score": apply_weight(F.col("credit_risk_score"), weight),
        **dict(zip(BAND_COUNTS, band_indicators)),
    }


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in columns]


def negate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Negate the given columns so that summing the rows retracts their contributions."""
    return df.withColumns({name: -F.col(name) for name in columns})


def with_risk_rating(totals: DataFrame, scales: Scales) -> DataFrame:
    """Add the amount-weighted ``avg_risk_score`` and its risk band to aggregated totals."""
    score, category = _risk_rating_expressions(scales)
    return totals.withColumn("avg_risk_score", score).withColumn(
        "overall_risk_category", category
    )


@built_once
def _risk_rating_expressions(scales: Scales) -> tuple[Column, Column]:
    score = scales.mean_score(F.col("weighted_score"), F.col("weight"))
    return score, risk_band(F.col("avg_risk_score"))


def exact_totals(scales: Scales) -> list[Column]:
    """Return expressions that sum ``SCALED_SUMS`` across all scales, keeping the column names."""
    return [scales.sum(name).alias(name) for name in SCALED_SUMS]


def aggregate_customers(book: DataFrame, scales: Scales | None = None) -> DataFrame:
    """Return one row per customer with ``ALL_SUMS``, score and category. Unused columns are pruned.

    ``exact_total`` is the principal without accumulated rounding error. Sorting by
    ``exposure_order`` puts the largest first and distinguishes totals beyond double precision.
    """
    scales = scales or Scales.of_amounts(book)
    per_customer = with_contributions(book).groupBy("customer_id")
    totals = per_customer.agg(*sum_columns(UNSCALED_SUMS), *exact_totals(scales))
    weight = F.col("weight")
    return with_risk_rating(totals, scales).withColumns(
        {
            "exact_total": scales.amount(weight),
            "exposure_order": scales.sort_key(weight),
        }
    )


def compute_partial_sums(
    df: DataFrame, columns: Sequence[str] = ALL_SUMS, *extra_aggs: Column
) -> DataFrame:
    """Sum contributions or existing partial sums by customer and scale, the grain used for storage.

    Each customer gets one row, except for those with an amount above 6e18.
    """
    return df.groupBy("customer_id", "scale").agg(*sum_columns(columns), *extra_aggs)


def finalise_customer_sums(
    partial_sums: DataFrame, *extra_aggs: Column, scales: Scales | None = None
) -> DataFrame:
    """Merge stored ``compute_partial_sums`` output into one row per customer with score and category."""
    scales = scales or Scales.of(partial_sums)
    if scales.larger:
        unscaled_cols = [name for name in UNSCALED_SUMS if name in partial_sums.columns]
        partial_sums = partial_sums.groupBy("customer_id").agg(
            *sum_columns(unscaled_cols), *exact_totals(scales), *extra_aggs
        )
    return with_risk_rating(partial_sums, scales)


def aggregate_customer_scores(
    book: DataFrame,
    scores: Mapping[str, Column],
    *extra_aggs: Column,
    scales: Scales | None = None,
    portions: SkewAwareAggregator | None = None,
) -> DataFrame:
    """Return one row per customer with the amount-weighted mean of each loan score in ``scores``.

    ``extra_aggs`` can reference the loan scores by name. Multiple rollups of the same book can
    reuse ``scales`` and ``portions``, an aggregator keyed by customer.
    """
    scales, weight = scales or Scales.of_amounts(book), F.col("weight")
    aggregates = [
        scales.sum(weight).alias("weight"),
        *(scales.sum(apply_weight(F.col(name), weight)).alias(name) for name in scores),
        *extra_aggs,
    ]

    def aggregate_by_customer(loans: DataFrame) -> DataFrame:
        scored = with_contributions(loans, ["weight"]).withColumns(scores)
        return scored.groupBy("customer_id").agg(*aggregates)

    bytes_per_row = _KEY_BYTES + _SUM_BYTES * len(aggregates) * (1 + len(scales.larger))
    totals = (portions or SkewAwareAggregator(book, "customer_id")).summarised(
        aggregate_by_customer, bytes_per_row
    )
    mean_scores = {name: scales.mean_score(F.col(name), weight) for name in scores}
    return totals.withColumns(mean_scores).drop("weight")


def to_customer_records(
    customers: DataFrame,
    as_of: datetime | None = None,
    coverage_ratio: float = COLLATERAL_COVERAGE_RATIO,
) -> DataFrame:
    """Return the twelve-column customer records, timestamped with ``as_of`` (default: now)."""
    principal = F.col("total_loans")
    return customers.select(
        *CUSTOMER_COLUMNS,
        (F.col("total_monthly_payment") * 12 / principal).alias("debt_service_ratio"),
        (principal / (principal * coverage_ratio)).alias("loan_to_value_ratio"),
        F.lit((as_of or datetime.now(UTC)).replace(microsecond=0)).alias(
            "processing_timestamp"
        ),
    )


def build_customer_records(
    book: DataFrame,
    as_of: datetime | None = None,
    coverage_ratio: float = COLLATERAL_COVERAGE_RATIO,
) -> DataFrame:
    """Aggregate scored loans into customer records."""
    return to_customer_records(aggregate_customers(book), as_of, coverage_ratio)


def summarise_categories(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Return the customer count and mean total borrowing by ``group_cols`` and risk category."""
    return customers.groupBy(*group_cols, "overall_risk_category").agg(
        F.count("*").alias("count"), F.avg("total_loans").alias("avg_loan_amount")
    )


def category_report(customers: DataFrame) -> DataFrame:
    """Return the ``summarise_categories`` result sorted by customer count, descending."""
    return summarise_categories(customers).orderBy(
        F.desc("count"), "overall_risk_category"
    )


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan book's customer records, timestamped with ``BOOK_DATE`` for reproducibility."""
    return build_customer_records(read_book(spark, data_dir), BOOK_DATE)
