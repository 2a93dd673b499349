"""Portfolio composition by year, category and term, by month, and by borrower profile."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import month_index, year_label
from lendsight.functions.scoring import BANDS
from lendsight.operators.rollup import sum_columns, with_contributions
from lendsight.operators.scoring import filter_valid_issue_dates, read_book
from lendsight.session import pinned
from lendsight.sources.tables import iter_pages, create_local_df, read_table

ROLLUP_LABEL = "ALL"

_PROFILE_RANGES_TYPE = (
    "array<struct<profile: string, min_loan: double, max_loan: double, "
    "min_interest: double, max_interest: double>>"
)

_DIMENSIONS = ("issue_year", "risk_category", "loan_term")


def build_cube(book: DataFrame) -> DataFrame:
    """Build a cube of loans, borrowers, principal and weighted rate by year, category and term."""
    amount = F.col("loan_amount")
    loans = book.withColumn("issue_year", year_label(F.col("issue_date")))
    volumes = (
        loans.groupBy(*_DIMENSIONS)
        .agg(
            F.count("*").alias("loans"),
            F.sum(amount).alias("total_loans"),
            F.sum(amount * F.col("interest_rate")).alias("rate_volume"),
        )
        .cube(*_DIMENSIONS)
        .agg(*sum_columns(["loans", "total_loans", "rate_volume"]))
    )
    labels = [
        F.coalesce(F.col(x).cast("string"), F.lit(ROLLUP_LABEL)).alias(x)
        for x in _DIMENSIONS
    ]
    return (
        volumes.unionByName(_count_borrowers(loans), allowMissingColumns=True)
        .groupBy(labels)
        .agg(
            *sum_columns(["loans", "customers", "total_loans"]),
            (F.sum("rate_volume") / F.sum("total_loans")).alias("weighted_rate"),
        )
    )


def _count_borrowers(loans: DataFrame) -> DataFrame:
    """Compute the exact distinct customer count for each cell of the cube.

    A distinct count inside a cube shuffles every row eight times. Instead, each customer's bands are
    encoded as a bitmask, and each coarser grouping set is rolled up from a pre-aggregated finer one.
    """

    def merge_masks(df: DataFrame, *dimensions: str) -> DataFrame:
        return df.groupBy("customer_id", *dimensions).agg(
            F.bit_or("bands").alias("bands")
        )

    band_bits = {band: 1 << index for index, band in enumerate(BANDS)}
    band_mask = F.coalesce(
        *(F.when(F.col("risk_category") == band, band_bits[band]) for band in BANDS)
    )
    by_year_term = merge_masks(
        loans.withColumn("bands", band_mask), "issue_year", "loan_term"
    )
    by_year = merge_masks(by_year_term, "issue_year")
    band_labels = [
        F.when(F.col("bands").bitwiseAND(band_bits[band]) != 0, band) for band in BANDS
    ]
    return (
        by_year_term.unionByName(by_year, allowMissingColumns=True)
        .unionByName(merge_masks(by_year_term, "loan_term"), allowMissingColumns=True)
        .unionByName(merge_masks(by_year), allowMissingColumns=True)
        .groupBy("issue_year", "loan_term", "bands")
        .count()
        .withColumn(
            "risk_category",
            F.explode(F.array_compact(F.array(*band_labels, F.lit(ROLLUP_LABEL)))),
        )
        .groupBy(*_DIMENSIONS)
        .agg(F.sum("count").alias("customers"))
    )


def compute_monthly_trends(book: DataFrame) -> DataFrame:
    """Compute monthly originations per band, with share, trailing 12 months and year-on-year ratio."""
    total = F.col("total_loans")
    monthly_totals = (
        with_contributions(filter_valid_issue_dates(book))
        .groupBy(F.trunc("issue_day", "month").alias("issue_month"), "risk_category")
        .agg(*sum_columns(["loans", "total_loans"]))
    )
    band_window = Window.partitionBy("risk_category").orderBy(
        month_index(F.col("issue_month"))
    )
    return monthly_totals.withColumns(
        {
            "month_share": total / F.sum(total).over(Window.partitionBy("issue_month")),
            "trailing_12m": F.sum(total).over(band_window.rangeBetween(-11, 0)),
            "year_on_year": total
            / F.sum(total).over(band_window.rangeBetween(-12, -12)),
        }
    )


def with_matching_profiles(loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``fits``, the sorted names of the profiles whose amount and rate ranges match the loan.

    Profiles are inlined into the query plan as literals, one page at a time, to avoid a range join.
    """

    def matches_profile(profile: Column) -> Column:
        amount_in_range = F.col("loan_amount").between(
            profile.min_loan, profile.max_loan
        )
        rate_in_range = F.col("interest_rate").between(
            profile.min_interest, profile.max_interest
        )
        return amount_in_range & rate_in_range

    loans = loans.withColumn("fits", F.array().cast("array<string>"))
    for page_index, page in enumerate(iter_pages(profiles, "profile")):
        ranges = F.from_json(
            F.lit(json.dumps([row.asDict() for row in page])), _PROFILE_RANGES_TYPE
        )
        loans = pinned(loans) if page_index else loans
        loans = loans.withColumn(
            "fits", F.concat("fits", F.filter(ranges, matches_profile)["profile"])
        )
    return loans


def compute_profile_coverage(book: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate the loans matching each profile, with an extra row for unmatched loans."""
    loans = book.select("customer_id", "loan_amount", "interest_rate")
    group_keys = {
        "matched": F.col("profile").isNotNull(),
        "profile": F.coalesce("profile", F.lit("")),
    }
    metrics = (
        with_matching_profiles(loans, profiles)
        .withColumn("is_sole", F.size("fits") == 1)
        .withColumn("profile", F.explode_outer("fits"))
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("loans"),
            F.count_if("is_sole").alias("sole_loans"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("loan_amount").alias("total_loans"),
        )
    )
    null_profile = create_local_df(book.sparkSession, [[None]], "profile string")
    profile_names = profiles.select("profile").union(null_profile)
    return (
        profile_names.withColumns(group_keys)
        .join(metrics, ["profile", "matched"], "left")
        .fillna(0)
    )


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio cube for the dashboard, with rolled-up dimensions labelled ``ALL``."""
    return build_cube(read_book(spark, data_dir))


def monthly_origination_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origination trend for each risk category."""
    return compute_monthly_trends(read_book(spark, data_dir))


def profile_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan totals for each borrower profile and for loans that match no profile."""
    profiles = read_table(spark, data_dir, "risk_profiles")
    return compute_profile_coverage(read_book(spark, data_dir), profiles)
