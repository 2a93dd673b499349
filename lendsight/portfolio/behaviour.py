"""Customer borrowing behaviour over time.

Loans are pre-aggregated by customer and day, month or year, so a customer's window partition has at
most one row per calendar period regardless of their loan count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import month_index, month_start
from lendsight.functions.exact import Scales
from lendsight.operators.rollup import (
    SCALED_SUMS,
    exact_totals,
    sum_columns,
    with_contributions,
    with_risk_rating,
)
from lendsight.operators.scoring import filter_valid_issue_dates, read_book
from lendsight.session import pinned

NEW_CUSTOMER = "New"


def _cumulative_scores_by_period(
    book: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Compute each customer's running totals, score and category for every period they borrowed in."""
    scales = Scales.of_amounts(book)
    unscaled_columns = ("loans", "total_loans")
    period_totals = (
        with_contributions(filter_valid_issue_dates(book))
        .groupBy("customer_id", period.alias(period_name))
        .agg(*sum_columns(unscaled_columns), *exact_totals(scales))
    )
    running_window = Window.partitionBy("customer_id").orderBy(period_name)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        name: F.sum(name).over(running_window) for name in unscaled_columns
    }
    running_totals |= {name: scales.resum(name, running_window) for name in SCALED_SUMS}
    return with_risk_rating(period_totals.withColumns(running_totals), scales)


def build_score_history(book: DataFrame) -> DataFrame:
    """Return each customer's cumulative exposure, score and category for every day they borrowed."""
    return _cumulative_scores_by_period(book, "issue_day", F.col("issue_day")).select(
        "customer_id",
        "issue_day",
        F.col("loans").alias("loans_to_date"),
        F.col("total_loans").alias("total_to_date"),
        "avg_risk_score",
        "overall_risk_category",
    )


def count_transitions(book: DataFrame) -> DataFrame:
    """Count customer transitions between risk categories for each year with originations.

    Customers with no new loans in a year keep their category. Counts are aggregated by interval
    between borrowing years first, which avoids a cross join of customers and years.
    """
    year = F.col("issue_year")
    category = F.col("overall_risk_category")
    customer_window = Window.partitionBy("customer_id").orderBy(year)
    intervals = pinned(
        _cumulative_scores_by_period(
            book, "issue_year", F.year("issue_day").cast("bigint")
        )
        .select(
            year.alias("borrowed"),
            F.lead(year).over(customer_window).alias("borrowed_next"),
            F.lag(category, default=NEW_CUSTOMER)
            .over(customer_window)
            .alias("came_from"),
            category.alias("to_category"),
        )
        .groupBy("borrowed", "borrowed_next", "came_from", "to_category")
        .count()
    )
    # Safe to collect: there are at most 9,999 distinct years.
    lending_years = [
        row.borrowed for row in intervals.select("borrowed").distinct().collect()
    ]
    in_interval = (year >= F.col("borrowed")) & F.coalesce(
        year < F.col("borrowed_next"), F.lit(True)
    )
    from_category = F.when(year == F.col("borrowed"), F.col("came_from")).otherwise(
        F.col("to_category")
    )
    from_category_window = Window.partitionBy(year, "from_category")
    return (
        intervals.withColumn(
            "issue_year", F.explode(F.lit(lending_years).cast("array<bigint>"))
        )
        .filter(in_interval)
        .groupBy(year, from_category.alias("from_category"), "to_category")
        .agg(F.sum("count").alias("customers"))
        .withColumn(
            "share", F.col("customers") / F.sum("customers").over(from_category_window)
        )
    )


def compute_cohort_activity(book: DataFrame) -> DataFrame:
    """Compute monthly active customers, loans and principal per cohort (month of first loan)."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        with_contributions(filter_valid_issue_dates(book))
        .groupBy("customer_id", month_index(F.col("issue_day")).alias("month"))
        .agg(*sum_columns(["loans", "total_loans"]))
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            *sum_columns(["loans", "total_loans"])
        )
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            "loans",
            "total_loans",
        )
    )


def find_loan_stacking(book: DataFrame, min_loans: int = 3) -> DataFrame:
    """Find days on which a non-empty customer ID has at least ``min_loans`` loans in the last 30 days."""
    daily_totals = (
        filter_valid_issue_dates(book.filter(F.col("customer_id") != ""))
        .groupBy("customer_id", "issue_day")
        .agg(
            F.count("*").alias("loans_30d"),
            F.sum("loan_amount").alias("amount_30d"),
            F.sum("monthly_payment").alias("monthly_30d"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("issue_day")
    )
    rolling_window = customer_window.rangeBetween(-29, 0)
    metrics = ("loans_30d", "amount_30d", "monthly_30d")
    rolling_totals = daily_totals.withColumns(
        {name: F.sum(name).over(rolling_window) for name in metrics}
    )
    return rolling_totals.filter(F.col("loans_30d") >= min_loans)


def customer_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exposure and risk score history."""
    return build_score_history(read_book(spark, data_dir))


def yearly_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly migration matrix of customers between risk categories."""
    return count_transitions(read_book(spark, data_dir))


def repeat_borrower_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat borrowing activity for each monthly cohort of first-time borrowers."""
    return compute_cohort_activity(read_book(spark, data_dir))


def loan_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who took out three or more loans within 30 days."""
    return find_loan_stacking(read_book(spark, data_dir))
