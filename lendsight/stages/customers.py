"""Projections of the customer record. Spark computes only the aggregates that each one needs."""

from pyspark.sql import DataFrame, SparkSession

from lendsight.operators.ingest import typed_loans
from lendsight.operators.rollup import (
    BAND_COUNTS,
    BOOK_DATE,
    MONEY_SUMS,
    build_customer_records,
    customer_rollup,
    summarise_categories,
)
from lendsight.operators.scoring import build_scored_book


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total principal, repayments and monthly payment."""
    return customer_rollup(spark, data_dir).select("customer_id", *MONEY_SUMS)


def customer_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's amount-weighted mean risk score."""
    return customer_rollup(spark, data_dir).select("customer_id", "avg_risk_score")


def customer_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk band of each customer's mean score.

    This may differ from the most common band among their loans.
    """
    return customer_rollup(spark, data_dir).select(
        "customer_id", "overall_risk_category"
    )


def customer_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loan count per risk band."""
    return customer_rollup(spark, data_dir).select("customer_id", *BAND_COUNTS)


def debt_service_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ratio of annual payments to principal."""
    return customer_rollup(spark, data_dir).select("customer_id", "debt_service_ratio")


def loan_to_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ratio of principal to assumed collateral value."""
    return customer_rollup(spark, data_dir).select("customer_id", "loan_to_value_ratio")


def processing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's processing timestamp, which is constant within a run."""
    return customer_rollup(spark, data_dir).select(
        "customer_id", "processing_timestamp"
    )


def customer_output_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load job, building customer records from delivered lines without writing them."""
    return build_customer_records(
        build_scored_book(typed_loans(spark, data_dir)), BOOK_DATE
    )


def risk_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean total principal per risk category from the loan book."""
    return summarise_categories(customer_rollup(spark, data_dir))
