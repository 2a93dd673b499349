"""Reconcile a stored customer table against all delivered lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.ingest import aggregate_with_rejects
from lendsight.operators.rollup import BAND_COUNTS, BOOK_DATE, finalise_customer_sums
from lendsight.plans.customer_load import load_lines
from lendsight.plans.published import read_named_table
from lendsight.sources.catalog import scratch_database
from lendsight.sources.tables import read_table


def verify_table(table: str, lines: DataFrame) -> DataFrame:
    """Compare stored and delivered loan counts for each customer with accepted lines.

    ``status`` is ``missing`` if the table has no row for the customer, ``stale`` if the loan counts
    differ, and ``current`` otherwise. The check is read-only.
    """

    def select_metrics(customers: DataFrame, prefix: str) -> DataFrame:
        return customers.select(
            "customer_id",
            sum(map(F.col, BAND_COUNTS)).alias(f"{prefix}_loans"),
            F.col("total_loans").alias(f"{prefix}_total"),
            F.col("avg_risk_score").alias(f"{prefix}_score"),
        )

    totals, _ = aggregate_with_rejects(lines.select("raw_line"))
    delivered = select_metrics(finalise_customer_sums(totals), "delivered")
    stored = select_metrics(read_named_table(lines.sparkSession, table), "stored")
    status = (
        F.when(F.col("stored_loans").isNull(), "missing")
        .when(F.col("stored_loans") != F.col("delivered_loans"), "stale")
        .otherwise("current")
    )
    joined = stored.join(delivered, "customer_id", "right")
    return joined.select("customer_id", status.alias("status"), *joined.columns[1:])


def job_verify_stored_table(
    spark: SparkSession, data_dir: str, loaded_before: datetime = BOOK_DATE
) -> DataFrame:
    """Report whether each customer is missing, stale or current in a table loaded on 1 March 2025."""
    lines = read_table(spark, data_dir, "loan_lines")
    table = f"{scratch_database(spark)}.customer_loans"
    load_lines(lines.filter(F.col("delivered_at") < loaded_before), table)
    return verify_table(table, lines)
