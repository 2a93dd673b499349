"""Scored loans partitioned by issue month, so each month can be read or backfilled separately."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.dates import UNKNOWN_PERIOD, month_label
from lendsight.operators.rollup import sum_columns, with_contributions
from lendsight.operators.scoring import SCORED_LOANS_SCHEMA, score_loans
from lendsight.session import scratch_folder
from lendsight.sources.files import mark_output, replacing, require_replaceable
from lendsight.sources.tables import read_table

_MONTH, _KIND = "issue_month", "loans-by-month"
_MONTH_LABEL_PATTERN = re.compile(
    rf"\d{{4}}-(0[1-9]|1[0-2])|{UNKNOWN_PERIOD}", re.ASCII
)


class MonthlyStore:
    """Manages the ``issue_month=YYYY-MM`` and ``issue_month=unknown`` partitions in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self, loans: DataFrame) -> None:
        """Overwrite the entire store with the valid loans."""
        with replacing(
            _rebalance_by_month(_score_with_issue_month(loans)), self.folder, _KIND
        ) as writer:
            static_writer = writer.option("partitionOverwriteMode", "static")
            static_writer.parquet(self.folder, partitionBy=_MONTH)

    def reload_month(self, loans: DataFrame, month: str) -> None:
        """Overwrite one month's partition with its valid loans, leaving the others untouched."""
        if not _MONTH_LABEL_PATTERN.fullmatch(month):
            raise ValueError(f"expected YYYY-MM or {UNKNOWN_PERIOD!r}, got {month!r}")
        require_replaceable(self.spark, self.folder, _KIND)
        mark_output(self.spark, self.folder, _KIND)
        if month != UNKNOWN_PERIOD:
            # Unlike the exact filter below, a prefix filter is pushed down and skips row groups.
            loans = loans.filter(F.col("issue_date").startswith(month))
        scored = _score_with_issue_month(loans).filter(F.col(_MONTH) == month)
        if scored.isEmpty():
            # Dynamic overwrite only replaces partitions with new rows, so clear this one directly.
            empty_df = scored.drop(_MONTH).limit(0)
            empty_df.write.parquet(f"{self.folder}/{_MONTH}={month}", mode="overwrite")
        else:
            writer = _rebalance_by_month(scored).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.folder, mode="overwrite", partitionBy=_MONTH)

    def read(self) -> DataFrame:
        """Read the stored loans. Filtering on ``issue_month`` enables partition pruning."""
        return self.spark.read.schema(
            f"{SCORED_LOANS_SCHEMA}, issue_month string"
        ).parquet(self.folder)

    def summary(self) -> DataFrame:
        """Return the loan count, principal, repayments and high-risk loan count for each month."""
        aggregates = sum_columns(
            ["loans", "total_loans", "total_repayments", "high_risk_loans"]
        )
        return with_contributions(self.read()).groupBy(_MONTH).agg(*aggregates)


def _score_with_issue_month(loans: DataFrame) -> DataFrame:
    return score_loans(loans).withColumn(_MONTH, month_label(F.col("issue_date")))


def _rebalance_by_month(scored: DataFrame) -> DataFrame:
    """Rebalance for well-sized output files, coalescing small months and splitting large ones."""
    return scored.hint("rebalance", _MONTH)


def scored_loans_by_month(
    spark: SparkSession, data_dir: str, month: str = "2024-06"
) -> DataFrame:
    """Run a full load, backfill one month and return the monthly summary."""
    loans = read_table(spark, data_dir, "loans")
    store = MonthlyStore(spark, scratch_folder(spark, "loans-by-month"))
    store.load(loans)
    store.reload_month(loans, month)
    return store.summary()
