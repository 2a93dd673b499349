"""Incremental load of the customer table from new files in a landing folder.

Spark's file source logs each batch's files before the batch starts. Each batch adds its sums to
the table snapshot from before that batch, so replaying a batch never double-counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.scoring import TIERED
from lendsight.operators.ingest import aggregate_with_rejects
from lendsight.operators.rollup import (
    ALL_SUMS,
    CUSTOMER_COLUMNS,
    CUSTOMER_SUMS_SCHEMA,
    compute_partial_sums,
    finalise_customer_sums,
)
from lendsight.session import default_settings, scratch_folder, scratch_scope
from lendsight.sources.batches import BatchTable, KeyedTable
from lendsight.sources.deliveries import land_lines, stream_landed_lines
from lendsight.sources.tables import read_table
from lendsight.streaming.job import StreamingJob

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class IncrementalLoad(StreamingJob):
    """Loads delivered lines into a customer table and a quarantine table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = KeyedTable(
            spark,
            f"{folder}/customers",
            f"{CUSTOMER_SUMS_SCHEMA}, last_delivered_at timestamp",
            "customer_id",
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, delivered_at timestamp, raw_line string, reject_reason string",
        )

    def load_new_files(self, landing_dir: str) -> DataFrame:
        """Load any unprocessed files and return the customer table."""
        # Cap listing parallelism; Spark would otherwise start one task per subdirectory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return self.catch_up(stream_landed_lines(self.spark, landing_dir))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sums, rejects = aggregate_with_rejects(
            batch_df, TIERED, _last_delivered_at("delivered_at")
        )
        self.quarantine.append(rejects, batch_id)
        combined = batch_sums.unionByName(
            self.customers.read(before=batch_id, matching=batch_sums)
        )
        self.customers.upsert(
            compute_partial_sums(combined, ALL_SUMS, _last_delivered_at()), batch_id
        )

    def result(self) -> DataFrame:
        customers = finalise_customer_sums(self.customers.read(), _last_delivered_at())
        return customers.select(*CUSTOMER_COLUMNS, "last_delivered_at")


def _last_delivered_at(column: str = "last_delivered_at") -> Column:
    return F.max(column).alias("last_delivered_at")


def job_incremental_load(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Replay the archived deliveries in ``runs`` time buckets and return the customer table."""
    lines = read_table(spark, data_dir, "loan_lines")
    delivery_ts = F.unix_seconds("delivered_at")
    min_ts, max_ts = lines.agg(F.min(delivery_ts), F.max(delivery_ts)).fillna(0).first()
    time_bucket = F.width_bucket(delivery_ts, F.lit(min_ts), F.lit(max_ts + 1), runs)

    job = IncrementalLoad(spark, scratch_folder(spark, "incremental-load"))
    with scratch_scope(spark):
        landing_dir = scratch_folder(spark, "landing")
        for run in range(1, runs + 1):
            land_lines(lines.filter(time_bucket == run), landing_dir)
            job.load_new_files(landing_dir)
    return job.result()
