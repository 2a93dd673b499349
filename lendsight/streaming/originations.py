"""Streaming jobs on new loans in the change feed: hourly totals, bursts and early cancellations.

Messages can arrive days late and must still be counted, so these jobs set no event-time watermark.
Their state can be bounded by arrival time instead; see ``with_state_ttl``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import is_within, seconds_between, time_bucket
from lendsight.functions.loans import is_valid_loan
from lendsight.functions.scoring import TIERED
from lendsight.operators.changes import (
    deduplicate_messages,
    has_loan_id,
    is_cancellation,
    new_loans,
)
from lendsight.operators.rollup import sum_columns
from lendsight.operators.skew import sharded_skew_join
from lendsight.session import pinned, scratch_folder
from lendsight.sources.batches import BatchTable, KeyedTable
from lendsight.sources.feeds import stream_table
from lendsight.streaming.job import StreamingJob, UpsertingJob

LATENESS_THRESHOLD = timedelta(hours=1)
BURST_GAP = timedelta(minutes=30)
COOLING_OFF_PERIOD = timedelta(hours=72)

_BURSTS_SCHEMA = "customer_id string, first_at timestamp, last_at timestamp, loans bigint, total_loans double"


class HourlyOriginations(UpsertingJob):
    """Aggregates new loans and late arrivals by UTC hour of event time and risk category."""

    schema = (
        "hour_start timestamp, risk_category string, loans bigint, total_loans double, "
        "late_loans bigint"
    )
    key = ("hour_start", "risk_category")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = ~is_within(
            LATENESS_THRESHOLD, F.col("changed_at"), F.col("published_at")
        )
        return (
            new_loans(stream)
            .groupBy(
                F.window("changed_at", "1 hour").start.alias("hour_start"),
                "risk_category",
            )
            .agg(
                F.count("*").alias("loans"),
                F.sum("loan_amount").alias("total_loans"),
                F.count_if(is_late).alias("late_loans"),
            )
        )


class BorrowingBursts(StreamingJob):
    """Finds sessions (runs) of two or more loans by one customer with no gap over 30 minutes.

    A session window would sort all of a dealer's loans in one task. Loans in the same 30-minute
    bucket always share a session, so each batch is pre-aggregated by bucket. The buckets are then
    merged with only those stored sessions that are within 30 minutes of the customer's new loans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.runs = KeyedTable(
            spark, f"{folder}/runs", _BURSTS_SCHEMA, "customer_id", "first_at"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        loans = new_loans(stream.filter(F.col("customer_id") != ""))
        return loans.select("customer_id", "changed_at", "loan_amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket_totals = pinned(
            batch_df.groupBy("customer_id", time_bucket(F.col("changed_at"), BURST_GAP))
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("loans"),
                F.sum("loan_amount").alias("total_loans"),
            )
            .select(self.runs.columns)
        )
        time_ranges = bucket_totals.groupBy("customer_id")
        time_ranges = time_ranges.agg(
            F.min("first_at").alias("from"), F.max("last_at").alias("to")
        )
        adjacent_runs = pinned(
            self.runs.read(before=batch_id, matching=bucket_totals)
            .join(time_ranges, "customer_id")
            .filter(is_within(BURST_GAP, F.col("last_at"), F.col("from")))
            .filter(is_within(BURST_GAP, F.col("to"), F.col("first_at")))
            .select(self.runs.columns)
        )
        self.runs.upsert(
            _merge_adjacent_runs(bucket_totals.union(adjacent_runs)),
            batch_id,
            instead_of=adjacent_runs,
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(F.col("loans") > 1)


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs within ``BURST_GAP`` of each other. A customer has at most two per half hour."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "is_break", ~is_within(BURST_GAP, max_previous_end, F.col("first_at"))
        )
        .withColumn("run", F.count_if("is_break").over(customer_window))
        .groupBy("customer_id", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns(["loans", "total_loans"]),
        )
    )


class EarlyCancellations(StreamingJob):
    """Joins new loans to cancellations made within 72 hours, regardless of arrival order.

    Each message is stored once, in a table bucketed by loan ID. A batch emits only the pairs that
    include one of its messages. The join key includes a 72-hour time bucket, so only messages close
    in time are compared, and a loan ID that is a hot key within a bucket is sharded on both sides.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = KeyedTable(
            spark,
            f"{folder}/messages",
            "change_id bigint, loan_id string, changed_at timestamp, is_cancelled boolean, "
            "loan_amount double, credit_risk_score bigint",
            "change_id",
            by="loan_id",
        )
        self.pairs = BatchTable(
            spark,
            f"{folder}/pairs",
            "new_change_id bigint, cancel_change_id bigint, loan_id string, loan_amount double, "
            "credit_risk_score bigint, seconds_open bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_new_loan = (F.col("change_type") == "new") & is_valid_loan()
        return (
            deduplicate_messages(
                stream.filter(has_loan_id() & (is_new_loan | is_cancellation()))
            )
            .withColumn("is_cancelled", is_cancellation())
            .withColumn("credit_risk_score", F.when(is_new_loan, TIERED.score()))
            .select(self.messages.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.upsert(batch_df, batch_id)
        batch_messages = self.messages.read_batch(batch_id)
        prior_messages = pinned(
            self.messages.read(before=batch_id, matching=batch_messages)
        )
        self.pairs.append(
            pair_with_cancellations(batch_messages, prior_messages), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def pair_with_cancellations(
    batch_messages: DataFrame, prior_messages: DataFrame
) -> DataFrame:
    """Join new loans to early cancellations where at least one side is in ``batch_messages``."""
    is_current_batch = F.col("is_fresh")
    bucket = time_bucket(F.col("changed_at"), COOLING_OFF_PERIOD)
    messages = batch_messages.withColumn("is_fresh", F.lit(True))
    messages = messages.unionByName(prior_messages.withColumn("is_fresh", F.lit(False)))
    loans = messages.filter(~F.col("is_cancelled")).withColumn("slot", bucket)
    matching_batch_flags = F.when(is_current_batch, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    cancellations = (
        messages.filter("is_cancelled")
        .withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
        .select(
            "loan_id",
            "slot",
            F.explode(matching_batch_flags).alias("is_fresh"),
            F.col("change_id").alias("cancel_change_id"),
            F.col("changed_at").alias("cancelled_at"),
        )
    )
    opened_at = F.col("changed_at")
    cancelled_at = F.col("cancelled_at")
    return (
        sharded_skew_join(loans, cancellations, ["loan_id", "slot", "is_fresh"])
        .filter(
            (opened_at <= cancelled_at)
            & is_within(COOLING_OFF_PERIOD, opened_at, cancelled_at)
        )
        .withColumnRenamed("change_id", "new_change_id")
        .withColumn("seconds_open", seconds_between(opened_at, cancelled_at))
    )


def stream_hourly_originations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return new loan totals by hour and risk category."""
    job = HourlyOriginations(spark, scratch_folder(spark, "hourly-originations"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))


def stream_borrowing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which a customer took several loans in quick succession."""
    job = BorrowingBursts(spark, scratch_folder(spark, "borrowing-bursts"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))


def stream_early_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new loans in the feed that were cancelled within 72 hours."""
    job = EarlyCancellations(spark, scratch_folder(spark, "early-cancellations"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))
