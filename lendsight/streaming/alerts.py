"""Alerts on new loans that move their customer into another risk category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.functions.scoring import risk_band
from lendsight.operators.changes import CHANGE_ORDER, new_loans
from lendsight.operators.ordering import OrderedRows
from lendsight.operators.rollup import (
    EXACT_SUMS_SCHEMA,
    SCALED_SUMS,
    compute_partial_sums,
    negate_columns,
    with_contributions,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned, scratch_folder
from lendsight.sources.batches import KeyedTable
from lendsight.sources.feeds import stream_table
from lendsight.sources.tables import read_table
from lendsight.streaming.job import StreamingJob

_SUM_COLUMNS = ("loans", *SCALED_SUMS)


class BandAlerts(StreamingJob):
    """Maintains an alerts table consistent with event-time order, regardless of arrival order.

    A late-arriving loan changes the starting score for all of its customer's subsequent loans.
    Each batch therefore rolls each affected customer back to their earliest new message, replays
    from there and retracts stale alerts. Messages are stored in a table because a high-volume
    customer such as a dealer would outgrow per-customer state. Only the buckets containing the
    batch's customers are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = KeyedTable(
            spark,
            f"{folder}/customers",
            f"customer_id string, {EXACT_SUMS_SCHEMA}",
            "customer_id",
        )
        self.messages = KeyedTable(
            spark,
            f"{folder}/messages",
            f"customer_id string, changed_at timestamp, change_id bigint, {EXACT_SUMS_SCHEMA}",
            "change_id",
            by="customer_id",
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "change_id bigint, customer_id string, old_score bigint, new_score bigint, "
            "new_category string, changed_at timestamp",
            "change_id",
            by="customer_id",
        )

    def open(self, loans: DataFrame) -> None:
        """Initialize customer sums from a loan book, unless already initialized."""
        if not self.customers.is_started():
            self.customers.replace(
                compute_partial_sums(
                    with_contributions(build_scored_book(loans)), _SUM_COLUMNS
                )
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_contributions(new_loans(stream), _SUM_COLUMNS).select(
            self.messages.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.upsert(batch_df, batch_id)
        sort_key = F.struct(*CHANGE_ORDER)
        new_messages = self.messages.read_batch(batch_id)
        replay_from = F.min(sort_key).alias("replay_from")
        affected_customers = pinned(
            new_messages.groupBy("customer_id").agg(replay_from)
        )

        previous_sums = self.customers.read(
            before=batch_id, matching=affected_customers
        )
        self.customers.upsert(_added(previous_sums, new_messages), batch_id)
        updated_sums = self.customers.read_batch(batch_id)

        [min_event_micros] = affected_customers.agg(
            F.min(F.unix_micros("replay_from.changed_at"))
        ).first()
        min_event_time = F.timestamp_micros(F.lit(min_event_micros).cast("bigint"))

        def filter_to_replay_range(df: DataFrame) -> DataFrame:
            recent_df = df.filter(F.col("changed_at") >= min_event_time)
            matched_df = salted_lookup_join(
                recent_df, affected_customers, "customer_id"
            )
            return matched_df.filter(sort_key >= F.col("replay_from")).drop(
                "replay_from"
            )

        stored_messages = filter_to_replay_range(
            self.messages.read(before=batch_id, matching=affected_customers)
        )
        replay_messages = pinned(stored_messages).unionByName(new_messages)
        baseline_sums = _added(
            updated_sums, negate_columns(replay_messages, _SUM_COLUMNS)
        )
        stale_alerts = filter_to_replay_range(
            self.alerts.read(before=batch_id, matching=affected_customers)
        )
        new_alerts = _find_band_changes(
            replay_messages, baseline_sums, Scales.of(updated_sums)
        )
        self.alerts.upsert(new_alerts, batch_id, instead_of=stale_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("changed_at")


def _added(customer_sums: DataFrame, deltas: DataFrame) -> DataFrame:
    return compute_partial_sums(
        customer_sums.unionByName(deltas.select(customer_sums.columns)), _SUM_COLUMNS
    )


def _find_band_changes(
    messages: DataFrame, baseline_sums: DataFrame, scales: Scales
) -> DataFrame:
    """Return messages that change an existing customer's risk band, with the old and new scores."""
    # Baseline rows have a null timestamp, so they sort before the customer's messages.
    timeline = messages.unionByName(baseline_sums, allowMissingColumns=True)
    sum_parts = {
        name: {f"{name}_{index}": part for index, part in enumerate(scales.parts(name))}
        for name in SCALED_SUMS
    }
    sum_inputs = {
        "new_loans": F.col("loans"),
        **sum_parts["weight"],
        **sum_parts["weighted_score"],
    }
    running_sums = OrderedRows.per_key(
        timeline, "customer_id", CHANGE_ORDER
    ).with_running_sums(sum_inputs)

    new_weight, new_weighted_score = (
        scales.total(map(F.col, sum_parts[name])) for name in SCALED_SUMS
    )
    old_weight, old_weighted_score = map(
        scales.without, (new_weight, new_weighted_score), SCALED_SUMS
    )
    has_band_changed = risk_band(F.col("old_score")) != F.col("new_category")
    return (
        running_sums.rows.filter(
            F.col("change_id").isNotNull() & (F.col("new_loans") > 1)
        )
        .withColumn("old_score", scales.mean_score(old_weighted_score, old_weight))
        .withColumn("new_score", scales.mean_score(new_weighted_score, new_weight))
        .withColumn("new_category", risk_band(F.col("new_score")))
        .filter(has_band_changed)
    )


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire change feed and return the final alerts."""
    job = BandAlerts(spark, scratch_folder(spark, "band-alerts"))
    job.open(read_table(spark, data_dir, "loans"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))
