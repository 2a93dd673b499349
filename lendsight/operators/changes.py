"""Change feed operators: deduplicate messages and resolve the latest state of each loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.operators.scoring import build_scored_book
from lendsight.schemas import LOAN_COLUMNS, LOANS_SCHEMA

# Changes to a loan are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")

LOAN_STATES_SCHEMA = (
    f"{LOANS_SCHEMA}, changed_at timestamp, change_id bigint, is_cancelled boolean"
)

ARRIVAL_TIME_COLUMN = "_arrived_at"


def has_loan_id() -> Column:
    """Return whether a change has a non-null, non-empty ``loan_id``."""
    return F.col("loan_id").isNotNull() & (F.col("loan_id") != "")


def is_cancellation() -> Column:
    """Return whether a change cancels its loan. All other changes contain the full loan record."""
    return F.col("change_type") == "cancel"


def with_state_ttl(stream: DataFrame, ttl: str) -> DataFrame:
    """Add an arrival-time watermark so message state can expire after ``ttl``, e.g. ``"8 days"``.

    This bounds the state of downstream jobs. It is safe as long as all duplicates of a message
    arrive within the TTL. Messages are never dropped as late data.
    """
    arrival_time = F.current_timestamp().alias(
        ARRIVAL_TIME_COLUMN, metadata={"memory": ttl}
    )
    return stream.select("*", arrival_time).withWatermark(ARRIVAL_TIME_COLUMN, ttl)


def get_state_ttl(changes: DataFrame) -> str | None:
    """Return the TTL set by ``with_state_ttl``, or None if state is retained indefinitely."""
    return (
        changes.schema[ARRIVAL_TIME_COLUMN].metadata["memory"]
        if ARRIVAL_TIME_COLUMN in changes.columns
        else None
    )


def deduplicate_messages(changes: DataFrame) -> DataFrame:
    """Deduplicate messages by ``change_id``. Streaming queries keep seen ids in the state store."""
    if get_state_ttl(changes):
        return changes.dropDuplicatesWithinWatermark(["change_id"])
    return changes.dropDuplicates(["change_id"])


def to_loan_states(changes: DataFrame) -> DataFrame:
    """Convert each change that has a loan id to the resulting loan state."""
    return changes.filter(has_loan_id()).select(
        *LOAN_COLUMNS, *CHANGE_ORDER, is_cancellation().alias("is_cancelled")
    )


def get_latest_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest state of each loan, with ``extra_aggs`` computed over all of its states.

    Uses an aggregate instead of a window so frequently amended loans are reduced before the shuffle.
    """
    state_cols = [name for name in states.columns if name != "loan_id"]
    latest = F.max_by(F.struct(*state_cols), F.struct(*CHANGE_ORDER)).alias("latest")
    return (
        states.groupBy("loan_id")
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def new_loans(changes: DataFrame) -> DataFrame:
    """Deduplicate the feed's ``new`` messages and return their valid loans with scores."""
    return build_scored_book(
        deduplicate_messages(changes.filter(F.col("change_type") == "new"))
    )
