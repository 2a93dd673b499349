"""Version history (SCD Type 2) of changed loans, for audits and point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import is_valid_loan
from lendsight.functions.scoring import TIERED
from lendsight.operators.changes import CHANGE_ORDER, LOAN_STATES_SCHEMA, to_loan_states
from lendsight.operators.ordering import OrderedRows
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned, scratch_folder
from lendsight.sources.batches import KeyedTable
from lendsight.sources.tables import read_table


def assign_versions(states: DataFrame) -> DataFrame:
    """Add ``version``, ``valid_to`` and the risk score to deduplicated loan states.

    A no-op change does not create a new version, and its ``version`` is null.
    """
    is_active = ~F.col("is_cancelled")
    state = F.struct(
        "is_cancelled", F.when(is_active, F.struct(*LOAN_COLUMNS[1:])).alias("loan")
    )
    is_new_version = ~state.eqNullSafe(F.col("previous_state"))
    timeline = (
        OrderedRows.per_key(states, "loan_id", CHANGE_ORDER)
        .with_previous("previous_state", state)
        .with_running_sums({"version": is_new_version.cast("bigint")})
        .with_next("valid_to", F.when(is_new_version, F.col("changed_at")))
    )
    return timeline.rows.withColumns(
        {
            "version": F.when(is_new_version, F.col("version")),
            "credit_risk_score": F.when(is_active & is_valid_loan(), TIERED.score()),
        }
    ).drop("previous_state")


class LoanHistory:
    """Stores the loan history table under ``folder``.

    No-op changes are retained, because a late-arriving change ordered just before one can turn it
    into a new version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{LOAN_STATES_SCHEMA}, version bigint, valid_to timestamp, credit_risk_score bigint"
        self.changes = KeyedTable(spark, folder, schema, "change_id", by="loan_id")

    def record(self, changes: DataFrame) -> None:
        """Merge changes into the history, recomputing versions only for the affected loans."""
        states = to_loan_states(changes)
        if self.changes.is_started():
            stored = self.changes.read(matching=states.select("loan_id"))
            states = states.unionByName(stored.select(states.columns))
        self.changes.upsert(
            assign_versions(pinned(states.distinct())), self.changes.next_batch()
        )

    def versions(self) -> DataFrame:
        """Return all versions with loan fields. ``valid_to`` is exclusive, and null if current."""
        versions = self.changes.read().filter(F.col("version").isNotNull())
        return versions.withColumnRenamed("changed_at", "valid_from")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each changed loan that was effective at ``timestamp``."""
        still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self.versions().filter((F.col("valid_from") <= timestamp) & still_valid)


def loan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered versions of every loan in the change feed, with validity period and score."""
    history = LoanHistory(spark, scratch_folder(spark, "loan-history"))
    history.record(read_table(spark, data_dir, "loan_changes"))
    return history.versions().select(
        "loan_id",
        "version",
        "change_id",
        "valid_from",
        "valid_to",
        "is_cancelled",
        "credit_risk_score",
    )
