"""The persisted loan book, maintained by merging in new, amended and cancelled loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import is_valid_loan, loan_defect
from lendsight.operators.changes import (
    LOAN_STATES_SCHEMA,
    deduplicate_messages,
    has_loan_id,
    get_latest_states,
    to_loan_states,
)
from lendsight.schemas import LOAN_COLUMNS, LOANS_SCHEMA
from lendsight.session import scratch_folder
from lendsight.sources.batches import KeyedTable
from lendsight.sources.tables import read_table


class LoanBook:
    """Stores the loan book and its quarantine table under ``folder``.

    Changed rows keep their change metadata, and cancelled loans remain as tombstones. Merging a
    duplicate or stale change therefore has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.loans = KeyedTable(
            spark, f"{folder}/loans", LOAN_STATES_SCHEMA, "loan_id", key_repeats=True
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"change_id bigint, {LOANS_SCHEMA}, reject_reason string",
            "change_id",
            key_repeats=True,
        )

    def open(self, loans: DataFrame) -> None:
        """Write the initial rows, including duplicates and missing IDs, unless the book exists."""
        if not self.loans.is_started():
            self.quarantine.replace(_get_invalid_states(build_initial_states(loans)))
            self.loans.replace(build_initial_states(loans))

    def merge(self, changes: DataFrame) -> None:
        """Insert, update or cancel each loan per its latest change. Other loans are not rewritten."""
        states = to_loan_states(changes)
        missing_id_rows = changes.filter(~has_loan_id()).withColumn(
            "reject_reason", F.lit("no_loan_id")
        )
        rejects = missing_id_rows.unionByName(
            _get_invalid_states(states), allowMissingColumns=True
        )

        batch_id = self.loans.next_batch()
        self.quarantine.upsert(deduplicate_messages(rejects), batch_id)
        upsert_latest_states(self.loans, states, batch_id)

    def valid_loans(self) -> DataFrame:
        """Return valid, uncancelled loans, each with the ID of the change that wrote it, if any."""
        active_loans = self.loans.read().filter(
            ~F.col("is_cancelled") & is_valid_loan()
        )
        return active_loans.select(*LOAN_COLUMNS, "change_id")


def build_initial_states(loans: DataFrame) -> DataFrame:
    """Convert loan book rows to uncancelled loan states with null change metadata."""
    return loans.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "is_cancelled": F.lit(False),
        }
    )


def upsert_latest_states(table: KeyedTable, states: DataFrame, batch_id: int) -> None:
    """For each loan in ``states``, upsert the latest of its incoming and stored states."""
    if batch_id > 0:
        stored = table.read(before=batch_id, matching=states.select("loan_id"))
        states = states.unionByName(stored.filter(F.col("change_id").isNotNull()))
    table.upsert(get_latest_states(states), batch_id)


def _get_invalid_states(states: DataFrame) -> DataFrame:
    validated = states.filter(~F.col("is_cancelled")).withColumn(
        "reject_reason", loan_defect()
    )
    return validated.filter(F.col("reject_reason").isNotNull())


def loan_book_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the loan book and return its valid loans."""
    book = LoanBook(spark, scratch_folder(spark, "loan-book"))
    book.open(read_table(spark, data_dir, "loans"))
    book.merge(read_table(spark, data_dir, "loan_changes"))
    return book.valid_loans()
