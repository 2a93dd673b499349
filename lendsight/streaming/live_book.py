"""Streaming jobs that maintain loan states and the risk category report from the change feed.

The state store holds each loan's latest change, so an older message never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales, magnitude_of, shift_scale
from lendsight.functions.loans import customer_key, is_valid_loan
from lendsight.functions.scoring import TIERED
from lendsight.operators.changes import (
    deduplicate_messages,
    get_latest_states,
    to_loan_states,
)
from lendsight.operators.rollup import (
    EXACT_SUMS_SCHEMA,
    SCALED_SUMS,
    negate_columns,
    sum_columns,
    with_contributions,
    with_risk_rating,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.session import pinned, scratch_folder
from lendsight.sources.batches import INITIAL_BATCH_ID, KeyedTable
from lendsight.sources.feeds import stream_table
from lendsight.sources.tables import read_table
from lendsight.streaming.job import StreamingJob, UpsertingJob

ACTIVE = "active"
CANCELLED = "cancelled"
INVALID = "invalid"

_HOLDING_SCHEMA = "customer_id string, loan_amount double, credit_risk_score bigint"
# An unrounded amount is represented exactly as ``units * 1024 ** magnitude``.
_PRINCIPAL_SCHEMA = "magnitude int, units decimal(38,0)"
_CUSTOMER_SUM_COLUMNS = ("loans", "units", *SCALED_SUMS)
_CATEGORY_SUM_COLUMNS = ("count", "units")


def _with_status(states: DataFrame) -> DataFrame:
    """Add ``status``, and set customer, amount and score to null for loans that are not active."""
    status = F.when(F.col("is_cancelled"), CANCELLED).when(is_valid_loan(), ACTIVE)
    is_active = F.col("status") == ACTIVE
    return states.withColumn("status", status.otherwise(INVALID)).withColumns(
        {
            "customer_id": F.when(is_active, customer_key()),
            "loan_amount": F.when(is_active, F.col("loan_amount")),
            "credit_risk_score": F.when(is_active, TIERED.score()),
        }
    )


class LoanUpserts(UpsertingJob):
    """Maintains one row per loan in the change feed, with its status, score and change count."""

    schema = f"loan_id string, change_id bigint, status string, {_HOLDING_SCHEMA}, changes bigint"
    key = ("loan_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        states = to_loan_states(deduplicate_messages(stream))
        return _with_status(get_latest_states(states, F.count("*").alias("changes")))


class LiveCategoryReport(StreamingJob):
    """Updates the category report as loans are added, amended, cancelled or reassigned.

    Each batch subtracts the changed loans' old values from the customer sums and adds the new
    values, then updates the category sums for those customers in the same way. All sums are
    integers grouped by amount magnitude, so rounding errors never accumulate.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.holdings = KeyedTable(
            spark,
            f"{folder}/holdings",
            f"loan_id string, {_HOLDING_SCHEMA}",
            "loan_id",
            key_repeats=True,
        )
        self.customers = KeyedTable(
            spark,
            f"{folder}/customers",
            f"customer_id string, {_PRINCIPAL_SCHEMA}, {EXACT_SUMS_SCHEMA}",
            "customer_id",
        )
        self.report = KeyedTable(
            spark,
            f"{folder}/report",
            f"overall_risk_category string, count bigint, {_PRINCIPAL_SCHEMA}",
            "overall_risk_category",
        )

    def open(self, loans: DataFrame) -> None:
        """Initialize the tables from a loan book, unless already initialized."""
        if self.report.is_started():
            return
        scored_book = build_scored_book(loans)
        self.holdings.replace(scored_book)
        self.customers.replace(
            _aggregate_by_customer(_compute_contributions(scored_book))
        )
        self._publish(
            _compute_category_contributions(self.customers.read()), INITIAL_BATCH_ID
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _with_status(get_latest_states(to_loan_states(stream)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.holdings.upsert(batch_df, batch_id, delete_if=F.col("status") != ACTIVE)
        changed_loans = self.holdings.read_batch(batch_id)
        previous_loans = self.holdings.read(
            before=batch_id, matching=changed_loans.select("loan_id")
        )
        additions = _compute_contributions(
            changed_loans.filter(F.col("loan_amount").isNotNull())
        )
        retractions = negate_columns(
            _compute_contributions(previous_loans), _CUSTOMER_SUM_COLUMNS
        )
        customer_deltas = pinned(
            _aggregate_by_customer(additions.unionByName(retractions))
        )

        previous_sums = pinned(
            self.customers.read(before=batch_id, matching=customer_deltas)
        )
        has_no_loans = F.col("loans") == 0
        self.customers.upsert(
            _aggregate_by_customer(previous_sums.unionByName(customer_deltas)),
            batch_id,
            delete_if=has_no_loans,
        )
        updated_sums = self.customers.read_batch(batch_id).filter(~has_no_loans)

        category_deltas = _compute_category_contributions(updated_sums).unionByName(
            negate_columns(
                _compute_category_contributions(previous_sums), _CATEGORY_SUM_COLUMNS
            )
        )
        self._publish(
            category_deltas.unionByName(self.report.read(before=batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        customer_count = F.sum("count").over(
            Window.partitionBy("overall_risk_category")
        )
        partial_avg = shift_scale(
            F.col("units").cast("double") / customer_count, F.col("magnitude")
        )
        partials_df = self.report.read().withColumn("avg_loan_amount", partial_avg)
        return partials_df.groupBy("overall_risk_category").agg(
            *sum_columns(["count", "avg_loan_amount"])
        )

    def _publish(self, contributions: DataFrame, batch_id: int) -> None:
        grouped = contributions.groupBy("overall_risk_category", "magnitude")
        self.report.replace(
            grouped.agg(*sum_columns(_CATEGORY_SUM_COLUMNS)).filter(F.col("units") > 0),
            batch_id,
        )


def _compute_contributions(holdings: DataFrame) -> DataFrame:
    amount = F.col("loan_amount")
    units = (
        shift_scale(amount, -magnitude_of(amount)).cast("bigint").cast("decimal(28,0)")
    )
    contributions = with_contributions(holdings, ["loans", *SCALED_SUMS])
    return contributions.withColumns(
        {"magnitude": magnitude_of(amount), "units": units}
    )


def _aggregate_by_customer(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("customer_id", "magnitude", "scale").agg(
        *sum_columns(_CUSTOMER_SUM_COLUMNS)
    )


def _compute_category_contributions(partial_sums: DataFrame) -> DataFrame:
    """Compute the contribution of each customer's partial sums to their risk category's totals."""
    scales = Scales.of(partial_sums)
    customer_window = Window.partitionBy("customer_id")
    is_min_magnitude = F.col("magnitude") == F.min("magnitude").over(customer_window)
    totals = {name: scales.sum(name, customer_window) for name in SCALED_SUMS}
    rated_df = with_risk_rating(
        partial_sums.withColumns({**totals, "count": is_min_magnitude.cast("int")}),
        scales,
    )
    return rated_df.select("overall_risk_category", "magnitude", *_CATEGORY_SUM_COLUMNS)


def stream_loan_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire change feed and return each changed loan's latest state and score."""
    job = LoanUpserts(spark, scratch_folder(spark, "loan-upserts"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))


def stream_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire change feed to the loan book and return the live category report."""
    job = LiveCategoryReport(spark, scratch_folder(spark, "live-report"))
    job.open(read_table(spark, data_dir, "loans"))
    return job.catch_up(stream_table(spark, data_dir, "loan_changes"))
