"""Incremental refresh of the customer table, updating only customers affected by loan changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import customer_key, is_valid_loan
from lendsight.operators.changes import LOAN_STATES_SCHEMA, has_loan_id, to_loan_states
from lendsight.operators.rollup import CUSTOMERS_SCHEMA, aggregate_customers
from lendsight.operators.scoring import build_scored_book
from lendsight.plans.loan_book import upsert_latest_states, build_initial_states
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned, scratch_folder
from lendsight.sources.batches import KeyedTable
from lendsight.sources.tables import read_table

_HOLDINGS_SCHEMA = "customer_id string, loan_id string, loan_amount double, interest_rate double, loan_term bigint"
_BY_LOAN_SCHEMA = f"{LOAN_STATES_SCHEMA}, opening_holder string"


class CustomerTable:
    """Stores each customer's totals, score, category and underlying loans under ``folder``.

    Loans are indexed by both loan and customer, so a refresh reads only the affected buckets.
    ``holdings`` stores loan amounts, rates and terms. ``loans`` stores each loan's latest change,
    or only its initial holder if it has not changed. Changes may be batched arbitrarily, arrive
    out of order or be redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.customers = KeyedTable(
            spark, f"{folder}/customers", CUSTOMERS_SCHEMA, "customer_id"
        )
        self.loans = KeyedTable(
            spark, f"{folder}/loans", _BY_LOAN_SCHEMA, "loan_id", key_repeats=True
        )
        self.holdings = KeyedTable(
            spark, f"{folder}/holdings", _HOLDINGS_SCHEMA, "customer_id", "loan_id"
        )

    def open(self, loans: DataFrame) -> None:
        """Create the table from a loan book if it does not already exist."""
        if not self.customers.is_started():
            holdings = _get_active_holdings(build_initial_states(loans))
            self.loans.replace(_get_initial_holders(holdings))
            self.holdings.replace(holdings, expected_rows=loans.count())
            self.customers.replace(
                aggregate_customers(build_scored_book(self.holdings.read()))
            )

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply changes and return a before/after diff for each affected customer.

        A customer is affected if one of their valid loans is added, replaced or removed. Their row
        is recomputed from their loans rather than adjusted by a delta, so it matches a full rebuild.
        """
        batch_id = self.customers.next_batch()
        states = to_loan_states(changes).withColumn(
            "opening_holder", F.lit(None).cast("string")
        )
        upsert_latest_states(self.loans, states, batch_id)
        latest = self.loans.read_batch(batch_id)
        replaced = self.loans.read(before=batch_id, matching=latest)
        self.holdings.upsert(
            _get_active_holdings(latest),
            batch_id,
            instead_of=_get_removed_holdings(replaced),
        )

        affected_ids = pinned(
            self.holdings.read_batch(batch_id).select("customer_id").distinct()
        )
        book = self.holdings.read(
            before=batch_id + 1, matching=affected_ids, or_more=True
        )
        updates = affected_ids.join(
            aggregate_customers(build_scored_book(book)), "customer_id", "left"
        )
        self.customers.upsert(updates, batch_id, delete_if=F.col("loans").isNull())
        before = self.customers.read(before=batch_id, matching=affected_ids)
        return _diff_customers(before, self.customers.read_batch(batch_id))


def _get_active_holdings(states: DataFrame) -> DataFrame:
    active_loans = states.filter(~F.col("is_cancelled") & is_valid_loan())
    return active_loans.withColumn("customer_id", customer_key())


def _get_initial_holders(holdings: DataFrame) -> DataFrame:
    """Return the initial holder of each loan that has an ID, with other loan fields set to null."""
    null_cols = {name: F.lit(None) for name in LOAN_COLUMNS if name != "loan_id"}
    return holdings.filter(has_loan_id()).withColumns(
        {"opening_holder": F.col("customer_id"), **null_cols}
    )


def _get_removed_holdings(replaced: DataFrame) -> DataFrame:
    """Return the holdings to remove for rows that were replaced in the ``loans`` table."""
    was_active = ~F.col("is_cancelled") & is_valid_loan()
    holder = F.coalesce("opening_holder", F.when(was_active, customer_key()))
    return replaced.filter(holder.isNotNull()).withColumn("customer_id", holder)


def _diff_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_metrics(customers: DataFrame, prefix: str) -> DataFrame:
        return customers.select(
            "customer_id",
            F.col("total_loans").alias(f"{prefix}_total_loans"),
            F.col("avg_risk_score").alias(f"{prefix}_score"),
        )

    existed = F.col("old_score").isNotNull()
    exists = F.col("new_score").isNotNull()
    action = F.when(~existed, "insert").when(~exists, "delete").otherwise("update")
    return (
        select_metrics(after, "new")
        .join(select_metrics(before, "old"), "customer_id", "left")
        .filter(existed | exists)
        .select(
            "customer_id",
            action.alias("action"),
            "old_total_loans",
            "new_total_loans",
            "old_score",
            "new_score",
        )
    )


def customer_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the customers that were inserted, updated or deleted."""
    table = CustomerTable(spark, scratch_folder(spark, "customer-table"))
    table.open(read_table(spark, data_dir, "loans"))
    return table.refresh(read_table(spark, data_dir, "loan_changes"))
