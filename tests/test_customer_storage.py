"""Tests that customer table shuffle and storage sizes grow at most linearly with the loan book."""

from pyspark.sql import functions as F

from lendsight.operators.rollup import CUSTOMER_COLUMNS, aggregate_customers
from lendsight.plans.customer_refresh import CustomerTable
from lendsight.plans.loan_book import LoanBook
from lendsight.sources import batches
from tests.support import (
    assert_same_rows,
    make_scored_book,
    make_change,
    make_df,
    make_loan,
)

UNCHANGED_LOANS = [
    make_loan("4", "a", 400.0),
    make_loan(None, "a", 500.0),
    make_loan("", "e", 600.0),
]
BOOK = [
    make_loan("1", "a", 100.0),
    make_loan("1", "a", 100.0),
    make_loan("1", None, 200.0),
    make_loan("2", "b", 300.0),
    make_loan("3", "e", None, None, None, None),
    *UNCHANGED_LOANS,
]


def assert_refresh_matches_rebuild(spark, table):
    reassigned_loan = make_loan("1", "d", 50.0)
    changes = [make_change(1, "amend", 0, reassigned_loan)]
    changes += [make_change(n, "cancel", 0, make_loan(str(n), None)) for n in (2, 3)]
    report = table.refresh(make_df(spark, "loan_changes", changes))
    assert_same_rows(
        report.select("customer_id", "action", "old_total_loans", "new_total_loans"),
        [
            ("a", "update", 1_100.0, 900.0),
            ("", "delete", 200.0, None),
            ("b", "delete", 300.0, None),
            ("d", "insert", None, 50.0),
        ],
    )
    rebuilt_df = aggregate_customers(
        make_scored_book(spark, [reassigned_loan, *UNCHANGED_LOANS])
    ).select(*CUSTOMER_COLUMNS)
    assert_same_rows(table.customers.read(), rebuilt_df)


def test_initial_loan_amounts_are_stored_once(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.open(make_df(spark, "loans", BOOK))
    stored_df = table.holdings.read().unionByName(
        table.loans.read(), allowMissingColumns=True
    )
    amounts = stored_df.select("loan_amount").dropna()
    assert_same_rows(amounts, make_scored_book(spark, BOOK).select("loan_amount"))
    assert_refresh_matches_rebuild(spark, table)


def test_refresh_supports_table_with_full_initial_loan_records(spark, tmp_path):
    LoanBook(spark, str(tmp_path)).open(make_df(spark, "loans", BOOK))
    table = CustomerTable(spark, str(tmp_path))
    table.holdings.replace(make_scored_book(spark, BOOK))
    table.customers.replace(aggregate_customers(make_scored_book(spark, BOOK)))
    assert_refresh_matches_rebuild(spark, table)


def test_large_bucket_keeps_each_customer_in_one_file(
    spark, tmp_path, configure, monkeypatch
):
    configure(batches.NUM_BUCKETS_KEY, "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    monkeypatch.setattr(batches, "STRIPE_ROWS", 100, raising=False)
    loans = [make_loan(str(n), str(n % 3_000), 100.0 + n) for n in range(12_000)]
    table = CustomerTable(spark, str(tmp_path))
    table.open(make_df(spark, "loans", loans).repartition(4, "loan_id"))

    holdings = table.holdings.read()
    assert len(holdings.inputFiles()) > 2
    assert (
        holdings.select("customer_id", F.input_file_name()).distinct().count() == 3_000
    )
    matched_df = table.holdings.read(matching=make_df(spark, "loans", loans[7:8]))
    assert_same_rows(matched_df.select("loan_id"), [row[:1] for row in loans[7::3_000]])
