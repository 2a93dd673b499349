"""Tests for table maintenance jobs, including reruns and out-of-order changes."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lendsight.operators.rollup import CUSTOMER_COLUMNS, aggregate_customers
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.synthetic import LoanGenerator
from lendsight.plans.customer_refresh import CustomerTable
from lendsight.plans.loan_book import LoanBook, loan_book_merge
from lendsight.plans.loan_files import export_csv, loans_csv_export
from lendsight.plans.loan_history import LoanHistory, loan_version_history
from lendsight.plans.monthly_store import MonthlyStore
from lendsight.schemas import LOAN_COLUMNS
from lendsight.sources.batches import NUM_BUCKETS_KEY
from lendsight.sources.tables import read_table
from tests.support import (
    HEADER_LINE,
    START,
    assert_same_rows,
    make_change,
    get_file_mtimes,
    make_df,
    make_loan,
    opened_paths,
    run_reference_sql,
    write_tables,
)


def split_into_overlapping_batches(changes):
    return [
        changes.filter(F.pmod("change_id", F.lit(3)) == remainder)
        for remainder in (2, 0, 1, 2)
    ]


def test_merge_handles_out_of_order_and_repeated_batches(spark, awkward_dir, tmp_path):
    for batch in split_into_overlapping_batches(
        read_table(spark, awkward_dir, "loan_changes")
    ):
        book = LoanBook(spark, str(tmp_path))
        book.open(read_table(spark, awkward_dir, "loans"))
        book.merge(batch)
    assert_same_rows(
        book.valid_loans(), run_reference_sql(loan_book_merge, awkward_dir)
    )


def test_merge_quarantines_invalid_rows_and_changes_without_loan_id_once(
    spark, tmp_path
):
    book = LoanBook(spark, str(tmp_path))
    book.open(
        make_df(
            spark,
            "loans",
            [make_loan("1"), make_loan("2", term=0), make_loan("3"), make_loan(None)],
        )
    )
    changes = [
        make_change(10, "amend", 0, make_loan("1", amount=None)),
        make_change(11, "new", 0, make_loan("")),
        make_change(12, "cancel", 0, ("3", None, None, None, None, None)),
    ]
    for _ in range(2):
        book.merge(make_df(spark, "loan_changes", changes * 2))

    assert_same_rows(book.valid_loans(), [(*make_loan(None), None)])
    assert_same_rows(
        book.quarantine.read().select("change_id", "loan_id", "reject_reason"),
        [(None, "2", "zero_term"), (10, "1", "bad_amount"), (11, "", "no_loan_id")],
    )


def test_incremental_customer_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    loans = read_table(spark, awkward_dir, "loans")
    merged_df = spark.createDataFrame(run_reference_sql(loan_book_merge, awkward_dir))
    rebuilt_df = aggregate_customers(build_scored_book(merged_df)).select(
        *CUSTOMER_COLUMNS
    )
    table = CustomerTable(spark, str(tmp_path))
    table.open(loans)
    initial_mtimes = get_file_mtimes(tmp_path)
    changes = read_table(spark, awkward_dir, "loan_changes")
    for batch in split_into_overlapping_batches(changes):
        table.open(loans)
        table.refresh(batch)
    assert_same_rows(table.customers.read(), rebuilt_df)
    table.refresh(changes)
    assert_same_rows(table.customers.read(), rebuilt_df)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_single_change_reads_one_bucket_per_table(spark, tmp_path, configure):
    configure(NUM_BUCKETS_KEY, "6")
    rows = [make_loan(str(i), str(i % 50)) for i in range(200)]
    book = LoanBook(spark, f"{tmp_path}/book")
    table = CustomerTable(spark, f"{tmp_path}/table")
    history = LoanHistory(spark, f"{tmp_path}/history")
    book.open(make_df(spark, "loans", rows))
    table.open(make_df(spark, "loans", rows))
    inserts_df = make_df(
        spark, "loan_changes", [make_change(int(row[0]), "new", 0, row) for row in rows]
    )
    book.merge(inserts_df)
    history.record(inserts_df)

    update_df = make_df(
        spark, "loan_changes", [make_change(900, "amend", 5, make_loan("7", "7", 1.0))]
    )
    with opened_paths() as paths:
        book.merge(update_df)
        history.record(update_df)
        assert_same_rows(
            table.refresh(update_df).select("customer_id", "new_total_loans"),
            [("7", 30_001.0)],
        )
    buckets_read = set(re.findall(r"(\S+)/_batches/\S+/bucket=(\d+)", " ".join(paths)))
    assert len(buckets_read) == len(dict(buckets_read)) == 5


def test_history_orders_late_arriving_changes(spark, awkward_dir, tmp_path):
    history = LoanHistory(spark, str(tmp_path))
    for batch in split_into_overlapping_batches(
        read_table(spark, awkward_dir, "loan_changes")
    ):
        history.record(batch)
    expected = run_reference_sql(loan_version_history, awkward_dir)
    assert_same_rows(history.versions().select(expected.column_names), expected)


def test_history_supports_point_in_time_queries(spark, tmp_path):
    amendments = [(1, 0, 100.0), (2, 10, 200.0), (3, 10, 300.0)]
    changes = [
        make_change(change_id, "amend", minute, make_loan(amount=amount))
        for change_id, minute, amount in amendments
    ]
    history = LoanHistory(spark, str(tmp_path))
    history.record(make_df(spark, "loan_changes", changes))
    for minute, expected in [(-1, []), (9, [(100.0,)]), (10, [(300.0,)])]:
        snapshot_df = history.as_of(START + timedelta(minutes=minute))
        assert_same_rows(snapshot_df.select("loan_amount"), expected)


def test_reload_month_leaves_other_partitions_unchanged(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path))
    original = [make_loan(issued=day) for day in ("2024-05-31", "2024-06-01", "?")]
    store.load(make_df(spark, "loans", original))
    other_mtimes = (
        get_file_mtimes(tmp_path).items()
        - get_file_mtimes(tmp_path / "issue_month=2024-06").items()
    )
    unchanged_counts = [("2024-05", 1), ("unknown", 1)]

    corrected = [
        make_loan(issued=f"2024-{day}") for day in ("06-02", "06-30", "06-31", "07-01")
    ]
    store.reload_month(make_df(spark, "loans", corrected), "2024-06")
    assert_same_rows(
        store.summary().select("issue_month", "loans"),
        [*unchanged_counts, ("2024-06", 2)],
    )

    store.reload_month(make_df(spark, "loans", corrected[2:]), "2024-06")
    assert_same_rows(store.summary().select("issue_month", "loans"), unchanged_counts)
    assert other_mtimes <= get_file_mtimes(tmp_path).items()

    with pytest.raises(ValueError, match="YYYY-MM"):
        store.reload_month(make_df(spark, "loans", []), "../2024")


def test_large_month_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    configure("spark.sql.leafNodeDefaultParallelism", "8")
    generator = LoanGenerator(
        50_000, first_day=date(2024, 6, 1), last_day=date(2024, 6, 30)
    )
    MonthlyStore(spark, str(tmp_path)).load(
        generator.generate(spark).select(*LOAN_COLUMNS)
    )
    assert len(get_file_mtimes(tmp_path / "issue_month=2024-06")) == 8


def test_csv_export_round_trips_numbers_exactly(spark, tmp_path):
    amounts = [5e-324, 0.1 + 0.2, 1e7, 2e23, 1.7976931348623157e308]
    loans = [
        make_loan(" a ", '"\\",\t', x, -x / 3, -(2**63), "#\u2028") for x in amounts
    ]
    round_trip_df = loans_csv_export(spark, write_tables(tmp_path, loans=loans))
    assert_same_rows(round_trip_df, loans, tolerance=0)


def test_csv_export_quarantines_rows_that_cannot_round_trip(spark, tmp_path):
    loans = [
        make_loan("1"),
        make_loan("2"),
        make_loan("loan_id"),
        make_loan("3", "a\nb"),
        make_loan("4", rate=None),
    ]
    for _ in range(2):
        export_csv(make_df(spark, "loans", loans), str(tmp_path / "out"))

    files = [
        path.read_text().splitlines() for path in (tmp_path / "out").glob("part-*")
    ]
    assert all(lines[0] == HEADER_LINE for lines in files)
    assert sum(len(lines) - 1 for lines in files) == 2
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out_rejects")).select(
            "loan_id", "reject_reason"
        ),
        [("loan_id", "looks_like_header"), ("3", "line_break"), ("4", "bad_rate")],
    )
