"""Every streaming job ends with the same result whatever the arrival order, batches and stops."""

import random
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendsight.operators.changes import with_state_ttl
from lendsight.operators.ingest import rejected_records
from lendsight.sources.feeds import stream_folder, stream_table
from lendsight.sources.tables import read_table
from lendsight.streaming import alerts, arrivals, live_book, originations
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_change,
    make_df,
    make_loan,
    run_reference_sql,
    run_concurrently,
)

JOBS = {
    arrivals.ScoredLoanStream: ("loan_lines", arrivals.stream_scored_loans),
    arrivals.CustomerTableStream: ("loan_lines", arrivals.stream_customer_table),
    arrivals.RejectMonitor: ("loan_lines", arrivals.stream_reject_monitor),
    originations.HourlyOriginations: (
        "loan_changes",
        originations.stream_hourly_originations,
    ),
    originations.BorrowingBursts: (
        "loan_changes",
        originations.stream_borrowing_bursts,
    ),
    originations.EarlyCancellations: (
        "loan_changes",
        originations.stream_early_cancellations,
    ),
    live_book.LoanUpserts: ("loan_changes", live_book.stream_loan_upserts),
    live_book.LiveCategoryReport: ("loan_changes", live_book.stream_category_report),
    alerts.BandAlerts: ("loan_changes", alerts.stream_band_alerts),
}


def make_landing_writer(spark, folder):
    """A function that drops rows into a landing folder and returns the folder as a stream."""
    landing = folder / "landing"
    landing.mkdir(parents=True)
    numbers = count()

    def add(rows, table="loan_changes"):
        pq.write_table(
            make_arrow_table(table, rows), landing / f"{next(numbers)}.parquet"
        )
        return stream_folder(spark, str(landing), table)

    return add


def create_job(kind, spark, folder, data_dir):
    job = kind(spark, str(folder / "job"))
    if hasattr(job, "open"):
        job.open(read_table(spark, data_dir, "loans"))
    return job


@pytest.fixture
def arrive(spark, tmp_path):
    return make_landing_writer(spark, tmp_path)


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Each job after three shuffled batches, of which the second was stopped before its commit."""
    root = tmp_path_factory.mktemp("interrupted")

    def run(kind):
        class StopsAfterWriting(kind):
            def store(self, rows, batch):
                super().store(rows, batch)
                raise RuntimeError("stopped")

        folder, (table, _) = root / kind.__name__, JOBS[kind]
        arrive = make_landing_writer(spark, folder)
        rows = generate_edge_case_tables()[table]
        random.Random(1).shuffle(rows)

        create_job(kind, spark, folder, awkward_dir).catch_up(arrive(rows[0::3], table))
        stopping = create_job(StopsAfterWriting, spark, folder, awkward_dir)
        with pytest.raises(StreamingQueryException, match="stopped"):
            stopping.catch_up(arrive(rows[1::3], table))
        job = create_job(kind, spark, folder, awkward_dir)
        job.catch_up(arrive(rows[2::3], table))
        return job

    return run_concurrently(request, "kind", run)


@pytest.mark.parametrize("kind", JOBS)
def test_shuffled_arrival_and_a_stop_change_nothing(interrupted, awkward_dir, kind):
    job = interrupted[kind].result()
    assert_same_rows(job.result(), run_reference_sql(JOBS[kind][1], awkward_dir))
    if kind is arrivals.ScoredLoanStream:
        assert_same_rows(
            job.quarantine.read(), run_reference_sql(rejected_records, awkward_dir)
        )


def test_a_late_loan_joins_two_bursts(spark, tmp_path, arrive):
    job = originations.BorrowingBursts(spark, str(tmp_path / "job"))
    early = [
        make_change(minute, "new", minute, make_loan())
        for minute in (0, 30, 90, 91, 122)
    ]
    assert_same_rows(job.catch_up(arrive(early)).select("loans"), [(2,), (2,)])
    assert_same_rows(
        job.catch_up(arrive([make_change(60, "new", 60, make_loan())])).select("loans"),
        [(5,)],
    )


def test_a_late_loan_withdraws_the_alert_that_it_preempts(spark, tmp_path, arrive):
    job = alerts.BandAlerts(spark, str(tmp_path / "job"))
    job.open(make_df(spark, "loans", [make_loan(rate=1.0)]))
    for change_id, minute in [(1, 20), (2, 10)]:
        raised = job.catch_up(
            arrive([make_change(change_id, "new", minute, make_loan(rate=15.0))])
        )
        assert_same_rows(raised, [(change_id, "c", 775, 616, "High Risk")])


def test_a_running_job_republishes_the_report_as_changes_arrive(
    spark, tmp_path, arrive
):
    job = live_book.LiveCategoryReport(spark, str(tmp_path / "job"))
    job.open(
        make_df(
            spark,
            "loans",
            [make_loan("1", "ann", rate=1.0), make_loan("2", "bo", rate=15.0)],
        )
    )
    assert_same_rows(
        job.result(), [("Low Risk", 1, 10_000.0), ("High Risk", 1, 10_000.0)]
    )

    running = job.start(
        arrive([make_change(2, "amend", 5, make_loan("2", "ann"))]), every="1 second"
    )
    try:
        running.processAllAvailable()
        assert_same_rows(job.result(), [("Low Risk", 1, 20_000.0)])
        arrive(
            [
                make_change(1, "cancel", 4, make_loan("2")),
                make_change(3, "cancel", 6, make_loan("1")),
            ]
        )
        running.processAllAvailable()
        assert_same_rows(job.result(), [("Medium Risk", 1, 10_000.0)])
    finally:
        running.stop()


def test_the_report_stays_exact_beside_vast_and_tiny_amounts(spark, tmp_path, arrive):
    job = live_book.LiveCategoryReport(spark, str(tmp_path / "job"))
    loans = [
        make_loan("1", "ann", 1e60),
        make_loan("2", "ann", 2e22),
        make_loan("3", "bo", 4e-7),
    ]
    job.open(make_df(spark, "loans", loans))
    report = job.catch_up(arrive([make_change(1, "cancel", 0, make_loan("1"))]))
    assert sorted(report.collect()) == [
        ("High Risk", 1, 4e-7),
        ("Medium Risk", 1, 2e22),
    ]


def test_an_ordinary_cancellation_is_stored_once(spark, tmp_path, arrive):
    job = originations.EarlyCancellations(spark, str(tmp_path / "job"))
    job.catch_up(arrive([make_change(2, "cancel", 9, make_loan())] * 2))
    pairs = job.catch_up(
        arrive(
            [
                make_change(1, "new", 0, make_loan()),
                make_change(2, "cancel", 9, make_loan()),
            ]
        )
    )
    assert_same_rows(pairs.select("new_change_id", "cancel_change_id"), [(1, 2)])
    assert_same_rows(job.messages.read().select("change_id"), [(1,), (2,)])


def test_bounded_memory_still_drops_repeats_and_keeps_late_messages(
    spark, tmp_path, arrive
):
    job = originations.HourlyOriginations(spark, str(tmp_path / "job"))
    recent = make_change(1, "new", 0, make_loan())
    year_old = make_change(2, "new", -525_600, make_loan())
    for messages in ([recent], [recent, year_old]):
        hours = job.catch_up(with_state_ttl(arrive(messages), "1 hour"))
    assert Counter(row.loans for row in hours.collect()) == {1: 2}


@pytest.mark.parametrize(
    "kind", [kind for kind in JOBS if JOBS[kind][0] == "loan_changes"]
)
def test_a_long_enough_memory_changes_nothing(spark, awkward_dir, tmp_path, kind):
    job = create_job(kind, spark, tmp_path, awkward_dir)
    feed = with_state_ttl(stream_table(spark, awkward_dir, "loan_changes"), "8 days")
    assert_same_rows(job.catch_up(feed), run_reference_sql(JOBS[kind][1], awkward_dir))


def test_the_cancellation_join_lets_go_of_forgotten_messages(spark, tmp_path, arrive):
    job = originations.EarlyCancellations(spark, str(tmp_path / "job"))
    for numbers in (range(50), [50]):
        stream = arrive(
            [
                make_change(number, "new", 0, make_loan(str(number)))
                for number in numbers
            ]
        )
        query = job.start(with_state_ttl(stream, "1 millisecond"))
        query.awaitTermination()
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )
