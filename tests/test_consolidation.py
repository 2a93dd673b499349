"""Tests for reject replay, the master table and restated reports. Malformed lines are synthetic."""

from datetime import timedelta

from lendsight.operators.rollup import CUSTOMER_COLUMNS
from lendsight.plans.customer_load import load_lines
from lendsight.plans.loan_history import LoanHistory
from lendsight.plans.master_table import build_master_table
from lendsight.plans.reject_replay import replay_rejects
from lendsight.portfolio.restatement import restate_report
from lendsight.sources.tables import read_table
from lendsight.stages.customers import risk_category_summary
from lendsight.streaming.live_book import stream_category_report
from tests import exact_model
from tests.support import (
    START,
    assert_same_rows,
    make_change,
    make_df,
    make_loan,
    run_reference_sql,
)


def make_lines_df(spark, lines):
    return make_df(
        spark,
        "loan_lines",
        [(n, "f", "b", START, line) for n, line in enumerate(lines)],
    )


def test_replay_recovers_each_loan_once(spark):
    status_by_line = {
        "1,ann,100,5,12,d": None,
        "2,bo,200,5,12,d": None,
        "1,ann,$100,5,12,d": "superseded",
        "3;ann;€300; 4.5% ;24 months;d": "superseded",
        '3,ann,"$1,300.50",\t4.5%,24.0,d,extra': "recovered",
        ",cy,10,-1%,6,": "recovered",
        ",cy,10,-1%,6.0,": "recovered",
        '4,cy,"1,30",5,12,d': "unusable",
        "5,cy,$-5,5,12,d": "unusable",
        "6,cy,$$5,5,12,d": "unusable",
        "7,cy,5,5,12 Months,d": "unusable",
        "8,cy,5,5,0.0,d": "unusable",
        "9;cy;5,5;5;12;d": "unusable",
        "loan_id;cy;5;5;12;d": "unusable",
        "": "unusable",
    }
    lines = make_lines_df(spark, status_by_line)
    load_lines(lines, "replay.customers")
    expected_lines = [
        *list(status_by_line)[:2],
        "3,ann,1300.5,4.5,24,d",
        *[",cy,10,-1,6,"] * 2,
    ]
    for _ in range(2):
        replayed_df = replay_rejects("replay.customers", lines)
        assert_same_rows(
            replayed_df.select("raw_line", "status"), list(status_by_line.items())[2:]
        )
        assert_same_rows(
            spark.table("replay.customers").select(*CUSTOMER_COLUMNS),
            list(exact_model.customer_rows(exact_model.parse_lines(expected_lines))),
        )
    assert replayed_df.filter(
        "(status = 'unusable') != (customer_id IS NULL)"
    ).isEmpty()


def test_master_table_build_quarantines_by_source_and_is_idempotent(spark):
    loans = make_df(
        spark,
        "loans",
        [make_loan("1"), make_loan("2"), make_loan("3", term=0), make_loan(None)],
    )
    changes = [make_change(7, "amend", 0, make_loan("2", amount=-1.0))] * 2 + [
        make_change(8, "cancel", 0, make_loan(""))
    ]
    lines = make_lines_df(spark, ["1,ann,100,5,12,d", "oops", "loan_id"])
    for _ in range(2):
        build_master_table(
            loans, lines, make_df(spark, "loan_changes", changes), "master.loans"
        )
    assert_same_rows(
        spark.table("master.loans"), [("1", "ann", 100.0, 5.0, 12, "d", "file", 0, 1)]
    )
    assert_same_rows(
        spark.table("master.loans_rejects").select(
            "source", "source_id", "reject_reason"
        ),
        [
            ("book", None, "zero_term"),
            ("book", None, "no_loan_id"),
            ("file", 1, "malformed"),
            ("feed", 7, "non_positive_amount"),
            ("feed", 8, "no_loan_id"),
        ],
    )


def test_restated_reports_match_initial_and_live_books(spark, awkward_dir, tmp_path):
    history = LoanHistory(spark, str(tmp_path))
    history.record(read_table(spark, awkward_dir, "loan_changes"))
    query_by_timestamp = {
        START - timedelta(9): risk_category_summary,
        START + timedelta(99): stream_category_report,
    }
    restated_df = restate_report(
        read_table(spark, awkward_dir, "loans"),
        history.versions(),
        [*query_by_timestamp] * 2,
    )
    for timestamp, query in query_by_timestamp.items():
        report = restated_df.filter(restated_df.as_of == timestamp).drop("as_of")
        assert_same_rows(report, run_reference_sql(query, awkward_dir))
