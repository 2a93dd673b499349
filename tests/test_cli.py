import os
import subprocess
import sys
from pathlib import Path

import pytest

from lendsight import cli
from lendsight.plans.loan_book import loan_book_merge
from lendsight.plans.loan_history import LoanHistory
from lendsight.plans.monthly_store import MonthlyStore, scored_loans_by_month
from lendsight.plans.published import read_named_table
from lendsight.portfolio.exposure import top_exposures
from lendsight.queries import QUERIES
from lendsight.streaming.alerts import BandAlerts, stream_band_alerts
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output folders."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main([arg.format(data=small_dir, out=tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_generate_load_and_report(run, tmp_path):
    run("generate --rows 400 --seed 5 --output {out}/csv")
    assert "High Risk" in run("load --input {out}/csv --output cli.full --report")
    run(
        "load-new --landing {out}/csv --output {out}/table --publish-as cli.incremental"
    )
    for table in ("cli.full", "cli.incremental"):
        assert run(f"report --table {table}").count(" Risk") == 3

    run("load-json --input {out}/csv --output {out}/json --as-of 2025-01-02T03:04:05")
    assert any(
        "2025-01-02 03:04:05" in path.read_text()
        for path in tmp_path.glob("json/part-*")
    )


def test_table_is_readable_by_name_from_another_process(run, spark):
    lines_arg = "--lines {data}/loan_lines.parquet"
    run(f"load-archive {lines_arg} --output lasting.customers")
    assert "recovered" in run(f"replay {lines_arg} --table lasting.customers")
    warehouse_arg = (
        f"--conf spark.sql.warehouse.dir={spark.conf.get('spark.sql.warehouse.dir')}"
    )
    process = subprocess.run(
        [sys.executable, "-m", "lendsight", "report", "--table", "lasting.customers"],
        cwd=Path(cli.__file__).parent.parent,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"--master local[1] {warehouse_arg} pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.stdout.count(" Risk") == 3, process.stderr


def test_book_maintenance(run, spark, small_dir, tmp_path):
    loans_arg = "--loans {data}/loans.parquet"
    changes_arg = "--changes {data}/loan_changes.parquet"
    run(
        f"merge-book {loans_arg} {changes_arg} --output {{out}}/book --publish-as cli.book"
    )
    merged_df = read_named_table(spark, "cli.book")
    assert_same_rows(merged_df, run_reference_sql(loan_book_merge, small_dir))

    run(f"store-by-month {loans_arg} --output {{out}}/months")
    run(f"store-by-month {loans_arg} --output {{out}}/months --month unknown")
    summary = MonthlyStore(spark, f"{tmp_path}/months").summary()
    assert_same_rows(summary, run_reference_sql(scored_loans_by_month, small_dir))

    run(f"record-history {changes_arg} --output {{out}}/history")
    assert not LoanHistory(spark, f"{tmp_path}/history").versions().isEmpty()
    assert "High Risk" in run(
        f"restate {loans_arg} --history {{out}}/history --at 2025-03-10"
    )
    assert "update" in run(
        f"refresh {loans_arg} {changes_arg} --output {{out}}/customers"
    )
    run(f"export {loans_arg} --output {{out}}/csv")
    assert (tmp_path / "csv" / "_SUCCESS").exists()


def test_predict_uses_saved_model(run):
    loans_arg = "--loans {data}/loans.parquet"
    run(
        f"train {loans_arg} --outcomes {{data}}/loan_outcomes.parquet --output {{out}}/model"
    )
    assert "default_probability" in run(f"predict {loans_arg} --model {{out}}/model")


def test_stream_processes_all_available_input(run, spark, small_dir, tmp_path):
    command = "stream band-alerts --input {data}/loan_changes.* --output {out}"
    with pytest.raises(SystemExit, match="needs --loans"):
        run(command)
    run(command + " --loans {data}/loans.parquet")
    alerts_df = BandAlerts(spark, str(tmp_path)).result()
    assert_same_rows(alerts_df, run_reference_sql(stream_band_alerts, small_dir))


def test_query_command_lists_queries_and_writes_results(
    run, spark, small_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in QUERIES)

    run("query top_exposures --data {data} --output {out}/top")
    stored_df = spark.read.parquet(f"{tmp_path}/top")
    assert_same_rows(stored_df, run_reference_sql(top_exposures, small_dir))
