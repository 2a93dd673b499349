import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from lendsight.operators.rollup import (
    BOOK_DATE,
    CUSTOMER_COLUMNS,
    customer_rollup,
)
from lendsight.plans.customer_load import (
    job_flat_to_json,
    job_tiered_to_table,
    load_to_json,
    load_to_table,
    build_table_report,
)
from lendsight.plans.incremental_load import IncrementalLoad, job_incremental_load
from lendsight.plans.loan_files import generate_csv
from lendsight.stages.customers import customer_output_record
from lendsight.stages.outputs import sink_json_lines, sink_table_overwrite
from tests import exact_model
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    HEADER_LINE,
    START,
    assert_same_rows,
    get_file_mtimes,
    run_reference_sql,
    write_lines,
    write_tables,
)

TIMESTAMP_COLUMN = "processing_timestamp"


def read_json_objects(output_dir):
    text = "".join(part_file.read_text() for part_file in output_dir.glob("part-*"))
    return [json.loads(line) for line in text.splitlines()]


@pytest.mark.parametrize(
    ("job", "score"),
    [(job_tiered_to_table, exact_model.tiered), (job_flat_to_json, exact_model.flat)],
)
def test_jobs_match_python_reference_implementation(spark, awkward_dir, job, score):
    loans = exact_model.parse_lines(
        line[-1] for line in generate_edge_case_tables()["loan_lines"]
    )
    expected = list(exact_model.customer_rows(loans, score))
    assert_same_rows(job(spark, awkward_dir).select(*CUSTOMER_COLUMNS), expected)


def test_csv_to_report_matches_hand_computed_values(spark, tmp_path):
    scores_by_line = {
        "1,ann,2000,3,36,2024-01-01": 755,
        "2,bo,10000,5,60,2024-01-01": 735,
        "3,bo,30000,8,12,2024-01-01": 593,
        "4,cy,20000,12,120,2024-01-01": 476,
        "5,di,4000,6,24,2024-01-01": 714,
        "6,di,-4000,1,24,2024-01-01": None,
    }
    load_to_table(
        spark,
        write_lines(tmp_path / "in.csv", [HEADER_LINE, *scores_by_line]),
        "by_hand",
    )
    customers = spark.table("by_hand").select("customer_id", "avg_risk_score")
    assert dict(customers.collect()) == {
        "ann": 755,
        "bo": (735 + 3 * 593) // 4,
        "cy": 476,
        "di": 714,
    }
    assert build_table_report(spark, "by_hand").collect() == [
        ("High Risk", 2, 30_000),
        ("Low Risk", 1, 2000),
        ("Medium Risk", 1, 4000),
    ]


@pytest.mark.parametrize("job", [job_tiered_to_table, job_incremental_load])
def test_byte_order_mark_is_handled_consistently_across_archived_lines(
    spark, tmp_path, job
):
    lines = [
        (line_id, "f", "b", START, "\ufeffloan_id,bom,100,5,12,d")
        for line_id in range(2)
    ]
    customers = job(spark, write_tables(tmp_path, loan_lines=lines))
    assert_same_rows(customers.select("customer_id", "total_loans"), [("bom", 200.0)])


def test_ignores_marker_and_hidden_files(spark, tmp_path, caplog):
    load_to_table(
        spark, write_lines(tmp_path / "a.csv", ["1,ann,100,5,12,"]), "guarded"
    )
    for filename in ("_SUCCESS", "_b.csv"):
        write_lines(tmp_path / "in" / filename, ["2,bo,7,5,12,"])
    with pytest.raises(FileNotFoundError):
        load_to_table(spark, str(tmp_path / "in"), "guarded")
    assert "_b.csv is not read" in caplog.text and "_SUCCESS" not in caplog.text
    assert_same_rows(spark.table("guarded").select("customer_id"), [("ann",)])


def test_jobs_do_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    input_dir = str(tmp_path / "in_rejects")
    parquet_dir = str(tmp_path / "book")
    generate_csv(spark, 20, 0, input_dir)
    spark.range(3).write.parquet(parquet_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    for output_dir in (
        input_dir,
        f"{input_dir}/inside",
        str(tmp_path),
        str(tmp_path / "in"),
        parquet_dir,
    ):
        with pytest.raises(FileExistsError):
            load_to_json(spark, input_dir, output_dir)
    with pytest.raises(FileExistsError):
        generate_csv(spark, 20, 0, parquet_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("stored", [sink_table_overwrite, sink_json_lines])
def test_records_round_trip_through_each_output_format(spark, awkward_dir, stored):
    assert_same_rows(
        stored(spark, awkward_dir), run_reference_sql(customer_rollup, awkward_dir)
    )


def test_rerun_overwrites_customers_and_rejects(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", ["\ufeff" + HEADER_LINE, "1,ann,100,5,12,", "oops"], "\r\n"
    )
    second_file = write_lines(
        tmp_path / "more/b.csv", ["2,bo,7,5,12,", HEADER_LINE, "3,bo,-1,5,12,"]
    )

    def read_output_tables():
        customers = spark.table("lending.customers").select(
            "customer_id", "total_loans"
        )
        rejects = spark.table("lending.customers_rejects").select(
            "raw_line", "reject_reason"
        )
        return dict(customers.collect()), dict(rejects.collect())

    load_to_table(spark, str(tmp_path), "lending.customers")
    negative_amount_reject = {"3,bo,-1,5,12,": "non_positive_amount"}
    assert read_output_tables() == (
        {"ann": 100, "bo": 7},
        {"oops": "malformed", **negative_amount_reject},
    )
    load_to_table(spark, second_file, "lending.customers")
    assert read_output_tables() == ({"bo": 7}, negative_amount_reject)


@pytest.mark.parametrize("path", ["absent.csv", "*.csv", "empty"])
def test_missing_input_fails_before_writing(spark, tmp_path, path):
    (tmp_path / "empty" / "also empty").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        load_to_table(spark, str(tmp_path / path), "never_made.customers")
    assert not spark.catalog.databaseExists("never_made")


def test_json_output_has_one_complete_record_per_line(spark, tmp_path):
    input_path = write_lines(tmp_path / "in.csv", ["1,,1200,0,12,", "2,x,1,2,0,"])
    for _ in range(2):
        load_to_json(spark, input_path, str(tmp_path / "out"), as_of=BOOK_DATE)
    [record] = read_json_objects(tmp_path / "out")
    assert len(record) == 12
    assert (record["customer_id"], record["avg_risk_score"]) == ("", 604)
    assert record[TIMESTAMP_COLUMN] == "2025-03-01 00:00:00"
    [reject] = read_json_objects(tmp_path / "out_rejects")
    assert reject["reject_reason"] == "zero_term"


def test_incremental_load_ingests_each_file_exactly_once(spark, tmp_path):
    class FailAfterWriteLoad(IncrementalLoad):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            raise RuntimeError("stopped")

    landing_dir = tmp_path / "landing"
    table_dir = str(tmp_path / "table")
    loader = IncrementalLoad(spark, table_dir)

    def load_customer_totals():
        customers = loader.load_new_files(str(landing_dir))
        return customers.select("customer_id", "total_loans", "last_delivered_at")

    def to_utc_datetime(epoch_seconds):
        return datetime.fromtimestamp(epoch_seconds, UTC)

    write_lines(
        landing_dir / "delivered=5000000" / "a.csv", [HEADER_LINE, "1,ann,100,5,12,"]
    )
    assert_same_rows(load_customer_totals(), [("ann", 100.0, to_utc_datetime(5))])

    write_lines(
        landing_dir / "delivered=3000000" / "b.csv",
        ["2,ann,20,5,12,", "3,bo,7,5,12,", "oops"],
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailAfterWriteLoad(spark, table_dir).load_new_files(str(landing_dir))

    os.utime(write_lines(landing_dir / "decades late.csv", ["4,bo,1,5,12,"]), (9, 9))
    expected = [("ann", 120.0, to_utc_datetime(5)), ("bo", 8.0, to_utc_datetime(9))]
    assert_same_rows(load_customer_totals(), expected)
    assert_same_rows(loader.quarantine.read().select("raw_line"), [("oops",)])

    mtimes_before = get_file_mtimes(table_dir)
    assert_same_rows(load_customer_totals(), expected)
    assert get_file_mtimes(table_dir) == mtimes_before
