"""Test helpers for building small tables, running queries and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import MAXYEAR, UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader

from lendsight.operators import skew
from lendsight.operators.scoring import build_scored_book
from lendsight.plain_sql import build_sql
from lendsight.quality import duplicates
from lendsight.risk import scenarios
from lendsight.schemas import INPUT_TABLES

HEADER_LINE = "loan_id,customer_id,loan_amount,interest_rate,loan_term,issue_date"

START = datetime(2025, 3, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_loan(
    loan_id="1", customer="c", amount=10_000.0, rate=5.0, term=36, issued="2024-01-15"
):
    return loan_id, customer, amount, rate, term, issued


def make_change(change_id, change_type, minute, fields, delay=0):
    """Build a change event at ``START`` plus ``minute`` minutes, published ``delay`` minutes later."""
    event_time = START + timedelta(minutes=minute)
    return (
        change_id,
        change_type,
        event_time,
        event_time + timedelta(minutes=delay),
        *fields,
    )


def make_arrow_table(name, rows):
    fields = [field.split() for field in INPUT_TABLES[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_scored_book(spark, loans):
    return build_scored_book(make_df(spark, "loans", loans))


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def write_lines(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def get_file_mtimes(folder):
    """Map each data file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@contextmanager
def opened_paths():
    """Record the paths passed to ``DataFrameReader.parquet`` inside the block."""
    paths, original_read = [], DataFrameReader.parquet

    def record_read(reader, *input_paths, **options):
        paths.extend(input_paths)
        return original_read(reader, *input_paths, **options)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield paths


@contextmanager
def finished_stages(spark):
    """Collect metrics for each Spark stage run in the block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += [
        stage
        for stage in map(store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def routes_for_large_tables(spark):
    """Force large-table code paths on small tables: hot keys, many partitions, shuffle joins."""
    with (
        patch.object(skew, "HOT_KEY_ROWS", 20),
        patch.object(skew, "TILE_ROWS", 4),
        patch.object(duplicates, "SHARD_BOOKINGS", 4),
        patch.object(scenarios, "MODELS_PER_PASS", 3),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def run_concurrently(request, param_name, func):
    """Run ``func`` for each selected test using the fixture; return completed futures by parameter.

    Spark overhead dominates on small tables, so running cases concurrently saves minutes.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [item.callspec.params[param_name] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_reference_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(build_sql(query)))


def to_sorted_rows(result):
    """Convert a DataFrame, an Arrow table or tuples to sorted tuples with UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_to_utc(column).to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(column):
    if (
        pa.types.is_date(column.type)
        and (pc.max(pc.year(column)).as_py() or 0) > MAXYEAR
    ):
        return column.cast(pa.string())
    return (
        column.cast(_ARROW_TYPES["timestamp"])
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row):
    # Round doubles and compare them last so that floating-point error cannot reorder rows.
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-13
        )
    return actual == expected
