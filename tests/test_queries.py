"""Test the built-in queries against their reference SQL and on edge-case inputs."""

import sys
from itertools import product
from pathlib import Path

import pytest

from lendsight.plain_sql import has_sql
from lendsight.queries import QUERIES
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    START,
    assert_same_rows,
    make_change,
    make_loan,
    run_reference_sql,
    routes_for_large_tables,
    run_concurrently,
    write_tables,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
CATALOGUE_PATH = Path(__file__).parent.parent / "docs" / "queries.md"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    """Write a dataset of valid loans with values at the limits of their numeric types."""
    max_float = sys.float_info.max
    min_subnormal = 5e-324
    amounts = [min_subnormal, 900.0, 1e30, max_float]
    rates = [-max_float, 0.0, 5.0, max_float]
    terms = [-(2**63), 1, 36, 2**63 - 1]
    issue_dates = ["2023-05-05", "9990-01-01"]
    loans = [
        make_loan(str(i), str(i % 11), *values, issued=issue_dates[i % 2])
        for i, values in enumerate(product(amounts, rates, terms))
    ]
    lines = [",".join(map(str, row)) for row in loans]
    tables = generate_edge_case_tables() | {
        "loans": loans,
        "loan_lines": [(n, "f", "b", START, line) for n, line in enumerate(lines)],
        "loan_changes": [make_change(n, "new", n, row) for n, row in enumerate(loans)],
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), **tables)


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_dir):
    return run_concurrently(
        request, "name", lambda name: QUERIES[name](spark, small_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    def run_query(name):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with routes_for_large_tables(spark):
        return run_concurrently(request, "name", run_query)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_concurrently(
        request, "name", lambda name: QUERIES[name](spark, empty_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_extreme_data(request, spark, extreme_dir):
    return run_concurrently(
        request, "name", lambda name: QUERIES[name](spark, extreme_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_sample_data, small_dir, name):
    assert_same_rows(
        on_sample_data[name].result(), run_reference_sql(QUERIES[name], small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(on_awkward_data, awkward_dir, name):
    expected = run_reference_sql(QUERIES[name], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(on_awkward_data[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_documented_columns_on_empty_tables(on_empty_tables, name):
    expected_row_counts = {
        "loan_column_profile": 6,
        "score_weights_fit": 6,
        "band_cutoff_calibration": 3,
        "profile_range_coverage": 1,
        "portfolio_loss_distribution": 1000,
    }
    result = on_empty_tables[name].result()
    assert result.num_rows == expected_row_counts.get(name, 0)
    [catalogue_entry] = [
        line
        for line in CATALOGUE_PATH.read_text().splitlines()
        if f"[`{name}`]" in line
    ]
    assert catalogue_entry.endswith(f"| {', '.join(result.column_names)} |")


@pytest.mark.parametrize("name", QUERIES)
def test_succeeds_on_valid_loans_with_extreme_values(on_extreme_data, name):
    assert on_extreme_data[name].exception() is None
