"""Test the physical plan properties that determine query scalability on a large cluster."""

import re

import pytest

from lendsight.queries import QUERIES


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_loans", 0),
        ("scored_loans", 0),
        ("risk_factors", 0),
        ("suspect_loans", 0),
        ("repayment_schedule", 0),
        ("effective_annual_rate", 0),
        ("synth_profile_lookup", 0),
        ("customer_output_record", 1),
        ("customer_rollup", 1),
        ("file_reconciliation", 1),
        ("dropped_customers", 1),
        ("outstanding_balances", 1),
        ("masked_high_risk", 1),
        ("score_model_comparison", 1),
        ("rate_shock_migration", 2),
        ("customer_score_history", 2),
        ("peak_monthly_payment", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_rescans_or_slow_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert plan.count("FileScan") <= 1
    assert not re.search("Python|SortAggregate|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "customer_percentiles",
        "double_booked_loans",
        "expected_default_exposure",
        "profile_range_coverage",
        "score_model_sweep",
        "yearly_band_transitions",
    ],
)
def test_no_cross_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan_match = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of("customer_totals")
    )
    pushed_filters, read_schema = scan_match.groups()
    assert (
        "GreaterThan(loan_amount,0.0)" in pushed_filters
        and "EqualTo(loan_term,0)" in pushed_filters
    )
    assert "loan_id" not in read_schema and "issue_date" not in read_schema


def test_lines_and_dates_are_parsed_once(plan_of):
    assert plan_of("customer_output_record").count("split(raw_line") == 1
    assert plan_of("outstanding_balances").count("RLIKE") == 1


def test_top_exposures_are_limited_before_the_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan_of("top_exposures"))
