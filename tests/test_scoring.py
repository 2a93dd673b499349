from datetime import UTC, datetime

import pytest

from lendsight.functions.scoring import FLAT
from lendsight.operators.rollup import (
    category_report,
    build_customer_records,
    aggregate_customers,
)
from lendsight.operators.scoring import score_loans
from tests.support import assert_same_rows, make_scored_book, make_df, make_loan

# Inputs: amount, rate, term. Expected: repayment, monthly payment, tiered score, band, flat score.
BOUNDARY_CASES = {
    "top of first tier": (10000.0, 6.0, 36, 11800, 327.7778, 715, "Medium Risk", 548),
    "above first tier": (10000.0, 6.01, 36, 11803, 327.8611, 634, "High Risk", 547),
    "top of second tier": (10000.0, 10.0, 36, 13000, 361.1111, 587, "High Risk", 508),
    "above second tier": (10000.0, 10.01, 36, 13003, 361.1944, 486, "High Risk", 508),
    "exactly 750": (12000.0, 3.0, 36, 13080, 363.3333, 750, "Low Risk", 576),
    "just under 750": (12001.0, 3.0, 36, 13081.09, 363.3636, 749, "Medium Risk", 575),
    "exactly 650": (4000.0, 6.5, 96, 6080, 63.3333, 650, "Medium Risk", 579),
    "just under 650": (4001.0, 6.5, 96, 6081.52, 63.3492, 649, "High Risk", 578),
    "all three caps": (200000.0, 15.0, 120, 500000, 4166.6667, 430, "High Risk", 450),
    "upper clamp": (1000.0, -10.0, 12, 900, 75, 850, "Low Risk", 705),
    "lower clamp": (1000.0, 15.0, -1200, -14000, 11.6667, 300, "High Risk", 300),
    "zero rate": (1200.0, 0.0, 12, 1200, 100, 783, "Low Risk", 604),
    "fractional years": (1000.0, 5.0, 18, 1075, 59.7222, 725, "Medium Risk", 558),
}


def test_scores_at_tier_band_and_cap_boundaries(spark):
    loans_df = make_df(
        spark,
        "loans",
        [make_loan(case, "c", *row[:3]) for case, row in BOUNDARY_CASES.items()],
    )
    tiered_rows = {row.loan_id: row for row in score_loans(loans_df).collect()}
    flat_scores = {
        row.loan_id: row.credit_risk_score
        for row in score_loans(loans_df, FLAT).collect()
    }
    for case, (
        *_,
        repayment,
        monthly_payment,
        score,
        band,
        flat_score,
    ) in BOUNDARY_CASES.items():
        row = tiered_rows[case]
        assert row.total_repayment == pytest.approx(repayment, abs=1e-4), case
        assert row.monthly_payment == pytest.approx(monthly_payment, abs=1e-4), case
        assert (row.credit_risk_score, row.risk_category, flat_scores[case]) == (
            score,
            band,
            flat_score,
        )


def test_weighted_score_is_exact_across_magnitudes(spark):
    loans = [
        make_loan(customer="749.99 in doubles", amount=11185.04, rate=3.0),
        *[make_loan(customer="beyond 64 bits", amount=1e21, rate=3.0)] * 3,
        make_loan(customer="tipped by a cent", amount=1e21, rate=3.0),
        make_loan(customer="tipped by a cent", amount=0.01, rate=15.0),
        make_loan(customer="beyond any decimal", amount=1e300, rate=3.0),
        make_loan(customer="beyond any decimal", amount=1e298, rate=15.0),
        make_loan(customer="no weight", amount=4e-7),
    ]
    scores_df = aggregate_customers(make_scored_book(spark, loans)).select(
        "customer_id", "avg_risk_score"
    )
    assert dict(scores_df.collect()) == {
        "749.99 in doubles": 750,
        "beyond 64 bits": 706,
        "tipped by a cent": 705,
        "beyond any decimal": 703,
        "no weight": 0,
    }


def test_risk_category_uses_weighted_score_not_majority_band(spark):
    loans = [make_loan("1", None, amount=1200.0, rate=0.0, term=12)] * 2 + [
        make_loan("2", "", rate=10.0)
    ]
    as_of = datetime(2025, 5, 6, 7, 8, 9, 999, UTC)
    monthly_payment = 200 + 13000 / 36
    expected_metrics = (
        12400.0,
        15400.0,
        monthly_payment,
        624,
        "High Risk",
        2,
        0,
        1,
        monthly_payment * 12 / 12400,
        0.8,
    )
    records_df = build_customer_records(make_scored_book(spark, loans), as_of)
    assert_same_rows(
        records_df, [("", *expected_metrics, as_of.replace(microsecond=0))]
    )


def test_report_averages_customer_totals_and_sorts_largest_category_first(spark):
    loans = [make_loan(customer=name) for name in "aabc"] + [
        make_loan(customer="d", rate=15.0)
    ]
    loans += [make_loan(customer=name, rate=1.0) for name in "ef"]
    assert category_report(
        aggregate_customers(make_scored_book(spark, loans))
    ).collect() == [
        ("Medium Risk", 3, 40_000 / 3),
        ("Low Risk", 2, 10_000),
        ("High Risk", 1, 10_000),
    ]
