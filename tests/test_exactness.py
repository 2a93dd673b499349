"""Test that scores, ranks and peak payments stay exact for extreme amounts and dates."""

import math
import random
import sys
from fractions import Fraction

import pytest

from lendsight.operators.rollup import aggregate_customers
from lendsight.portfolio.exposure import rank_customers, rank_top_exposures
from lendsight.portfolio.repayments import find_peak_months
from lendsight.queries import QUERIES
from tests import exact_model as exact
from tests.support import (
    START,
    assert_same_rows,
    make_scored_book,
    make_change,
    make_loan,
    run_concurrently,
    write_tables,
)

AMOUNTS = [
    5e-324,
    4e-7,
    0.01,
    900.0,
    3e9 + 0.25,
    2.0**62,
    7e18,
    2e22,
    1e24,
    1e60,
    1e60,
    1e300,
]
_draw = random.Random(3)
LOANS = [
    make_loan(
        str(i),
        f"c{i % 25}",
        _draw.choice(AMOUNTS),
        _draw.choice([-1.0, 3.0, 8.0, 15.0]),
    )
    for i in range(75)
]
LOANS_BY_CUSTOMER = exact.group_by_customer(LOANS)
SCORES = [
    (customer, exact.customer_score(loans))
    for customer, loans in LOANS_BY_CUSTOMER.items()
]
FLAT_SCORES = [
    (customer, exact.customer_score(loans, exact.flat))
    for customer, loans in LOANS_BY_CUSTOMER.items()
]


def alerts():
    for change_id, (_, customer, *terms, _) in enumerate(LOANS):
        prior_loans = (
            LOANS_BY_CUSTOMER[customer] + LOANS_BY_CUSTOMER[customer][: change_id // 25]
        )
        old_score = exact.customer_score(prior_loans)
        new_score = exact.customer_score([*prior_loans, terms])
        if exact.band(old_score) != exact.band(new_score):
            yield change_id, old_score, new_score


def report():
    for band in exact.BANDS:
        customer_loans = [
            LOANS_BY_CUSTOMER[customer]
            for customer, score in SCORES
            if exact.band(score) == band
        ]
        total = sum(Fraction(terms[0]) for loans in customer_loans for terms in loans)
        yield band, len(customer_loans), float(total / len(customer_loans))


EXPECTED = {
    "customer_rollup": ("customer_id avg_risk_score", SCORES),
    "job_tiered_to_table": ("customer_id avg_risk_score", SCORES),
    "job_incremental_load": ("customer_id avg_risk_score", SCORES),
    "stream_customer_table": ("customer_id avg_risk_score", SCORES),
    "customer_score_history": ("customer_id avg_risk_score", SCORES),
    "customer_table_refresh": ("customer_id new_score", SCORES),
    "job_flat_to_json": ("customer_id avg_risk_score", FLAT_SCORES),
    "score_model_comparison": ("customer_id flat_score", FLAT_SCORES),
    "stream_band_alerts": ("change_id old_score new_score", list(alerts())),
    "stream_category_report": (
        "overall_risk_category count avg_loan_amount",
        list(report()),
    ),
    "marginal_loan_impact": (
        "customer_id score_without",
        [
            (customer, exact.customer_score(loans[:i] + loans[i + 1 :]))
            for customer, loans in LOANS_BY_CUSTOMER.items()
            for i in range(len(loans))
        ],
    ),
    "customer_percentiles": (
        "customer_id exposure_rank",
        [
            (
                customer,
                1
                + sum(
                    exact.total_weight(other_loans) > exact.total_weight(loans)
                    for other_loans in LOANS_BY_CUSTOMER.values()
                ),
            )
            for customer, loans in LOANS_BY_CUSTOMER.items()
        ],
    ),
    "peak_monthly_payment": (
        "customer_id peak_payment",
        [
            (
                customer,
                sum(
                    exact.to_millionths(exact.repayment(*terms) / 36) for terms in loans
                )
                / 10**6,
            )
            for customer, loans in LOANS_BY_CUSTOMER.items()
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("vast"),
        loans=LOANS,
        loan_lines=[
            (n, "f", "b", START, ",".join(map(str, row))) for n, row in enumerate(LOANS)
        ],
        loan_changes=[make_change(n, "new", n, row) for n, row in enumerate(LOANS)],
    )
    return run_concurrently(
        request, "name", lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_results_match_arbitrary_precision_arithmetic_at_all_magnitudes(results, name):
    columns, expected = EXPECTED[name]
    assert_same_rows(results[name].result().select(columns.split()), expected)


def test_weighted_score_is_exact_for_very_large_amounts(spark):
    max_float = sys.float_info.max
    loans = [make_loan(amount=1e24, rate=3.0), make_loan(amount=1e22, rate=15.0)]
    loans += [
        make_loan("1", "d", max_float, 3.0),
        make_loan("1", "d", max_float, 3.0),
        make_loan("1", "d", 1e-6, 15.0),
    ]
    customers = aggregate_customers(make_scored_book(spark, loans)).select(
        "customer_id", "avg_risk_score", "exact_total"
    )
    assert_same_rows(customers, [("c", 703, 1.01e24), ("d", 705, math.inf)])


def test_ranking_distinguishes_large_totals_differing_by_one_millionth(spark):
    loans = [
        make_loan("1", "a", 2e10, 15.0),
        make_loan("2", "b", 2e10, 15.0),
        make_loan("3", "b", 1e-6, 15.0),
    ]
    customers = aggregate_customers(make_scored_book(spark, loans))
    expected = [("b", 1), ("a", 2)]
    assert_same_rows(
        rank_top_exposures(customers).select("customer_id", "place"), expected
    )
    assert_same_rows(
        rank_customers(customers).select("customer_id", "exposure_rank"), expected
    )


def test_peak_months_beyond_year_9999(spark):
    loans = [
        make_loan("1", "only", 1200.0, 0.0, 12, "9999-12-31"),
        make_loan("2", "larger later", 100.0, 0.0, 1, "2024-01-01"),
        make_loan("3", "larger later", 90_000.0, 0.0, 9, "9999-12-01"),
        make_loan("4", "after a rebate", 1200.0, 100.0, 2**63 - 1, "9999-06-01"),
        make_loan("5", "after a rebate", 1200.0, -50.0, 120, "9999-06-01"),
    ]
    peaks = find_peak_months(make_scored_book(spark, loans))
    assert_same_rows(
        peaks.selectExpr(
            "customer_id", "year(peak_month)", "month(peak_month)", "peak_payment"
        ),
        [
            ("only", 10000, 1, 100.0),
            ("larger later", 10000, 1, 1e4),
            ("after a rebate", 10009, 7, 100.0),
        ],
    )
