"""Test that configuration tables have no size limit and that solvers report non-convergence."""

import math
from dataclasses import astuple

import pytest

from lendsight.functions.scoring import TIERED
from lendsight.learning.linear import LinearFit
from lendsight.learning.profile_mix import fit_profile_weights
from lendsight.learning.segments import segment_customers
from lendsight.operators.rollup import aggregate_customers
from lendsight.operators.synthetic import LoanGenerator, BorrowerProfile
from lendsight.portfolio.composition import compute_profile_coverage
from lendsight.portfolio.yields import solve_customer_yields
from lendsight.risk.scenarios import iter_valid_models
from lendsight.sources import tables
from tests.support import assert_same_rows, make_scored_book, make_df, make_loan


def make_profiles_df(spark, amount_ranges):
    rows = [
        (f"p{i:03}", low, high, 0.0, 10.0, 0.5)
        for i, (low, high) in enumerate(amount_ranges)
    ]
    return make_df(spark, "risk_profiles", rows)


def test_handles_profiles_spanning_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(tables, "PAGE_ROWS", 100)
    profiles = make_profiles_df(
        spark, [(10.0 * n + 1, 10.0 * n + 9) for n in range(200)]
    )
    book = make_scored_book(
        spark,
        [make_loan(amount=10.0 * n + 5) for n in range(201) for _ in range(n % 2 + 1)],
    )
    expected_counts = {f"p{n:03}": n % 2 + 1 for n in range(200)}
    assert_same_rows(
        compute_profile_coverage(book, profiles).select("profile", "loans"),
        [*expected_counts.items(), ("", 1)],
    )
    assert_same_rows(
        fit_profile_weights(book, profiles).select("profile", "fitted_weight"),
        [(name, count / 300) for name, count in expected_counts.items()],
    )


def test_supports_many_models_and_generator_profiles(spark):
    candidates = make_df(
        spark, "score_models", [(n, "m", *astuple(TIERED)) for n in range(10_001)]
    )
    assert [model_id for model_id, _ in iter_valid_models(candidates)] == list(
        range(10_001)
    )
    profiles = tuple(
        BorrowerProfile(str(n), 1 / 300, 1.0, 2.0, 3.0, 4.0) for n in range(300)
    )
    assert LoanGenerator(20, profiles=profiles).generate(spark).count() == 20


def test_fits_extreme_feature_values_without_clipping(spark):
    training_rows = [(0.5, 0.0, 100), (0.8, -1e300, 100)]
    model = LinearFit.train(
        tables.create_local_df(
            spark, training_rows, "label double, x double, count int"
        ),
        "binomial",
    )
    assert model.coefficients["x"] * -1e300 == pytest.approx(math.log(4))


def test_solvers_report_non_convergence(spark, caplog):
    book = make_scored_book(
        spark, [make_loan("1", str(n % 9), 1.0 + n, 9.0, 1 + n) for n in range(30)]
    )
    fit_profile_weights(
        book, make_profiles_df(spark, [(0.0, 20.0), (5.0, 40.0)]), max_iterations=2
    )
    assert "profile weights did not settle in 2" in caplog.text
    segment_customers(aggregate_customers(book), max_passes=1)
    assert "segments did not settle in 1" in caplog.text
    with pytest.raises(Exception, match="did not settle in 1 steps"):
        solve_customer_yields(book, max_steps=1).collect()
