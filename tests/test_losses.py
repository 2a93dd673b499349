from statistics import NormalDist

import numpy as np
import pytest

from lendsight.risk.backtest import with_outcomes
from lendsight.risk.losses import simulate_losses
from tests.support import assert_same_rows, make_scored_book, make_df, make_loan


@pytest.fixture(scope="module")
def loans(spark):
    """Return loans for 500 customers with a 20% default rate, 3 with 100% and 7 unlabelled."""
    rates = [15.0] * 500 + [5.0] * 3 + [1.0] * 7
    book = make_scored_book(
        spark,
        [make_loan(str(n), str(n), 1000.0, rate) for n, rate in enumerate(rates)] * 2,
    )
    outcomes = [(str(n), int(n % 5 == 0 or n >= 500), 1) for n in range(503)]
    return with_outcomes(book, make_df(spark, "loan_outcomes", outcomes), "left")


def test_simulated_losses_follow_one_factor_model(loans):
    scenarios = simulate_losses(loans).toPandas().sort_values("scenario")
    normal = NormalDist()
    systematic_factors = np.array(
        [normal.inv_cdf((k - 0.5) / 1000) for k in range(1, 1001)]
    )
    default_rates = np.array(
        [
            *map(
                normal.cdf,
                (normal.inv_cdf(0.2) + 0.15**0.5 * systematic_factors) / 0.85**0.5,
            )
        ]
    )

    assert scenarios.expected_loss.tolist() == pytest.approx(
        2000 * (500 * default_rates + 3)
    )
    assert (scenarios.loss == 2000 * scenarios.defaults).all()
    z_scores = (scenarios.defaults - 3 - 500 * default_rates) / np.sqrt(
        500 * default_rates * (1 - default_rates)
    )
    assert abs(z_scores.mean()) < 0.15 and 0.9 < z_scores.std() < 1.1
    assert abs(z_scores.autocorr()) < 0.15
    for row in scenarios.itertuples():
        tail = scenarios.loss[scenarios.loss >= row.loss]
        assert (row.tail_share, row.tail_loss) == pytest.approx(
            (len(tail) / 1000, tail.mean())
        )


def test_simulation_depends_on_seed_not_partitioning(loans):
    baseline = simulate_losses(loans, 20).collect()
    assert_same_rows(simulate_losses(loans.repartition(3), 20), baseline)
    assert sorted(simulate_losses(loans, 20, seed=1).collect()) != sorted(baseline)
