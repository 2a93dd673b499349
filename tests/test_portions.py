"""Test that per-customer aggregations scale by adding tasks rather than memory per task."""

from dataclasses import replace

import pytest

from lendsight.functions.scoring import TIERED
from lendsight.learning.tuning import search_parameters
from lendsight.operators import portions, skew
from lendsight.portfolio.repayments import find_peak_months
from lendsight.risk import scenarios
from tests.support import (
    assert_same_rows,
    make_scored_book,
    finished_stages,
    make_loan,
    to_sorted_rows,
)

MODELS = [replace(TIERED, base_low=780.0 + 20 * i) for i in range(2)]
NUM_LOANS = 900


@pytest.fixture
def book(spark):
    """Return a skewed book: one hot key has a third of the loans, other customers two each."""
    customer_ids = [
        None if n % 3 == 0 else str(n % (NUM_LOANS // 2)) for n in range(NUM_LOANS)
    ]
    rows = [
        make_loan(
            str(n),
            customer_id,
            500.0 + 37 * n,
            n % 15.0,
            1 + n % 7,
            f"2024-0{1 + n % 8}-15",
        )
        for n, customer_id in enumerate(customer_ids)
    ]
    return make_scored_book(spark, rows)


@pytest.fixture
def assert_portioned(spark, monkeypatch):
    """Return a check that a small per-task memory budget yields more tasks and the same rows."""

    def check(job):
        expected = to_sorted_rows(job())
        parallelism = spark.sparkContext.defaultParallelism
        min_tasks = 2 * max(parallelism, 8)
        monkeypatch.setattr(portions, "TASK_BYTES", 300 * NUM_LOANS // min_tasks)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
        with finished_stages(spark) as stages:
            assert_same_rows(job(), expected)
        [repartitioned_stage] = [
            stage for stage in stages if stage.numTasks() >= min_tasks
        ]
        assert 2 * NUM_LOANS / 3 <= repartitioned_stage.shuffleReadRecords() < NUM_LOANS

    return check


def test_parameter_search(book, assert_portioned):
    assert_portioned(lambda: search_parameters(book, zip("ab", MODELS), max_steps=0))


def test_model_sweep(book, assert_portioned):
    assert_portioned(lambda: scenarios.sweep_models(book, enumerate(MODELS)))


def test_model_sweep_detects_hot_keys_once_across_passes(book, monkeypatch):
    sampled_keys = []
    monkeypatch.setattr(portions, "TASK_BYTES", 100 * NUM_LOANS)
    monkeypatch.setattr(
        portions, "hot_key_test", lambda df, key: sampled_keys.append(key)
    )
    monkeypatch.setattr(scenarios, "MODELS_PER_PASS", 1)
    bands_by_model = scenarios.sweep_models(book, enumerate(MODELS)).groupBy("model_id")
    assert_same_rows(
        bands_by_model.sum("loans", "customers"),
        [(0, NUM_LOANS, 301), (1, NUM_LOANS, 301)],
    )
    assert sampled_keys == ["customer_id"]


def test_peak_months(book, assert_portioned):
    assert_portioned(lambda: find_peak_months(book))
