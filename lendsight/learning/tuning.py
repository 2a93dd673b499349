"""Score parameter tuning to match a target distribution over the three risk categories."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, fields, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.functions.scoring import (
    LOW_RISK_FROM,
    MEDIUM_RISK_FROM,
    BUILTIN_MODELS,
    ScoreModel,
)
from lendsight.operators.portions import SkewAwareAggregator
from lendsight.operators.rollup import aggregate_customer_scores
from lendsight.operators.scoring import read_book
from lendsight.risk.scenarios import batch_models, iter_valid_models
from lendsight.session import pinned
from lendsight.sources.tables import create_local_df, read_table

# Target shares of low-, medium- and high-risk customers.
TARGET_SHARES = (0.3, 0.4, 0.3)

# Base step size for each parameter, as a fraction of its value.
_STEP_SIZES = {
    **dict.fromkeys(["base_low", "base_mid", "base_high"], 0.04),
    **dict.fromkeys(["low_rate_limit", "mid_rate_limit"], 0.2),
    **dict.fromkeys(["term_divisor", "amount_divisor", "rate_weight"], 0.3),
    **dict.fromkeys(["term_cap", "amount_cap", "rate_cap"], 0.3),
}

# The large step escapes plateaus; the small steps fine-tune near the target.
_STEP_MULTIPLIERS = (1, 4, 1 / 4, 1 / 16)

_SEARCH_PATH_SCHEMA = (
    "step bigint, move string, "
    + "".join(f"{parameter.name} double, " for parameter in fields(ScoreModel))
    + "low_share double, medium_share double, high_share double, misplaced_share double, "
    "is_best boolean"
)

NamedModels = Iterable[tuple[str, ScoreModel]]


@dataclass(frozen=True)
class _Trial:
    """An evaluated model, the search move that produced it and its customer score histogram."""

    move: str
    model: ScoreModel
    customers: Counter[int]

    def shares(self) -> list[float]:
        """Return the shares of low-, medium- and high-risk customers."""
        bands = np.digitize(list(self.customers), [LOW_RISK_FROM, MEDIUM_RISK_FROM])
        counts = np.bincount(bands, list(self.customers.values()), minlength=3)
        return (counts / counts.sum()).tolist()

    def misplaced(self, targets: Sequence[float]) -> float:
        """Return the share of customers who would have to change category to match ``targets``."""
        return (
            sum(abs(actual - target) for actual, target in zip(self.shares(), targets))
            / 2
        )

    def score_at(self, quantile: float) -> float:
        """Return the customer score at the given quantile."""
        scores = list(self.customers)
        counts = list(self.customers.values())
        return float(
            np.quantile(scores, quantile, weights=counts, method="inverted_cdf")
        )


def search_parameters(
    loans: DataFrame,
    initial_models: NamedModels,
    targets: Sequence[float] = TARGET_SHARES,
    tolerance: float = 0.01,
    max_steps: int = 12,
) -> DataFrame:
    """Hill-climb from the best of ``initial_models`` towards the target shares; return the path.

    Each step first rescales all bases, weights and caps together, preserving the loan ranking.
    If that does not reduce the error, it perturbs each parameter, including rate tiers, in both
    directions at several step sizes, all in one pass over the four scoring columns. The search
    stops when the misplaced share is within ``tolerance``, when no move improves it, or after
    ``max_steps``.
    """
    loans = pinned(
        loans.select("customer_id", "loan_amount", "interest_rate", "loan_term")
    )
    if loans.isEmpty():
        return create_local_df(loans.sparkSession, [], _SEARCH_PATH_SCHEMA)
    scales = Scales.of_amounts(loans)
    aggregator = SkewAwareAggregator(loans, "customer_id")

    def find_best_trial(models: NamedModels) -> _Trial:
        trials = _evaluate_models(aggregator, models, scales)
        return min(trials, key=lambda trial: trial.misplaced(targets))

    initial_trials = (
        find_best_trial(batch.items()) for batch in batch_models(initial_models)
    )
    path = [min(initial_trials, key=lambda trial: trial.misplaced(targets))]
    while (
        len(path) <= max_steps
        and (best_error := path[-1].misplaced(targets)) > tolerance
    ):
        trials = map(find_best_trial, _generate_candidates(path[-1], targets))
        improved = next(
            (trial for trial in trials if trial.misplaced(targets) < best_error), None
        )
        if improved is None:
            break
        path.append(improved)

    rows = [
        (
            step,
            trial.move,
            *astuple(trial.model),
            *trial.shares(),
            trial.misplaced(targets),
            trial is path[-1],
        )
        for step, trial in enumerate(path)
    ]
    return create_local_df(loans.sparkSession, rows, _SEARCH_PATH_SCHEMA)


def _evaluate_models(
    aggregator: SkewAwareAggregator, models: NamedModels, scales: Scales
) -> list[_Trial]:
    trials = [_Trial(move, model, Counter()) for move, model in models]
    scores = {f"score_{i}": trial.model.score() for i, trial in enumerate(trials)}
    scores_df = aggregate_customer_scores(
        aggregator.rows, scores, scales=scales, portions=aggregator
    )
    exploded_df = scores_df.select(F.posexplode(F.array(*scores)))
    # Safe to collect: each model has at most 552 distinct scores.
    for trial_index, score, count in (
        exploded_df.groupBy("pos", "col").count().collect()
    ):
        trials[trial_index].customers[score] = count
    return trials


def _generate_candidates(
    trial: _Trial, targets: Sequence[float]
) -> Iterator[NamedModels]:
    yield [("rescale", _rescale_model(trial, targets))]
    yield _perturb_parameters(trial.model)


def _rescale_model(trial: _Trial, targets: Sequence[float]) -> ScoreModel:
    """Scale and shift the score to align the target quantiles with the risk band thresholds."""
    model = trial.model
    medium_cutoff = trial.score_at(targets[2]) + 1
    low_cutoff = trial.score_at(1 - targets[0]) + 1
    scale = (LOW_RISK_FROM - MEDIUM_RISK_FROM) / max(low_cutoff - medium_cutoff, 1)
    shift = MEDIUM_RISK_FROM - scale * medium_cutoff
    return replace(
        model,
        base_low=model.base_low * scale + shift,
        base_mid=model.base_mid * scale + shift,
        base_high=model.base_high * scale + shift,
        term_divisor=model.term_divisor / scale,
        term_cap=model.term_cap * scale,
        amount_divisor=model.amount_divisor / scale,
        amount_cap=model.amount_cap * scale,
        rate_weight=model.rate_weight * scale,
        rate_cap=model.rate_cap * scale,
    )


def _perturb_parameters(model: ScoreModel) -> NamedModels:
    return [
        (
            f"{action} {name}",
            replace(model, **{name: getattr(model, name) * (1 + step) ** power}),
        )
        for multiplier in _STEP_MULTIPLIERS
        for name, step in _STEP_SIZES.items()
        for action, power in (("raise", multiplier), ("lower", -multiplier))
    ]


def score_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search path from the best built-in or candidate model towards a 30/40/30 split."""
    candidates = iter_valid_models(read_table(spark, data_dir, "score_models"))
    named_models = chain(BUILTIN_MODELS.items(), candidates)
    initial_models = ((f"start from {name}", model) for name, model in named_models)
    return search_parameters(read_book(spark, data_dir), initial_models)
