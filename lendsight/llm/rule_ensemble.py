"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile to column expressions."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import let

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A split condition: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def sql(self, struct_col: str) -> str:
        """Return the condition as a SQL string, which is much faster to build in bulk than a Column."""
        return f"{struct_col}.`{self.statistic}` {'>' if self.is_above else '<='} {self.threshold}D"

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[float, Rule], ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a single expression over a statistics struct."""

        def compute_log_odds(stats: Column) -> Column:
            terms = (
                _indicator(rule, stats) * weight for weight, rule in self.weighted_rules
            )
            return F.aggregate(F.array(F.lit(self.intercept), *terms), F.lit(0.0), add)

        return 1 / (1 + F.exp(-let(statistics, compute_log_odds)))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in self.weighted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    examples: DataFrame,
    num_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit on rows with a 0/1 ``label`` and a ``statistics`` struct of non-null doubles.

    The path to each node of a random forest becomes a rule. A logistic regression regularized by
    ``l1_penalty`` then weights the rules, and zero-weight rules are dropped. Returns the smoothed
    base rate if either class is missing. ``examples`` is scanned multiple times.
    """
    n_positive, n_total = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    baseline = RuleEnsemble(math.log((n_positive + 1) / (n_total - n_positive + 1)))
    if n_positive in (0, n_total):
        return baseline

    def assemble_features(exprs: Iterator[str]) -> DataFrame:
        features = array_to_vector(
            F.expr(f"array({', '.join(exprs)})").cast("array<double>")
        )
        return examples.select("label", features.alias("features"))

    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=256,
        minInfoGain=0.001,
        seed=seed,
    ).fit(assemble_features(f"statistics.`{name}`" for name in feature_names))
    rules = sorted(set(parse_tree_paths(forest.toDebugString, feature_names)))
    if not rules:
        return baseline

    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=50, tol=1e-5
    )
    predicates = (
        " AND ".join(condition.sql("statistics") for condition in rule)
        for rule in rules
    )
    model = lasso.fit(assemble_features(predicates))
    weighted_rules = zip(model.coefficients.toArray().tolist(), rules, strict=True)
    active_rules = sorted(
        (pair for pair in weighted_rules if pair[0]), key=lambda pair: -abs(pair[0])
    )
    return RuleEnsemble(model.intercept, tuple(active_rules))


def parse_tree_paths(debug_string: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Parse MLlib's ``toDebugString`` output and yield the conditions on the path to each node."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison == ">", float(threshold)
        )
        # A deeper split on the same feature and in the same direction makes the earlier one redundant.
        tightest = {
            (condition.statistic, condition.is_above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest.values()))


def _indicator(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule)).cast(
        "double"
    )
