"""Mixture weight estimation for borrower profiles, whose overlapping ranges rule out counting."""

import logging
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.scoring import read_book
from lendsight.portfolio.composition import with_matching_profiles
from lendsight.sources.tables import iter_pages, create_local_df, read_table

_NEGLIGIBLE_WEIGHT = 1e-6
_CONVERGENCE_TOLERANCE = 1e-14

_log = logging.getLogger(__name__)


def fit_profile_weights(
    loans: DataFrame, profiles: DataFrame, max_iterations: int = 2_000_000
) -> DataFrame:
    """Fit maximum-likelihood weights, modelling each profile as uniform over amount and rate.

    The likelihood depends only on the loan count per combination of matching profiles, computed in
    one pass. ``p`` rectangles form at most ``(4p + 1)^2`` combinations, regardless of input size.
    Logs a warning if the weights do not converge within ``max_iterations``.
    """
    amount_range = F.greatest(F.col("max_loan") - F.col("min_loan"), F.lit(0.0))
    area = amount_range * (F.col("max_interest") - F.col("min_interest"))
    profiles = profiles.withColumn("area", area).filter((area > 0) & (area < math.inf))
    valid_profiles = [row for page in iter_pages(profiles, "profile") for row in page]

    matched_df = with_matching_profiles(
        loans.select("loan_amount", "interest_rate"), profiles
    )
    combinations = sorted(
        row for row in matched_df.groupBy("fits").count().collect() if row.fits
    )
    counts = [count for _, count in combinations]
    weights = [1 / len(valid_profiles) for _ in valid_profiles]
    if combinations:
        names = [row.profile for row in valid_profiles]
        areas = [row.area for row in valid_profiles]
        densities = (
            np.array([np.isin(names, matches) for matches, _ in combinations]) / areas
        )
        weights = _fit_mixture_weights(
            densities, np.array(counts) / sum(counts), max_iterations
        )
    return create_local_df(
        loans.sparkSession,
        [
            (row.profile, row.probability, w, sum(counts))
            for row, w in zip(valid_profiles, weights)
        ],
        "profile string, probability double, fitted_weight double, loans_used bigint",
    )


def _fit_mixture_weights(
    densities: np.ndarray, shares: np.ndarray, max_iterations: int
) -> list[float]:
    """Run expectation-maximisation. The log-likelihood is concave, so the maximum is global."""
    weights = np.full(densities.shape[1], 1 / densities.shape[1])
    for _ in range(max_iterations):
        prev_weights = weights
        weights = weights * (shares / (densities @ weights) @ densities)
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        _log.warning(
            "the profile weights did not settle in %d iterations", max_iterations
        )
    weights[weights < _NEGLIGIBLE_WEIGHT] = 0
    return (weights / weights.sum()).tolist()


def profile_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower profile's fitted and target share of the loan book."""
    profiles = read_table(spark, data_dir, "risk_profiles")
    return fit_profile_weights(read_book(spark, data_dir), profiles)
