"""K-means customer segmentation, as an alternative to the fixed risk categories.

K-means needs many restarts to be reliable, and MLlib's initialisation depends on partitioning.
Restarts therefore run on a small grid of aggregated customers, and only the best result is
refined on the full dataset, which usually takes two or three passes.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.numbers import clamp
from lendsight.operators.rollup import aggregate_customers
from lendsight.operators.scoring import read_book
from lendsight.session import pinned

_FEATURE_COLUMNS = ("score_axis", "exposure_axis", "loans_axis")

# Cells are 0.25 standard deviations wide and clamped at +/-4, giving at most 33^3 cells.
_CELLS_PER_DEVIATION, _OUTERMOST_CELL = 4, 16

_RESTARTS = 20

# Refinement stops when at most this fraction of customers would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

_log = logging.getLogger(__name__)


def segment_customers(
    customers: DataFrame, num_segments: int = 3, seed: int = 0, max_passes: int = 100
) -> DataFrame:
    """Assign a ``segment`` by clustering on standardised score, log exposure and log loan count.

    Segments are numbered in ascending order of typical score. Logs a warning if clustering does
    not converge within ``max_passes``.
    """
    metrics_df = pinned(
        customers.select("customer_id", "avg_risk_score", "total_loans", "loans")
    )
    features_df = _standardise(metrics_df)
    cells = _aggregate_grid_cells(features_df)
    if not len(cells):
        return metrics_df.withColumn("segment", F.lit(0).cast("bigint"))
    rng = np.random.default_rng(seed)
    runs = [
        _cluster_cells(cells, num_segments, rng, max_passes) for _ in range(_RESTARTS)
    ]
    _, centroids = min(runs, key=lambda run: run[0])
    centroids = _refine_centroids(
        features_df, centroids[np.argsort(centroids[:, 0])], max_passes
    )
    return features_df.withColumn("segment", _nearest_centroid(centroids)).drop(
        *_FEATURE_COLUMNS
    )


def _standardise(customers: DataFrame) -> DataFrame:
    features = [F.col("avg_risk_score"), F.log("total_loans"), F.log("loans")]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    return customers.withColumns(
        {
            name: (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
            for name, feature, (mean, stddev) in zip(_FEATURE_COLUMNS, features, stats)
        }
    )


def _aggregate_grid_cells(features_df: DataFrame) -> np.ndarray:
    """Return the customer count and feature means per non-empty cell, in deterministic order."""
    cell_keys = [
        clamp(
            F.floor(F.col(name) * _CELLS_PER_DEVIATION),
            -_OUTERMOST_CELL,
            _OUTERMOST_CELL,
        )
        for name in _FEATURE_COLUMNS
    ]
    cells = (
        features_df.groupBy(cell_keys)
        .agg(F.count("*"), *map(F.avg, _FEATURE_COLUMNS))
        .collect()
    )
    return np.array([row[len(_FEATURE_COLUMNS) :] for row in sorted(cells)])


def _cluster_cells(
    cells: np.ndarray, num_segments: int, rng: np.random.Generator, max_passes: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ seeding; return the squared error and centroids."""
    counts, positions = cells[:, 0], cells[:, 1:]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((positions[:, None] - centroids) ** 2).sum(axis=2)

    centroids, seed_weights = np.empty((0, len(_FEATURE_COLUMNS))), counts
    while len(centroids) < num_segments and seed_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(positions, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = counts * squared_distances(centroids).min(axis=1)

    labels = None
    for _ in range(max_passes):
        prev_labels = labels
        labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        for segment in np.unique(labels):
            centroids[segment] = np.average(
                positions, axis=0, weights=counts * (labels == segment)
            )
    return counts @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    features_df: DataFrame, centroids: np.ndarray, max_passes: int
) -> np.ndarray:
    """Run Lloyd's algorithm over all customers until the segment assignments converge."""
    prev_centroids = None
    for _ in range(max_passes):
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else F.col("segment") != _nearest_centroid(prev_centroids)
        )
        stats = (
            features_df.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
            )
            .collect()
        )
        if sum(row.moved for row in stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in stats
        ):
            break
        prev_centroids = centroids
        centroids = centroids.copy()
        for row in stats:
            centroids[row.segment] = row.mean
    else:
        _log.warning("the segments did not settle in %d passes", max_passes)
    return prev_centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    # The feature vector's squared norm is the same for every centroid, so it can be omitted.
    distances = [
        sum(
            (
                x * x - 2 * x * F.col(name)
                for name, x in zip(_FEATURE_COLUMNS, centroid)
            ),
            F.lit(0.0),
        )
        for centroid in centroids.tolist()
    ]
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each customer's score, exposure, loan count and segment (one of three)."""
    return segment_customers(aggregate_customers(read_book(spark, data_dir)), seed=seed)
