"""Approximate nearest neighbour search along several shifted Hilbert curves.

Distinct vectors are range-partitioned and ranked by their key on each curve. A query's candidates
are the vectors within a radius of its own rank on any curve; these are merged and reranked by exact
distance. The radius is calibrated on a sample of queries to reach the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.llm.corpus import fingerprint, read_corpus
from lendsight.llm.frames import null_safe_join, run_staged_job
from lendsight.llm.hilbert import HilbertCurves
from lendsight.llm.vectors import as_matrix, is_valid_vector
from lendsight.operators.ordering import OrderedRows
from lendsight.session import pinned

BLOCK_VECTORS = 4096
# A pass shuffles one copy of the vectors per curve, so this bounds a search's disk usage.
CURVES_PER_PASS = 3

_QUERIES_PER_STEP = 256
_MATCH_SCHEMA = "query long, point long, first_id long, score double"


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the ``k``-nearest-neighbour search.

    The ``curves`` are fitted on at most ``sample_vectors`` vectors, then used to rank all vectors.
    At most ``audit_queries`` queries are run by brute force, only to calibrate the radius that
    reaches the target ``recall``. That radius is large if the data has no spatial structure.
    """

    k: int = 10
    curves: int = 12
    recall: float = 0.96
    audit_queries: int = 200
    sample_vectors: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance). Queries are the
    rows where ``is_query`` is true, and every row except the query itself is a candidate. Ties are
    broken by the smaller id. If a query has fewer than ``k`` candidates, all are returned.

    Rows are excluded if their integer ``vec_id`` is null, or their ``embedding`` is null, empty or
    zero, contains a null or non-finite component, or differs from the most common dimension. Rows
    are deduplicated by id and vector. Other columns are only used to evaluate ``is_query``.
    """
    valid_rows = vectors.filter(
        is_valid_vector(F.col("embedding")) & F.col("vec_id").isNotNull()
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        fingerprint("embedding").alias("hash"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )

    def build() -> DataFrame:
        points = _distinct_points(valid_rows)
        matches = _find_nearest_points(points, config)
        return _resolve_vector_ids(
            matches, points, valid_rows.drop("embedding"), config.k
        )

    return run_staged_job(vectors.sparkSession, build)


def _distinct_points(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors, assign point ids and keep those with the most common dimension."""
    points = pinned(
        rows.groupBy("hash")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.max("is_query").alias("is_query"),
        )
        .withColumns(
            {"point": F.monotonically_increasing_id(), "size": F.size("embedding")}
        )
    )
    most_common_size = points.agg(F.mode("size", deterministic=True)).first()[0]
    return points.filter(F.col("size") == most_common_size)


def _find_nearest_points(points: DataFrame, config: CurveSearchConfig) -> DataFrame:
    """Find the ``k + 1`` nearest points to each query point, including the point itself."""
    audit_queries = (
        points.filter("is_query").orderBy("hash").limit(config.audit_queries).toArrow()
    )
    if not len(audit_queries):
        return points.sparkSession.createDataFrame([], _MATCH_SCHEMA)

    wanted = config.k + 1
    ranks = pinned(_rank_along_curves(points, config))
    radius = max(
        _calibrate_radius(points, ranks, audit_queries, wanted, config.recall),
        2 * wanted,
    )
    pass_results = []
    for first_curve in range(0, config.curves, CURVES_PER_PASS):
        pass_ranks = ranks.filter(
            F.col("curve").between(first_curve, first_curve + CURVES_PER_PASS - 1)
        )
        matches = _search_windows(pass_ranks.join(points, "point"), radius, wanted)
        pass_results.append(pinned(_merge_top_matches(matches, wanted)))
    return _merge_top_matches(reduce(DataFrame.union, pass_results), wanted)


def _rank_along_curves(points: DataFrame, config: CurveSearchConfig) -> DataFrame:
    sample = points.orderBy("hash").limit(config.sample_vectors).toArrow()
    curves = HilbertCurves.fit(
        as_matrix(sample["embedding"]), config.curves, config.seed
    )

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(as_matrix(vectors))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * config.curves, keys.ravel()
        )

    keyed = points.withColumn(
        "keys", F.arrow_udf(compute_curve_keys, "array<long>")("embedding")
    )
    keyed = keyed.select(
        "point", "first_id", F.posexplode_outer("keys").alias("curve", "key")
    )
    ordered = OrderedRows.overall(keyed, ["key", "first_id", "point"], within=["curve"])
    return ordered.with_running_sums({"rank": F.lit(1)}).rows.select(
        "curve", "point", "rank"
    )


def _calibrate_radius(
    points: DataFrame,
    ranks: DataFrame,
    audit_queries: pa.Table,
    wanted: int,
    recall: float,
) -> int:
    """Return the ``recall`` quantile of true neighbours' minimum rank distance across curves."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(audit_queries, batch, wanted)

    ground_truth = _merge_top_matches(
        points.mapInArrow(brute_force_search, _MATCH_SCHEMA), wanted
    ).filter("query != point")
    # Small enough to broadcast: at most two endpoints per neighbour of an audit query.
    endpoints = ground_truth.select("query", F.col("point").alias("neighbour"))
    endpoints = endpoints.withColumn("point", F.explode(F.array("query", "neighbour")))
    rank_gaps = (
        ranks.join(F.broadcast(pinned(endpoints)), "point")
        .groupBy("query", "neighbour", "curve")
        .agg((F.max("rank") - F.min("rank")).alias("gap"))
        .groupBy("query", "neighbour")
        .agg(F.min("gap").alias("gap"))
    )
    return int(
        np.quantile(
            [row.gap for row in rank_gaps.collect()] or [0], recall, method="higher"
        )
    )


def _search_windows(placed: DataFrame, radius: int, wanted: int) -> DataFrame:
    """Search every block overlapping a query's rank window. A task buffers one block at a time."""
    rank = F.col("rank")
    first_block = F.floor((rank - radius) / BLOCK_VECTORS)
    last_block = F.floor((rank + radius) / BLOCK_VECTORS)
    candidates = placed.withColumn("block", F.floor(rank / BLOCK_VECTORS))
    queries = placed.filter("is_query").withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    rows = candidates.withColumn("is_query", F.lit(False)).unionByName(
        queries.filter("block >= 0")
    )
    sort_columns = ["curve", "block", "is_query"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, buffer = None, []
        for batch in batches:
            keys = np.column_stack([np.asarray(batch[name]) for name in sort_columns])
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                *block_key, is_query = keys[start].tolist()
                if block_key != current_key:
                    current_key, buffer = block_key, []
                if not is_query:
                    buffer.append(batch[start:end])
                elif buffer:
                    yield from _search_block(
                        batch[start:end], pa.concat_batches(buffer), wanted, radius
                    )

    return (
        rows.select(*sort_columns, "rank", "point", "first_id", "embedding")
        .repartition("curve", "block")
        .sortWithinPartitions(sort_columns)
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _search_block(
    queries: pa.Table | pa.RecordBatch,
    block: pa.RecordBatch,
    wanted: int,
    radius: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``wanted`` nearest points in a block, within ``radius`` ranks if given.

    A matrix product bounds all distances, and only those that cannot be pruned are computed exactly.
    """
    vectors = as_matrix(block["embedding"])
    first_ids = np.asarray(block["first_id"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        query_batch = queries[start : start + _QUERIES_PER_STEP]
        query_vectors = as_matrix(query_batch["embedding"])
        sq_norm_sums = (
            sq_norms + np.einsum("ij,ij->i", query_vectors, query_vectors)[:, None]
        )
        sq_distances = sq_norm_sums - 2 * query_vectors @ vectors.T
        error_bounds = 1e-12 * sq_norm_sums
        in_window = np.ones(sq_norm_sums.shape, bool)
        if radius is not None:
            in_window = (
                np.abs(np.subtract.outer(query_batch["rank"], block["rank"])) <= radius
            )
        kth = min(wanted, len(vectors)) - 1
        cutoffs = np.partition(
            np.where(in_window, sq_distances + error_bounds, np.inf), kth
        )[:, [kth]]
        rows, columns = np.nonzero(in_window & ~(sq_distances - error_bounds > cutoffs))

        scores = np.linalg.norm(query_vectors[rows] - vectors[columns], axis=1)
        order = np.lexsort([first_ids[columns], scores, rows])
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted]
        yield pa.record_batch(
            {
                "query": np.asarray(query_batch["point"])[rows[top_indices]],
                "point": np.asarray(block["point"])[columns[top_indices]],
                "first_id": first_ids[columns[top_indices]],
                "score": scores[top_indices],
            }
        )


def _merge_top_matches(matches: DataFrame, wanted: int) -> DataFrame:
    """Keep the top ``wanted`` distinct matches for each query.

    Spark also applies the limit per task, before the shuffle.
    """
    nearest_first = Window.partitionBy("query").orderBy("score", "first_id", "point")
    ranked = matches.withColumn("place", F.dense_rank().over(nearest_first))
    return ranked.filter(F.col("place") <= wanted).drop("place").distinct()


def _resolve_vector_ids(
    matches: DataFrame, points: DataFrame, rows: DataFrame, k: int
) -> DataFrame:
    """Map points back to vector ids. Only a vector's ``k + 1`` smallest ids can be selected."""
    id_mapping = rows.groupBy("hash", "vec_id").agg(F.max("is_query").alias("is_query"))
    id_mapping = pinned(
        id_mapping.join(points.select("hash", "point"), "hash").drop("hash")
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
    candidates = id_mapping.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    queries = (
        id_mapping.filter("is_query")
        .select("point", "vec_id")
        .toDF("query", "query_id")
    )
    nearest_first = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (
        null_safe_join(matches, candidates, "point")
        .join(queries, "query")
        .filter("query != point OR query_id != vec_id")
        .withColumn("rank", F.row_number().over(nearest_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0)
