"""Near-duplicate embedding detection using one HNSW index per shard.

Exact duplicates are merged first. Each label's distinct vectors are hash-partitioned into shards
of bounded size, and each shard queries the index of every shard with the same label. Tasks reduce
the edges between two shards to degrees and a spanning forest, so pairs are never emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendsight.llm.corpus import fingerprint, read_corpus
from lendsight.llm.frames import null_safe_join, run_staged_job
from lendsight.llm.small_world import HnswIndex
from lendsight.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from lendsight.operators.components import with_component_root, union_find
from lendsight.session import pinned, get_shuffle_partitions

_HASH_TYPE = "struct<high: long, low: long>"
_SHARD_SCHEMA = (
    f"space {_HASH_TYPE}, shard long, shards long, content struct<"
    f"nodes: array<{_HASH_TYPE}>, copies: array<long>, vectors: array<double>, graph: binary>"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``.

    ``shard_vectors`` is the approximate maximum shard size. Work is quadratic in the shard count
    per label, and task memory is quadratic in shard size. The beam width starts at ``beam`` and
    doubles until ``audit_queries`` queries reach a mean ``recall`` against a brute-force scan.
    """

    threshold: float = 0.93
    shard_vectors: int = 8192
    beam: int = 16
    recall: float = 0.995
    audit_queries: int = 256


def group_similar_vectors(
    vectors: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    in the component) and ``kept``.

    Rows are compared only if they share a non-null ``label`` and an ``embedding`` length. Vectors
    that are null, empty or zero, or contain a null or non-finite element, have no links. Duplicate
    rows are linked to each other. A row with a null id joins its component but is never ``kept``.
    Other columns are ignored.
    """
    is_eligible = is_valid_vector(F.col("embedding")) & F.col("label").isNotNull()
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        F.when(is_eligible, fingerprint("label", "embedding")).alias("node"),
        fingerprint("label", F.size("embedding")).alias("space"),
    )

    def build_components() -> DataFrame:
        shards = pinned(
            _build_shard_indexes(keyed_df.where(F.col("node").isNotNull()), config)
        )
        edges = pinned(_search_shard_pairs(shards, config))
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_component_root(
            keyed_df.select("vec_id", "node"), union_find(edges)
        )
        components = pinned(null_safe_join(components, degrees, "node", how="left"))
        canonical_ids = components.where(F.col("root").isNotNull()).groupBy("root")
        canonical_ids = canonical_ids.agg(F.min("vec_id").alias("leader"))
        component_id = F.coalesce("leader", "vec_id")
        return null_safe_join(components, canonical_ids, "root", how="left").select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        )

    return run_staged_job(vectors.sparkSession, build_components)


def _build_shard_indexes(df: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per shard with its distinct vectors, their counts and their HNSW index."""
    distinct_df = df.groupBy("space", "node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    num_shards = F.ceil(F.count("*") / config.shard_vectors).alias("shards")
    sharded_df = null_safe_join(
        distinct_df, distinct_df.groupBy("space").agg(num_shards), "space"
    )
    schema = StructType.fromDDL(_SHARD_SCHEMA)

    def build_index(shard: pa.Table) -> pa.Table:
        shard = shard.take(pc.sort_indices(pc.struct_field(shard["node"], "low")))
        matrix = as_matrix(shard["embedding"])
        index = HnswIndex.build(normalize_rows(matrix), config.threshold)
        arrays = (
            shard["node"].combine_chunks(),
            shard["copies"].combine_chunks(),
            matrix.ravel(),
        )
        list_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        ]
        content = pa.StructArray.from_arrays(
            [*list_arrays, pa.array([index.to_bytes()])],
            ["nodes", "copies", "vectors", "graph"],
        )
        metadata = shard.select(["space", "shard", "shards"])[:1]
        return metadata.append_column("content", content).cast(to_arrow_schema(schema))

    sharded_df = sharded_df.withColumn("shard", F.pmod("node.high", "shards"))
    return sharded_df.groupBy("space", "shard").applyInArrow(build_index, schema)


def _search_shard_pairs(shards: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return each linked node's degree (``links``) and local root (``other``) per shard pair."""
    partner_ids = F.explode(F.sequence("shard", F.col("shards") - 1))
    right_shards = shards.select("space", "shard", "content").toDF(
        "space", "partner", "other"
    )
    pairs = shards.withColumn("partner", partner_ids).join(
        right_shards, ["space", "partner"]
    )
    right_content = F.when(F.col("shard") != F.col("partner"), F.col("other"))

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["content"], batch["other"], strict=True):
                yield _compare_shards(left, right if right.is_valid else left, config)

    return (
        pairs.withColumn("other", right_content)
        .repartition(
            get_shuffle_partitions(shards.sparkSession), "space", "shard", "partner"
        )
        .select("content", "other")
        .mapInArrow(compare_pairs, f"node {_HASH_TYPE}, other {_HASH_TYPE}, links long")
    )


def _compare_shards(
    left: pa.StructScalar, right: pa.StructScalar, config: GraphSearchConfig
) -> pa.RecordBatch:
    def load_index(shard: pa.StructScalar) -> HnswIndex:
        matrix = shard["vectors"].values.to_numpy().reshape(len(shard["nodes"]), -1)
        return HnswIndex.from_bytes(
            normalize_rows(matrix), config.threshold, shard["graph"].as_py()
        )

    def count_links(adjacency: np.ndarray, shard: pa.StructScalar) -> np.ndarray:
        copy_counts = shard["copies"].values.to_numpy()
        return np.sum(
            np.broadcast_to(copy_counts, adjacency.shape), axis=1, where=adjacency
        )

    left_index = load_index(left)
    right_index = load_index(right)
    beam_width = calibrate_beam_width(right_index, left_index.vectors, config)
    if left is right:
        adjacency = left_index.links(
            left_index.vectors, beam_width, starts=left_index.host
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, True)
        nodes = left["nodes"].values
        degrees = count_links(adjacency, left) - 1
        roots = _first_reachable_rows(adjacency, np.flatnonzero(degrees))[: len(nodes)]
    else:
        adjacency = right_index.links(left_index.vectors, beam_width)
        adjacency |= left_index.links(
            right_index.vectors,
            calibrate_beam_width(left_index, right_index.vectors, config),
        ).T
        nodes = pa.concat_arrays([left["nodes"].values, right["nodes"].values])
        degrees = np.concatenate(
            [count_links(adjacency, right), count_links(adjacency.T, left)]
        )
        roots = _first_reachable_rows(
            adjacency, np.flatnonzero(degrees[: len(adjacency)])
        )
    result = pa.record_batch(
        [nodes, nodes.take(roots), degrees], ["node", "other", "links"]
    )
    return result.filter(degrees > 0)


def calibrate_beam_width(
    index: HnswIndex, queries: np.ndarray, config: GraphSearchConfig
) -> int:
    """Double the beam width until two query samples meet the target recall against a full scan.

    The first sample uses real queries. Most of those have no neighbours to miss, so the second uses
    indexed vectors rotated until their similarity is just above the threshold. Recall is averaged
    over the queries that have neighbours, so a dense cluster cannot mask misses elsewhere.
    """
    rng = np.random.default_rng(0)
    targets = index.vectors[rng.integers(len(index.vectors), size=config.audit_queries)]
    orthogonal = rng.standard_normal(targets.shape)
    orthogonal -= targets * np.sum(orthogonal * targets, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    angle = 0.999 * np.arccos(config.threshold)
    samples = (
        queries[: config.audit_queries],
        np.cos(angle) * targets + np.sin(angle) * orthogonal,
    )

    beam_width = config.beam
    for sample in samples:
        expected = np.count_nonzero(
            sample @ index.vectors.T >= config.threshold, axis=1
        )
        sample = sample[expected > 0]
        expected = expected[expected > 0]
        while len(sample) and beam_width < len(index.vectors):
            retrieved = np.count_nonzero(index.links(sample, beam_width), axis=1)
            if np.mean(retrieved / expected) >= config.recall:
                break
            beam_width *= 2
    return beam_width


def _first_reachable_rows(adjacency: np.ndarray, start_rows: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the first of ``start_rows`` that reaches it by BFS."""
    roots = np.zeros(sum(adjacency.shape), np.int64)
    unvisited_rows, unvisited_columns = (
        np.ones(size, bool) for size in adjacency.shape
    )
    for start in start_rows:
        rows = [start] if unvisited_rows[start] else []
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_rows[rows] = unvisited_columns[columns] = False
            roots[rows] = roots[len(adjacency) + columns] = start
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return roots


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component within its label, at cosine >= 0.93."""
    return group_similar_vectors(read_corpus(spark, data_dir, "embeddings"))
