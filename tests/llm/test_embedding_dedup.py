import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.llm.embedding_dedup import (
    GraphSearchConfig,
    calibrate_beam_width,
    group_similar_vectors,
)
from lendsight.llm.small_world import HnswIndex
from lendsight.llm.vectors import normalize_rows
from lendsight.sources.tables import create_local_df
from tests.llm.support import EMBEDDINGS_SCHEMA, INVALID_VECTORS, reference_components
from tests.support import assert_same_rows


def make_clustered_vectors(num_random):
    """Generate random vectors, near-threshold pairs and a cluster, duplicates and a long chain."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((num_random, 48))
    pairs = base[:100] + 0.38 * rng.standard_normal((100, 48))
    cluster = base[100] + rng.uniform(0.05, 0.4, (200, 1)) * rng.standard_normal(
        (200, 48)
    )
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * base[101] + np.sin(angles) * base[102]
    return rng.permutation(
        np.vstack([base, pairs, cluster, chain, cluster[:1].repeat(30, axis=0)])
    )


def make_skewed_vectors(num_dense, num_sparse, num_random):
    """Generate a dense near-duplicate cluster, a sparse near-threshold one and random vectors."""
    rng = np.random.default_rng(2)
    centroids = 8 * normalize_rows(rng.standard_normal((2, 64)))
    cluster_specs = [
        (centroids[0], 0.02, num_dense),
        (centroids[1], 0.3, num_sparse),
        (0, 1, num_random),
    ]
    clusters = [
        centroid + noise * rng.standard_normal((size, 64))
        for centroid, noise, size in cluster_specs
    ]
    return normalize_rows(rng.permutation(np.vstack(clusters)))


@pytest.mark.parametrize("shard_vectors", [8192, 150])
def test_edges_and_components_match_brute_force(spark, shard_vectors):
    matrix = make_clustered_vectors(500)
    labels = np.arange(len(matrix)) % 5 // 4
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.93) & (
        labels == labels[:, None]
    )
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    vectors = create_local_df(
        spark, zip(roots, matrix.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        group_similar_vectors(vectors, GraphSearchConfig(shard_vectors=shard_vectors)),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


@pytest.mark.parametrize("shard_vectors", [8192, 3000])
def test_finds_all_sparse_cluster_edges_despite_dense_cluster(spark, shard_vectors):
    matrix = make_skewed_vectors(2000, 300, 3700)
    adjacency = matrix @ matrix.T >= 0.93
    roots = reference_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    config = GraphSearchConfig(shard_vectors=shard_vectors)
    assert_same_rows(
        group_similar_vectors(create_local_df(spark, rows, EMBEDDINGS_SCHEMA), config),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10 + index, vector, 1) for index, vector in enumerate(INVALID_VECTORS * 2)
    ]
    unlabelled_rows = [(5, [1.0, 2.0], None), (6, [1.0, 2.0], None)]
    unmatched_rows = [*unlabelled_rows, (7, [1.0, 2.0], 2), (8, [1.0, 2.0, 0.0], 1)]
    similar_rows = [
        (None, [1.0, 2.0], 1),
        *[(2, [1e300, 2e300], 1)] * 2,
        (3, [1e-310, 2e-310], 1),
    ]
    vectors = create_local_df(
        spark, invalid_rows + unmatched_rows + similar_rows, EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        group_similar_vectors(
            vectors.withColumns({"node": F.lit(1), "kept": F.lit("x")})
        ),
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows + unmatched_rows]
        + [(vec_id, 3, 2, vec_id == 2) for vec_id, _, _ in similar_rows],
    )


def test_handles_empty_input(spark):
    assert (
        group_similar_vectors(create_local_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_calibration_selects_narrow_beam_for_large_shard():
    vectors = normalize_rows(make_clustered_vectors(3000))
    graph = HnswIndex.build(vectors, 0.93)
    beam_width = calibrate_beam_width(graph, vectors, GraphSearchConfig())
    actual = graph.links(vectors, beam_width)
    expected = vectors @ vectors.T >= 0.93
    assert len(graph.layers) == 3 and beam_width <= 64
    assert not (actual & ~expected).any() and actual.sum() >= 0.995 * expected.sum()


def test_calibration_widens_beam_for_degraded_graph():
    vectors = normalize_rows(make_clustered_vectors(300))
    graph = HnswIndex.build(vectors, 0.93)
    graph.layers[-1][:, 2:] = -1
    beam_width = calibrate_beam_width(graph, vectors, GraphSearchConfig())
    assert beam_width > GraphSearchConfig().beam
    assert (graph.links(vectors, beam_width) == (vectors @ vectors.T >= 0.93)).all()


def test_beam_width_does_not_limit_range_search_results():
    vectors = make_skewed_vectors(0, 300, 0)
    actual = HnswIndex.build(vectors, 0.93).links(vectors, GraphSearchConfig().beam)
    assert (actual == (vectors @ vectors.T >= 0.93)).all()


def test_calibration_detects_degraded_graph_despite_dense_cluster():
    vectors = make_skewed_vectors(1000, 0, 1000)
    graph = HnswIndex.build(vectors, 0.93)
    dense_cluster_host = np.bincount(graph.host).argmax()
    graph.layers[-1][:, 0], graph.layers[-1][:, 1:] = dense_cluster_host, -1
    actual = graph.links(
        vectors, calibrate_beam_width(graph, vectors, GraphSearchConfig())
    )
    assert (actual == (vectors @ vectors.T >= 0.93)).all()
