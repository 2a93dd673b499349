from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.llm import neighbours
from lendsight.llm.corpus import read_corpus
from lendsight.llm.hilbert import hilbert_index
from lendsight.llm.neighbours import CurveSearchConfig, nearest_neighbours
from lendsight.sources.tables import create_local_df
from tests.llm.support import EMBEDDINGS_SCHEMA, INVALID_VECTORS
from tests.support import assert_same_rows


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    steps = np.diff(cells[np.argsort(index)].astype(int), axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("true_dimensions", "widest_radius"), [(4, 100), (32, 500)])
def test_recall_against_brute_force(spark, monkeypatch, true_dimensions, widest_radius):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((4000, true_dimensions))
    matrix = matrix @ np.linalg.qr(rng.standard_normal((32, true_dimensions))).Q.T + 100
    radii = []
    original_search_windows = neighbours._search_windows

    def spy_search_windows(indexed_vectors, radius, num_neighbours):
        radii.append(radius)
        return original_search_windows(indexed_vectors, radius, num_neighbours)

    monkeypatch.setattr(neighbours, "_search_windows", spy_search_windows)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    vectors = create_local_df(
        spark, [(*row, None) for row in enumerate(matrix.tolist())], EMBEDDINGS_SCHEMA
    )
    result = nearest_neighbours(
        vectors, F.col("vec_id") % 20 == 0, CurveSearchConfig(audit_queries=50)
    )

    hits = 0
    for query_id, rows in result.toPandas().sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        assert rows.score.tolist() == pytest.approx(distances[rows.vec_id], rel=1e-14)
        hits += len(set(rows.vec_id) & set(np.argsort(distances)[1:11]))
    assert hits / 2000 >= 0.9 and max(radii) < widest_radius


def test_recall_on_sample_embeddings(spark, medium_dir):
    embeddings = read_corpus(spark, medium_dir, "embeddings")
    vectors = {row.vec_id: row.embedding for row in embeddings.collect()}
    matrix = np.array([*vectors.values()])
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    result = nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0).collect()

    kth_distances = {
        vec_id: np.sort(np.linalg.norm(matrix - vectors[vec_id], axis=1))[10]
        for vec_id in query_ids
    }
    assert len(result) == 10 * len(query_ids)
    assert np.mean([row.score <= kth_distances[row.query_id] for row in result]) >= 0.9


def test_handles_ties_duplicates_and_invalid_rows(spark):
    duplicate_rows = [(vec_id, [1.0, 1.0], None) for vec_id in range(100, 400)]
    other_rows = [
        (1, [4.0, 5.0], 0),
        (1, [4.0, 5.0], 0),
        (2, [7.0, 9.0], 0),
        (500, [4.0, 6.0], 0),
    ]
    invalid_rows = [(None, [4.0, 5.0], 0), (3, [4.0, 5.0, 0.0], 0)]
    invalid_rows += [(4, vector, 0) for vector in INVALID_VECTORS]
    vectors = create_local_df(
        spark, duplicate_rows + other_rows + invalid_rows, EMBEDDINGS_SCHEMA
    )
    vectors = vectors.withColumn("rank", F.lit("x"))
    result = nearest_neighbours(
        vectors, F.col("vec_id").isin(1, 3, 4, 101, 399), CurveSearchConfig(3, 3)
    )
    expected = {
        1: [(500, 1.0), (2, 5.0), (100, 5.0)],
        101: [(100, 0.0), (102, 0.0), (103, 0.0)],
        399: [(100, 0.0), (101, 0.0), (102, 0.0)],
    }
    assert_same_rows(
        result,
        [
            (query_id, rank, *row)
            for query_id, rows in expected.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = create_local_df(
        spark,
        [(vec_id, [vec_id + 1.0], 0) for vec_id in range(count)],
        EMBEDDINGS_SCHEMA,
    )
    result = nearest_neighbours(vectors, F.lit(True), CurveSearchConfig(curves=1))
    assert_same_rows(result, [(vec_id, 1, 1 - vec_id, 1.0) for vec_id in range(count)])
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
