import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.llm.corpus import read_corpus
from lendsight.llm.near_dedup import drop_near_duplicates, near_duplicate_documents
from lendsight.llm.one_permutation import compute_minhash_signatures
from lendsight.llm.similar_sets import SimilarityConfig, similar_components, star_edges
from lendsight.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    jaccard_components,
    random_text,
    make_near_duplicates,
    random_words,
)
from tests.support import assert_same_rows


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def test_components_match_brute_force(spark, tmp_path):
    chain_words = random_words(160, 1)
    long_text = random_text(60_000, 2)
    texts = [
        *make_near_duplicates(random_text(90, 3), 120, 7, seed=4),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 60, 5)),
        *(
            random_text(22, 5),
            random_text(19, 5),
            random_text(22, 6),
            random_text(18, 6),
            long_text,
            long_text + " more",
        ),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "One",
            "oNE\x0b",
            "É",
            "é",
            "a b",
            "a b",
            "a\r\nB",
        ),
        *("x x x", "x x x x x", "x x"),
    ]
    rows = [(7 * index % len(texts) - 9, text) for index, text in enumerate(texts)]
    rows = [(doc_id * 1000 + index, text) for index, (doc_id, text) in enumerate(rows)]
    make_documents_df(spark, rows + rows[:2], CONFLICTING_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    shingles = {doc_id: shingle_set(text, 3) for doc_id, text in rows}
    roots = jaccard_components(shingles, 85)
    assert roots[rows[132][0]] == roots[rows[133][0]], "17 of 20 shingles is a tie"
    assert_same_rows(
        near_duplicate_documents(spark, str(tmp_path)),
        [
            (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
            for doc_id, _ in rows + rows[:2]
        ],
    )


def test_components_match_brute_force_on_sample_corpus(spark, medium_dir):
    documents = read_corpus(spark, medium_dir, "documents").collect()
    shingles = {row.doc_id: shingle_set(row.text, 3) for row in documents}
    roots = jaccard_components(shingles, 85)
    assert len(set(roots.values())) < len(set(map(frozenset, shingles.values())))
    assert_same_rows(
        near_duplicate_documents(spark, medium_dir),
        [
            (doc_id, len(shingles[doc_id]), root, root == doc_id)
            for doc_id, root in roots.items()
        ],
    )


def test_finds_all_components_when_dissimilar_clusters_share_a_bucket(spark):
    texts = [
        *make_near_duplicates(random_text(60, 1), 150, 12, seed=1),
        *make_near_duplicates(random_text(45, 2), 60, 9, seed=2),
        *(
            random_text(40, 3) + " " + random_text(length, length)
            for length in range(1, 30)
        ),
    ]
    nodes = create_local_df(spark, enumerate(texts), "node bigint, text string")
    components = similar_components(
        star_edges(nodes.select("node", F.lit(0).alias("bucket"))),
        nodes,
        lambda text: F.split(text, " "),
        SimilarityConfig(0.8, rows=1, recall=0.5),
    )
    roots = jaccard_components(
        {node: set(text.split()) for node, text in enumerate(texts)}, 80
    )
    assert 20 < len(set(roots.values())) < 200
    assert_same_rows(
        components, [(node, root) for node, root in roots.items() if node != root]
    )


def test_star_edge_count_is_linear_in_bucket_size(spark):
    buckets = spark.range(5000).select(
        F.col("id").alias("node"), F.explode(F.lit([1, 2, 3])).alias("bucket")
    )
    assert star_edges(buckets).count() == 4999


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    retained_rows = [(3, text), (3, other_text), (8, None), (9, None), (None, "alone")]
    duplicate_rows = [(None, text), (5, text + " end"), (3, text)]
    result = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + retained_rows, CONFLICTING_COLUMNS)
    )
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    universe = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    left_signatures = compute_minhash_signatures(list(universe[:, : size * 5 // 6]), 64)
    right_signatures = compute_minhash_signatures(list(universe[:, size // 6 :]), 64)
    assert (left_signatures == right_signatures).mean() == pytest.approx(
        2 / 3, abs=0.02
    )
