"""The low-quality texts in these tests are deliberately corrupted synthetic prose."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from lendsight.llm.quality import (
    fit_quality_rules,
    filter_by_quality,
    quality_scores,
    text_statistics,
    with_quality,
)
from lendsight.llm.rule_ensemble import Condition, RuleEnsemble, parse_tree_paths
from lendsight.sources.tables import create_local_df
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, random_text
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:12],
    lambda text: text[:9] * 80,
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {
        doc_id: int(doc_id % 10 >= len(TEXT_CORRUPTIONS)) for doc_id in range(600)
    }
    texts = {doc_id: random_text(40 + doc_id, doc_id) for doc_id in true_labels}
    texts |= {
        key: TEXT_CORRUPTIONS[key % 10](texts[key])
        for key in true_labels
        if not true_labels[key]
    }
    # Flip and oversample the held-out labels so that any leakage into training lowers accuracy.
    labels = [
        (key, abs(is_held_out(key) - label)) for key, label in true_labels.items()
    ]
    copy_ids = [key for key in range(1000, 4000) if is_held_out(key)]
    labels += [(key, 1 - true_labels[key % 600]) for key in copy_ids]
    labels += [(None, 1), (5, None), (-1, 0), (6, 7)]
    rows = [*texts.items(), *((key, texts[key % 600]) for key in copy_ids)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = quality_scores(spark, str(tmp_path)).filter("doc_id < 600").collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 < row.score < 1 for row in scores
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id] for row in scores if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_lasso_model_is_sparse_and_accurate_on_sample_corpus(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    model = fit_quality_rules(documents, labels.filter("doc_id % 3 > 0"))
    assert 0 < len(model.weighted_rules) < 80 and " if " in str(model)
    held_out_df = with_quality(documents, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert held_out_df.agg(F.avg(F.expr("int(predicted = quality)"))).first()[0] >= 0.96


def test_parses_tree_paths_into_conjunctions_of_tightest_bounds():
    tree = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 1.0
"""
    assert [" and ".join(map(str, rule)) for rule in parse_tree_paths(tree, ["x"])] == [
        "x <= 9.5",
        "x <= 0.0001",
        "x <= 9.5 and x > 0.0001",
        "x > 9.5",
    ]


def test_text_statistics_match_hand_computed_values(spark):
    [[actual]] = (
        spark.range(1).select(text_statistics(F.lit("Éa 1#\n\nÉa 1#"))).collect()
    )
    assert tuple(actual) == pytest.approx(
        (12, 4, 3, 2, 0.5, 0.5, 2 / 12, 2 / 12, 2 / 12)
    )


def test_compiled_rules_handle_edge_case_rows(spark):
    few_words = Condition("words", False, 1.0)
    mostly_uppercase = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(
        1.0, ((-1.0, (few_words,)), (-2.0, (few_words, mostly_uppercase)))
    )
    rows = [(None, None), (1, ""), (2, "HEY"), (2, "HEY"), (3, random_text(200_000, 1))]
    documents = make_documents_df(spark, rows, [*CONFLICTING_COLUMNS, "score"])
    scores = [0.5, 0.5, 1 / (1 + math.e**2), 1 / (1 + math.e**2), 1 / (1 + 1 / math.e)]
    assert_same_rows(
        with_quality(documents, model),
        [
            (*row, *CONFLICTING_COLUMNS, score, int(score >= 0.5))
            for row, score in zip(rows, scores)
        ],
    )
    assert_same_rows(
        filter_by_quality(documents, model), documents.filter("NOT text <=> 'HEY'")
    )


@pytest.mark.parametrize(
    ("rows", "odds"), [([], 1), ([(1, "a"), (1, "a"), (2, None)], 3)]
)
def test_insufficient_training_data_falls_back_to_base_rate(spark, rows, odds):
    labels = create_local_df(spark, [(1, 1), (1, 1), (2, 1)], LABELS_SCHEMA)
    assert fit_quality_rules(make_documents_df(spark, rows), labels) == RuleEnsemble(
        math.log(odds)
    )
