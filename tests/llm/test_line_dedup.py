import random
import re

from pyspark.sql import functions as F

from lendsight.llm.corpus import read_corpus
from lendsight.llm.line_dedup import (
    SHINGLE_CHARACTERS,
    SIMILAR_LINES,
    drop_similar_lines,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    jaccard_components,
    random_text,
    make_near_duplicates,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows):
    width = SHINGLE_CHARACTERS
    shingles = {
        (doc_id, line_index): {
            line[start : start + width]
            for start in range(max(len(line) - width + 1, 1))
        }
        for doc_id, text in rows
        for line_index, line in enumerate(text.split("\n"))
        if line.strip()
    }
    roots = jaccard_components(shingles, 80)
    for doc_id, text in rows:
        lines = {
            (doc_id, line_index): line
            for line_index, line in enumerate(text.split("\n"))
        }
        retained_lines = [
            line
            for line_key, line in lines.items()
            if roots.get(line_key, line_key) == line_key
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_matches_brute_force_without_python_udfs(spark, written_plans, tmp_path):
    emoji_line = "".join(map(chr, range(0x1F600, 0x1F650)))
    lines = [
        *make_near_duplicates(random_text(70, 1), 60, 9, seed=1),
        *make_near_duplicates(random_text(40, 2), 20, 3, seed=2),
        *(random_text(12, seed) for seed in range(3, 40)),
        *(
            random_text(30_000, 50),
            random_text(30_001, 50),
            emoji_line,
            emoji_line + "é",
            emoji_line[:40],
            "ok",
            "ok",
            "OK",
        ),
        *("", "", " \t", " \t", "a" * 30, "a" * 300),
    ]
    random.Random(0).shuffle(lines)
    rows = [
        (50 - start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    result = drop_similar_lines(make_documents_df(spark, rows))
    result.write.parquet(f"{tmp_path}/result")

    assert_same_rows(result, list(brute_force_line_dedup(rows)))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_removes_duplicates_and_keeps_first_occurrences_in_sample_corpus(
    spark, small_dir
):
    documents = read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    actual = {row.doc_id: row for row in drop_similar_lines(documents).collect()}
    expected_removed = 0
    for doc_id, text, num_removed in brute_force_line_dedup(documents.collect()):
        assert set(text.splitlines()) <= set(actual[doc_id].text.splitlines())
        expected_removed += num_removed
    assert (
        sum(row.n_lines_removed for row in actual.values())
        >= 0.99 * expected_removed
        > 0
    )


def test_single_interior_edit_needs_89_characters_to_match(spark):
    def make_edited_pair(length):
        line = random_text(40, length)[: length - 1]
        return [line[:40] + digit + line[40:] for digit in "12"]

    short_pair = make_edited_pair(88)
    long_pair = make_edited_pair(89)
    documents = make_documents_df(
        spark, [(1, "\n".join(short_pair)), (2, "\n".join(long_pair))]
    )
    assert_same_rows(
        drop_similar_lines(documents),
        [(1, "\n".join(short_pair), 0), (2, long_pair[0], 1)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        (None, "shared\nmine", "mine", 1),
        (2, "shared\n\nown\nown\n", "\nown\n", 2),
        (2, "shared\n\nown\nown\n", "\nown\n", 2),
        (2, "same id", "same id", 0),
        (1, "shared", "shared", 0),
        (3, "shared", "", 1),
        (4, None, None, 0),
        (5, "", "", 0),
    ]
    documents = make_documents_df(
        spark, [row[:2] for row in cases], CONFLICTING_COLUMNS
    )
    documents = documents.withColumns(
        {"n_chars": F.lit(-1), "n_lines_removed": F.lit("stale")}
    )
    assert_same_rows(
        drop_similar_lines(documents),
        [
            (
                doc_id,
                text,
                *CONFLICTING_COLUMNS,
                None if text is None else len(text),
                num_removed,
            )
            for doc_id, _, text, num_removed in cases
        ],
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    documents = make_documents_df(
        spark, [(1, "line"), (2, "line\n\nline"), (3, None), (4, " ")]
    )
    result = drop_similar_lines(documents, keep_emptied=False)
    assert_same_rows(result, [(1, "line", 0), (3, None, 0), (4, " ", 0)])


def test_handles_empty_input(spark):
    assert drop_similar_lines(make_documents_df(spark, [])).collect() == []


def test_lsh_banding_meets_target_recall_at_threshold():
    assert 1 - (1 - 0.8**SIMILAR_LINES.rows) ** SIMILAR_LINES.bands >= 0.99
