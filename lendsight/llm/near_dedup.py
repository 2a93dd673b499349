"""Near-duplicate document detection with one-permutation MinHash, verified on full shingle sets."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm.corpus import document_key, read_corpus
from lendsight.llm.frames import null_safe_join, let, map_text_batches, run_staged_job
from lendsight.llm.one_permutation import SKETCH_SCHEMA, compute_sketches
from lendsight.llm.similar_sets import (
    SimilarityConfig,
    filter_star_nodes,
    similar_components,
    star_edges,
)
from lendsight.operators.components import with_component_root
from lendsight.session import pinned

SHINGLE_WORDS = 5
SIMILAR_DOCUMENTS = SimilarityConfig(threshold=0.8, rows=6, recall=0.9999)


def group_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: SimilarityConfig = SIMILAR_DOCUMENTS,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the document has that id).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``width`` words, or a single shingle if it has fewer words. Documents with identical
    sets are deduplicated first, so copies add no further cost. The threshold is inclusive.

    There is one output row per input row, including duplicates. Null or blank texts match nothing.
    A row with a null id is assigned a component but is never ``kept``. Other columns are ignored.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("leader.doc_id")
    return _with_component_keys(documents, width, similarity).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(doc_id == component_id, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: SimilarityConfig = SIMILAR_DOCUMENTS,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``group_near_duplicates``.

    The row with the smallest id is kept, nulls last. Ties on id and text are broken arbitrarily.
    """
    components = _with_component_keys(documents, width, similarity)
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    leader_keys = (
        components.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    return keyed_rows.dropDuplicates(["key"]).join(leader_keys, "key").select("row.*")


def word_shingles(text: Column, width: int) -> Column:
    """Return all word shingles of a non-blank text as an array of strings."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    return let(
        F.regexp_extract_all(lowercased, F.lit(r"[^\x20\x09-\x0D]+"), 0), build_shingles
    )


def _with_component_keys(
    documents: DataFrame, width: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``, its component's smallest key."""
    texts = documents.select(document_key().alias("key"), "text")
    bands = similarity.bands
    rows_per_band = similarity.rows
    sketch_col = map_text_batches(
        texts.text,
        lambda: lambda batch: compute_sketches(batch, width, bands, rows_per_band),
        SKETCH_SCHEMA,
    )

    def build() -> DataFrame:
        sketches = pinned(
            texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
        )
        distinct_sets = pinned(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("set_hash")
            .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = star_edges(
            distinct_sets.select("node", F.explode("buckets").alias("bucket"))
        )
        candidates = (
            texts.join(filter_star_nodes(distinct_sets, edges), "key")
            .select("node", "text")
            .distinct()
        )
        forest = similar_components(
            edges, candidates, lambda text: word_shingles(text, width), similarity
        )
        sets_with_root = with_component_root(
            distinct_sets.select("set_hash", "key", "node"), forest
        )
        leaders = sets_with_root.groupBy("root").agg(F.min("key").alias("leader"))
        set_leaders = null_safe_join(sets_with_root, leaders, "root").select(
            "set_hash", "leader"
        )
        return sketches.join(set_leaders, "set_hash", "left").select(
            "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
        )

    return run_staged_job(documents.sparkSession, build)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus documents at a Jaccard threshold of 0.85 on three-word shingles."""
    documents = read_corpus(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, 3, SimilarityConfig(threshold=0.85, rows=6, recall=0.99999)
    )
