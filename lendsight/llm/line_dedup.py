"""Corpus-wide removal of duplicate and near-duplicate lines, without Python on executors."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm.corpus import (
    document_key,
    fingerprint,
    read_corpus,
    update_char_counts,
)
from lendsight.llm.frames import null_safe_join, let, run_staged_job
from lendsight.llm.similar_sets import (
    SimilarityConfig,
    filter_star_nodes,
    similar_components,
    star_edges,
)
from lendsight.operators.components import with_component_root
from lendsight.session import pinned

SHINGLE_CHARACTERS = 9
SIMILAR_LINES = SimilarityConfig(threshold=0.8, rows=4, recall=0.99)

# Hash several shingles per row so that they share one update of the line's bin minima.
_SHINGLES_PER_ROW = 4
# A binned hash stores its value in this many low bits and its bin index in the bits above.
_VALUE_BITS = 48
_EMPTY_BIN = 1 << _VALUE_BITS

_KEY_FIELDS = ("is_unnamed", "doc_id", "digest")


@dataclass(frozen=True)
class _Shingling:
    """Character shingling over a fixed-width encoding, which allows random access by offset."""

    width: int
    charset: str
    unit_bytes: int

    def starts(self, encoded: Column, stride: int = 1) -> Column:
        return F.sequence(
            F.lit(1), self.last_start(encoded), F.lit(stride * self.unit_bytes)
        )

    def last_start(self, encoded: Column) -> Column:
        return F.greatest(
            F.length(encoded) - (self.width * self.unit_bytes - 1), F.lit(1)
        )

    def hash_at(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(encoded, start, self.width * self.unit_bytes))

    def hashes(self, line: Column) -> Column:
        return let(
            F.encode(line, self.charset),
            lambda encoded: F.transform(
                self.starts(encoded), lambda pos: self.hash_at(encoded, pos)
            ),
        )


def drop_similar_lines(
    documents: DataFrame,
    shingle_size: int = SHINGLE_CHARACTERS,
    config: SimilarityConfig = SIMILAR_LINES,
    keep_emptied: bool = True,
) -> DataFrame:
    """Deduplicate similar lines, keeping each component's first by ``doc_id`` and position.

    Text is split on line feeds. Each line is represented by its distinct ``shingle_size``-character
    shingles, or the whole line if it is shorter. Exact duplicates are merged first. MinHash LSH
    then generates candidate pairs, which are verified on the full sets of 64-bit shingle hashes.
    Blank lines are always kept.

    Returns one row per input row; if ``keep_emptied`` is false, documents that lose all their
    non-blank lines are dropped. Null and blank texts are unchanged. Rows with the same id and text
    are one document and get the same result, and null ids sort last. ``n_chars`` is recomputed,
    ``n_lines_removed`` is added or replaced, and all other columns pass through.
    """
    texts = documents.select(document_key().alias("key"), "text")
    retained_df = run_staged_job(
        documents.sparkSession,
        lambda: _select_lines_to_keep(texts, shingle_size, config),
    )

    lines = F.col("lines")
    line_numbers = F.col("numbers")
    blank_indices = F.transform(lines, lambda line, i: F.when(~_has_content(line), i))
    text = F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")
    num_removed = F.coalesce(F.array_size(lines) - F.array_size(line_numbers), F.lit(0))
    was_blank = ~_has_content(F.coalesce("row.text", F.lit("")))
    deduplicated_df = (
        documents.select(document_key().alias("key"), F.struct("*").alias("row"))
        .join(retained_df, "key", "left")
        .filter(F.lit(keep_emptied) | F.col("kept").isNotNull() | was_blank)
        .withColumns(
            {"lines": F.split("row.text", "\n"), "kept": F.coalesce("kept", F.array())}
        )
        .withColumn(
            "numbers", F.sort_array(F.concat("kept", F.array_compact(blank_indices)))
        )
        .select(
            F.col("row")
            .withField("text", text)
            .withField("n_lines_removed", num_removed)
        )
    )
    return update_char_counts(deduplicated_df.toDF("row").select("row.*"))


def _has_content(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _select_lines_to_keep(
    texts: DataFrame, shingle_size: int, config: SimilarityConfig
) -> DataFrame:
    """Return the ``kept`` line numbers per document, omitting documents with none."""
    bucketed_df = _with_lsh_buckets(_distinct_lines(texts), shingle_size, config)
    lines = pinned(bucketed_df.withColumn("node", F.monotonically_increasing_id()))
    edges = star_edges(lines.select("node", F.explode("buckets").alias("bucket")))
    candidates = pinned(filter_star_nodes(lines.drop("buckets"), edges))
    hash_shingles = _Shingling(shingle_size, "UTF-32", 4).hashes
    forest = similar_components(
        edges, _lookup_line_texts(candidates, texts), hash_shingles, config
    )

    position = F.struct("key", "number")
    components = with_component_root(candidates, forest)
    first_positions = components.groupBy("root").agg(F.min(position).alias("first"))
    duplicates = null_safe_join(components, first_positions, "root").filter(
        position != F.col("first")
    )
    dropped_df = duplicates.select("key.*", F.col("number").alias("dropped"))
    return (
        lines.select("key.*", "number")
        .unionByName(dropped_df, allowMissingColumns=True)
        .groupBy(*reversed(_KEY_FIELDS))
        .agg(
            F.array_except(F.collect_list("number"), F.collect_list("dropped")).alias(
                "kept"
            )
        )
        .filter(F.size("kept") > 0)
        .select(F.struct(*_KEY_FIELDS).alias("key"), "kept")
    )


def _lookup_line_texts(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each node's line ``text`` by position, splitting each document only once."""
    line_refs = positions.groupBy("key").agg(
        F.collect_list(F.struct("node", "number")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: F.struct(
                ref.node.alias("node"), lines[ref.number].alias("text")
            ),
        )

    return (
        texts.join(line_refs, "key")
        .select(F.inline(let(F.split("text", "\n"), extract_lines)))
        .distinct()
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line with its first position. Duplicates are combined map-side."""
    return (
        texts.select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(_has_content(F.col("line")))
        .select(
            fingerprint("line").alias("hash"),
            F.struct("key", "number", "line").alias("place"),
        )
        .select("hash.*", "place")
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"))
        .select("high", "low", "place.key.*", "place.number", "place.line")
    )


def _with_lsh_buckets(
    lines: DataFrame, shingle_size: int, config: SimilarityConfig
) -> DataFrame:
    """Band each line's MinHash signature (its minimum shingle hash per bin) into LSH buckets.

    Lines are already partitioned by hash, so the aggregation needs no shuffle, and shingles exist
    only inside one codegen loop. Signatures use the cheaper UTF-16, where rare characters such as
    emoji count as two units; verification counts them as one.
    """
    encoded = F.col("wide")
    start = F.col("start")
    shingling = _Shingling(shingle_size, "UTF-16BE", 2)
    rows_per_band = config.rows
    num_bins = config.rows * config.bands

    def binned_hash(step: int) -> Column:
        pos = F.least(
            start + step * shingling.unit_bytes, shingling.last_start(encoded)
        )
        return (
            F.shiftrightunsigned(shingling.hash_at(encoded, pos), 64 - _VALUE_BITS)
            * num_bins
        )

    hashes = {f"hash_{step}": binned_hash(step) for step in range(_SHINGLES_PER_ROW)}
    bin_mask = F.expr(
        " | ".join(f"shiftleft(1L, int({name} >> {_VALUE_BITS}))" for name in hashes)
    )

    def min_hash_in_bin(bin_id: int) -> Column:
        # XOR clears this bin's index bits, so its hashes sort below those of all other bins.
        xor_sql = ", ".join(f"{name} ^ {bin_id << _VALUE_BITS}" for name in hashes)
        min_sql = f"min(least({xor_sql})) FILTER (WHERE bins_hit & shiftleft(1L, {bin_id}) != 0)"
        return F.expr(f"least({min_sql}, {_EMPTY_BIN})")

    def hash_band(band_start: int) -> Column:
        return F.xxhash64(
            F.lit(band_start), F.slice("signature", band_start + 1, rows_per_band)
        )

    return (
        lines.withColumn("wide", F.encode("line", shingling.charset))
        .withColumn("start", F.explode(shingling.starts(encoded, _SHINGLES_PER_ROW)))
        .withColumns(hashes)
        .withColumn("bins_hit", bin_mask)
        .groupBy("high", "low", *_KEY_FIELDS, "number")
        .agg(F.array(*map(min_hash_in_bin, range(num_bins))).alias("minima"))
        .withColumn("signature", _densify_signature(F.col("minima"), num_bins))
        .withColumn(
            "buckets", F.array(*map(hash_band, range(0, num_bins, rows_per_band)))
        )
        .select(F.struct(*_KEY_FIELDS).alias("key"), "number", "buckets")
    )


def _densify_signature(minima: Column, num_bins: int) -> Column:
    """Fill each empty bin from the first non-empty bin in its own random probe order."""
    rng = random.Random(0)
    probe_orders = F.from_json(
        F.lit(str([rng.sample(range(num_bins), num_bins) for _ in range(num_bins)])),
        "array<array<int>>",
    )

    def fill_bin(value: Column, bin_id: Column) -> Column:
        first_probes = (minima[probe_orders[bin_id][probe]] for probe in range(3))
        fast_path = (F.when(x != _EMPTY_BIN, x) for x in (value, *first_probes))
        non_empty_bins = F.filter(
            probe_orders[bin_id], lambda i: minima[i] != _EMPTY_BIN
        )
        return F.coalesce(*fast_path, minima[non_empty_bins[0]])

    has_empty_bins = F.array_contains(minima, _EMPTY_BIN)
    return F.when(has_empty_bins, F.transform(minima, fill_bin)).otherwise(minima)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicates and near-duplicates of earlier lines removed."""
    return drop_similar_lines(read_corpus(spark, data_dir, "documents"))
