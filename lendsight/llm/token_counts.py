"""Exact token counts, with very large documents distributed across tasks as overlapping chunks.

Each chunk counts the tokens from the first stable boundary in its own range to the first one in the
next chunk's range, which it reads through the overlap. A boundary is stable if its two adjacent
characters guarantee that every encoding splits there and that both sides tokenize independently.
Adjacent chunks therefore agree on the boundary, and their counts sum to the exact total.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm.corpus import read_corpus, sanitized_text
from lendsight.llm.frames import map_text_batches, run_staged_job
from lendsight.llm.piece_model import SentencePieceModel
from lendsight.llm.vocabulary import (
    SPACE_MARKER,
    splits_at_word_boundaries,
    load_plain_tokenizer,
    read_tokenizer_file,
    tokenizer_path,
)
from lendsight.session import pinned, get_shuffle_partitions

CONTEXT_TOKENS = 4096

# Enough bytes before a chunk to include one full character, even if the chunk starts mid-character.
_LEAD_BYTES = 8
_OVERLAP_GROWTH_FACTOR = 8
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class _TokenCounter:
    """Tokenizer operations for counting. ``is_stable`` is None if no boundary is provably stable."""

    count: Callable[[Sequence[str]], list[int]]
    token_starts: Callable[[str], list[int]]
    is_stable: Callable[[str, str], bool] | None


def _build_sentencepiece_counter(content: bytes) -> _TokenCounter:
    model = SentencePieceModel(content)
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    vocab_bigrams = {
        left + right for piece in model.scores for left, right in pairwise(piece)
    }

    def count(texts: Sequence[str]) -> list[int]:
        return list(map(len, processor.encode(texts, out_type="numpy", num_threads=1)))

    def token_starts(text: str) -> list[int]:
        return [
            start
            for start, _ in processor.encode(text, out_type="offset_mapping")["offsets"]
        ]

    def is_stable(left: str, right: str) -> bool:
        return (left + right).replace(" ", SPACE_MARKER) not in vocab_bigrams

    return _TokenCounter(count, token_starts, is_stable if model.is_local else None)


def _build_json_counter(content: bytes) -> _TokenCounter:
    tokenizer = load_plain_tokenizer(content)

    def is_stable(left: str, right: str) -> bool:
        return right == " " and not left.isspace()

    return _TokenCounter(
        lambda texts: list(map(len, tokenizer.encode_batch_fast(texts))),
        lambda text: [start for start, _ in tokenizer.encode(text).offsets],
        is_stable if splits_at_word_boundaries(content) else None,
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 65_536,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without adding special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a tokenizers ``.json``. Texts up to
    ``chunk_bytes`` are counted without a shuffle; longer ones are shuffled as chunks. A chunk with
    no stable boundary in its overlap is retried with a larger overlap, up to the end of the text.
    If the tokenizer has no provably stable boundaries, texts are not chunked. The counts never
    depend on ``chunk_bytes`` or ``overlap_bytes``.

    Each input row produces one output row, even with a duplicate or null id. Null text is treated
    as empty, invalid UTF-8 as U+FFFD, and other columns are ignored.
    """
    if chunk_bytes < 1 or overlap_bytes < 1:
        raise ValueError("chunks and overlaps need at least one byte")
    content = read_tokenizer_file(tokenizer_file)
    build_counter = (
        _build_json_counter
        if tokenizer_file.endswith(".json")
        else _build_sentencepiece_counter
    )

    def build_batch_counter() -> Callable[[pa.Array], pa.Array]:
        counter = build_counter(content)
        return lambda batch: pa.array(counter.count(batch.to_pylist()), pa.int64())

    texts = documents.select("doc_id", sanitized_text().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    output_cols = [
        "doc_id",
        "n_bytes",
        map_text_batches(F.col("text"), build_batch_counter, "long").alias("n_tokens"),
    ]
    if build_counter(content).is_stable is None:
        return texts.select(output_cols)

    needs_chunking = F.col("n_bytes") > chunk_bytes
    long_text_counts = run_staged_job(
        documents.sparkSession,
        lambda: _count_long_texts(
            texts.filter(needs_chunking),
            lambda: build_counter(content),
            chunk_bytes,
            overlap_bytes,
        ),
    )
    return (
        texts.filter(~needs_chunking).select(output_cols).unionByName(long_text_counts)
    )


def _count_long_texts(
    texts: DataFrame,
    build_counter: Callable[[], _TokenCounter],
    chunk_bytes: int,
    overlap_bytes: int,
) -> DataFrame:
    texts = pinned(texts.withColumn("row", F.monotonically_increasing_id()))
    all_starts = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes))
    pending = texts.withColumn("starts", all_starts)
    attempts = []
    while True:
        attempts.append(
            pinned(
                _count_tokens_per_chunk(
                    _split_into_chunks(pending, chunk_bytes, overlap_bytes),
                    build_counter,
                )
            )
        )
        failed_chunks = attempts[-1].filter(F.col("tokens").isNull())
        if failed_chunks.isEmpty():
            break
        retry_starts = failed_chunks.groupBy("row").agg(
            F.collect_list("start").alias("starts")
        )
        pending = texts.join(retry_starts, "row")
        overlap_bytes = overlap_bytes * _OVERLAP_GROWTH_FACTOR

    totals = reduce(DataFrame.union, attempts).groupBy("row")
    totals = totals.agg(
        F.sum("tokens").alias("tokens"), F.sum("covered").alias("covered")
    )
    token_count = F.when(F.col("covered") == F.col("n_bytes"), F.col("tokens"))
    token_count = token_count.otherwise(
        F.raise_error("chunks disagree about the boundary between them")
    )
    return texts.join(totals, "row").select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return a byte window per offset in ``starts``, with the chunk's range relative to it."""
    start, n_bytes = F.col("start"), F.col("n_bytes")
    window_start = F.greatest(start - _LEAD_BYTES, F.lit(0))
    end = F.least(start + chunk_bytes, n_bytes)
    window_end = F.least(end + overlap_bytes, n_bytes)
    window = F.substring(
        "data", (window_start + 1).cast("int"), (window_end - window_start).cast("int")
    )
    return (
        texts.withColumn("data", F.col("text").cast("binary"))
        .withColumn("start", F.explode("starts"))
        .select(
            "row",
            "start",
            window.alias("window"),
            (start - window_start).alias("own_start"),
            (end - window_start).alias("own_end"),
            (window_end == n_bytes).alias("reaches_end"),
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "row", "start")
    )


def _count_tokens_per_chunk(
    chunks: DataFrame, build_counter: Callable[[], _TokenCounter]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or build_counter()
            chunk_rows = batch.drop_columns(["row", "start"]).to_pylist()
            token_counts, covered_bytes = zip(
                *(_count_chunk(counter, **chunk) for chunk in chunk_rows)
            )
            count_arrays = [
                pa.array(token_counts, pa.int64()),
                pa.array(covered_bytes, pa.int64()),
            ]
            yield pa.record_batch(
                [batch["row"], batch["start"], *count_arrays],
                ["row", "start", "tokens", "covered"],
            )

    return chunks.mapInArrow(
        process_batches, "row long, start long, tokens long, covered long"
    )


def _count_chunk(
    counter: _TokenCounter,
    window: bytes,
    own_start: int,
    own_end: int,
    reaches_end: bool,
) -> tuple[int, int] | tuple[None, None]:
    """Count the tokens and bytes between a chunk's two stable boundaries.

    Return ``(None, None)`` if the overlap is too small to contain the end boundary.
    """

    def decode_complete_chars(data: bytes) -> str:
        return data.lstrip(_CONTINUATION_BYTES).decode(errors="ignore")

    text = decode_complete_chars(window)
    start_char, end_char = (
        len(decode_complete_chars(window[:offset])) for offset in (own_start, own_end)
    )
    token_starts = [*counter.token_starts(text), len(text)]

    def find_first_stable_token(min_offset: int) -> int:
        stable_indices = (
            index
            for index, start in enumerate(token_starts)
            if max(min_offset, 1) <= start < len(text)
            and counter.is_stable(text[start - 1], text[start])
        )
        return next(stable_indices, len(token_starts) - 1)

    start_token = find_first_stable_token(start_char) if own_start else 0
    if own_start and token_starts[start_token] >= end_char:
        return 0, 0
    end_token = find_first_stable_token(end_char)
    if token_starts[end_token] == len(text) and not reaches_end:
        return None, None
    return end_token - start_token, len(
        text[token_starts[start_token] : token_starts[end_token]].encode()
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed a 4,096-token context."""
    documents = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
