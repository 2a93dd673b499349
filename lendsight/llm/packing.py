"""Vector bin packing of examples into training sequences.

A sequence has three capacities: tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy et al., 2011) assigns an example to the sequence whose remaining capacity best matches
its demand vector. Each task packs its own partition in pools of bounded size, avoiding a shuffle.
"""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendsight.llm.corpus import read_corpus, sanitized_text
from lendsight.llm.frames import text_slices
from lendsight.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    build_json_encoder,
    cache_per_worker,
    read_tokenizer_file,
    tokenizer_path,
)

POOL_PIECES = 2048

_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, loss_tokens long, token_ids binary, loss_mask binary"
)
_SEQUENCES_PER_PARTITION = 1 << 33
# Skip the second packing heuristic if the sequence count is within this factor of the lower bound.
_MAX_OVERHEAD_RATIO = 1.02


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits of a sequence. If ``loss_tokens`` is unset, all tokens may be loss tokens.

    By default, an example is split only if it exceeds a limit on its own. If ``min_gap`` is set,
    the shortest sequences are also split to fill gaps of at least that many tokens in the others.
    """

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int | None = None
    min_gap: int | None = None

    def __post_init__(self):
        if min(self.capacity) < 1 or (self.min_gap is not None and self.min_gap < 1):
            raise ValueError("limits must be positive")

    @property
    def capacity(self) -> tuple[int, int, int]:
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return self.tokens, self.segments, loss_tokens


PRETRAINING_LIMITS = SequenceLimits(tokens=1024, segments=128, min_gap=8)


class _Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(np.count_nonzero(self.bears_loss))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Self, Self]:
        """Split into the longest prefix within both limits and the rest. Either may be empty."""
        loss_indices = np.flatnonzero(self.bears_loss[:max_tokens])
        split_at = (
            int(loss_indices[max_loss_tokens])
            if len(loss_indices) > max_loss_tokens
            else min(max_tokens, len(self.ids))
        )
        doc_fields = self.doc_id, self.doc_tokens
        return (
            _Piece(
                *doc_fields, self.start, self.ids[:split_at], self.bears_loss[:split_at]
            ),
            _Piece(
                *doc_fields,
                self.start + split_at,
                self.ids[split_at:],
                self.bears_loss[split_at:],
            ),
        )


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack rows of ``doc_id``, a ``token_ids`` array and a boolean ``loss_mask`` array.

    Returns one row per piece. ``start`` is the piece's token offset in its example, and ``offset``
    is its position in sequence ``sequence_id``, whose pieces are contiguous. ``token_ids`` is
    encoded as little-endian unsigned 32-bit integers, and ``loss_mask`` as one byte per token.

    Every token belongs to exactly one piece. Rows with a duplicate or null ``doc_id`` are packed
    normally, and ties go to the earlier row. Null token ids are dropped, and an example without
    tokens produces no piece. A null or missing mask entry defaults to true, so the token counts
    towards the loss. Other columns are ignored.
    """

    def to_token_struct(token: Column, is_loss_token: Column) -> Column:
        return F.struct(
            token.alias("id"),
            F.coalesce(is_loss_token, F.lit(True)).alias("bears_loss"),
        )

    tokens = F.zip_with(
        "token_ids", F.coalesce("loss_mask", F.array()), to_token_struct
    )
    tokens = F.filter(tokens, lambda token: token["id"].isNotNull())

    def read_batch(batch: pa.RecordBatch) -> Iterator[_Piece]:
        for doc_id, example in zip(
            batch["doc_id"].to_pylist(), batch["tokens"], strict=True
        ):
            ids, mask = (
                field.to_numpy(zero_copy_only=False)
                for field in example.values.flatten()
            )
            yield _Piece(doc_id, len(ids), 0, ids.astype(TOKEN_ID_DTYPE), mask)

    non_null_examples = examples.where(F.col("token_ids").isNotNull())
    return _pack_partitions(
        non_null_examples.select("doc_id", tokens.alias("tokens")),
        lambda: read_batch,
        limits,
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = PRETRAINING_LIMITS,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack as in ``pack_examples``.

    Every token counts towards the loss. A null or empty text produces only ``end_id``.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_file)
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: build_json_encoder(tokenizer_json)
    )
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def make_reader() -> Callable[[pa.RecordBatch], Iterator[_Piece]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = get_encoder()

        def read_batch(batch: pa.RecordBatch) -> Iterator[_Piece]:
            for row_slice in text_slices(batch["text"]):
                encoded = encode(batch["text"][row_slice].to_pylist())
                for doc_id, id_bytes in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
                ):
                    ids = np.frombuffer(id_bytes + eos_bytes, TOKEN_ID_DTYPE)
                    yield _Piece(doc_id, len(ids), 0, ids, np.ones(len(ids), bool))

        return read_batch

    return _pack_partitions(
        documents.select("doc_id", sanitized_text().alias("text")), make_reader, limits
    )


def _pack_partitions(
    df: DataFrame, make_reader: Callable[[], Callable], limits: SequenceLimits
) -> DataFrame:
    schema = StructType([df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = sequence_count = 0

        def iter_examples() -> Iterator[_Piece]:
            nonlocal partition_id
            read_batch = None
            for batch in batches:
                read_batch, partition_id = (
                    read_batch or make_reader(),
                    batch["partition"][0].as_py(),
                )
                yield from read_batch(batch)

        for pool in _split_into_pools(iter_examples(), limits):
            sequences = _pack_pool(pool, limits)
            if limits.min_gap:
                sequences = _fill_gaps(sequences, limits)
            records = _iter_piece_records(
                sequences, partition_id * _SEQUENCES_PER_PARTITION + sequence_count
            )
            yield pa.record_batch(list(map(list, zip(*records))), schema=arrow_schema)
            sequence_count += len(sequences)

    return df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def _split_into_pools(
    examples: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Split examples into pieces that fit an empty sequence, and yield them in bounded pools."""
    max_tokens, _, max_loss_tokens = limits.capacity
    pool = []
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(max_tokens, max_loss_tokens)
            pool.append(head)
            if len(pool) == POOL_PIECES:
                yield pool
                pool = []
    if pool:
        yield pool


def _pack_pool(pool: list[_Piece], limits: SequenceLimits) -> list[list[_Piece]]:
    full_sequences = [[piece] for piece in pool if len(piece.ids) == limits.tokens]
    pool = [piece for piece in pool if len(piece.ids) < limits.tokens]
    capacity = np.array(limits.capacity, float)
    demands = np.array([piece.demand for piece in pool], float).reshape(-1, 3).T.copy()
    bins_needed = demands.sum(axis=1) / capacity
    # Normalize demand and free capacity by the limits, and weight scarcer dimensions more heavily.
    weights = bins_needed / capacity**2
    min_bins = math.ceil(bins_needed.max())
    bins = _pack_bin_centric(demands, capacity, weights)
    if len(bins) > _MAX_OVERHEAD_RATIO * min_bins:
        bins = min(
            bins, _pack_item_centric(demands, capacity, weights, min_bins), key=len
        )
    return full_sequences + [[pool[index] for index in bin_items] for bin_items in bins]


def _pack_bin_centric(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> list[list[int]]:
    """Fill one sequence at a time by largest dot product. Works best when one limit dominates."""
    is_unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while is_unassigned.any():
        free_capacity = capacity.copy()
        fits = is_unassigned.copy()
        bin_items = []
        while fits.any():
            best_item = np.argmax((weights * free_capacity) @ demands * fits)
            bin_items.append(best_item)
            free_capacity -= demands[:, best_item]
            is_unassigned[best_item] = fits[best_item] = False
            fits &= (demands <= free_capacity[:, None]).all(axis=0)
        bins.append(bin_items)
    return bins


def _pack_item_centric(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray, min_bins: int
) -> list[list[int]]:
    """Assign each piece, largest first, to the open sequence with the largest dot product.

    Opening ``min_bins`` sequences up front spreads out the large pieces and leaves capacity for the
    small ones, which would otherwise be packed together and exhaust the segment limit.
    """
    free_capacity = np.tile(capacity[:, None], min_bins)
    bins = [[] for _ in range(min_bins)]
    for index in np.argsort(-(weights * capacity) @ demands, kind="stable"):
        demand = demands[:, index]
        fits = (free_capacity >= demand[:, None]).all(axis=0)
        best_bin = (
            np.argmax((weights * demand) @ free_capacity * fits)
            if fits.any()
            else len(bins)
        )
        if best_bin == len(bins):
            free_capacity = np.column_stack([free_capacity, capacity])
            bins = [*bins, []]
        bins[best_bin].append(index)
        free_capacity[:, best_bin] -= demand
    return bins


def _fill_gaps(
    sequences: list[list[_Piece]], limits: SequenceLimits
) -> list[list[_Piece]]:
    sequences = sorted(
        sequences, key=lambda pieces: -sum(len(piece.ids) for piece in pieces)
    )
    target_index = 0
    while target_index < len(sequences) - 1:
        target, source = sequences[target_index], sequences[-1]
        used_capacity = np.sum([piece.demand for piece in target], axis=0)
        free_tokens, free_segments, free_loss_tokens = (
            limits.capacity - used_capacity
        ).tolist()
        head, remainder = source[-1].cut(free_tokens, free_loss_tokens)
        if free_tokens < limits.min_gap or not free_segments or not len(head.ids):
            target_index += 1
            continue
        target.append(head)
        source[-1:] = [remainder] if len(remainder.ids) else []
        if not source:
            sequences.pop()
    return sequences


def _iter_piece_records(
    sequences: list[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        sequence_tokens = sum(len(piece.ids) for piece in pieces)
        for piece in pieces:
            length, _, loss_tokens = piece.demand
            doc_fields = piece.doc_id, piece.start, length, piece.doc_tokens
            token_fields = loss_tokens, piece.ids.tobytes(), piece.bears_loss.tobytes()
            yield *doc_fields, sequence_id, offset, sequence_tokens, *token_fields
            offset += length


def pack_for_pretraining(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, adding token id checksums and padding lengths.

    A sequence whose length is a power of two is batched unpadded; others are padded to full length.
    """
    pieces = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    sequence_tokens = F.col("sequence_tokens")
    padding = F.when(F.bit_count(sequence_tokens) == 1, 0).otherwise(
        PRETRAINING_LIMITS.tokens - sequence_tokens
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        padding.alias("sequence_padding"),
        "token_ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_pretraining(read_corpus(spark, data_dir, "documents")).drop(
        "token_ids"
    )
