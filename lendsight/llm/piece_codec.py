"""SentencePiece encoding and decoding with the tokenizers library, with per-text parity checks."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm.corpus import read_corpus, sanitized_text
from lendsight.llm.frames import map_text_batches
from lendsight.llm.piece_model import SentencePieceModel
from lendsight.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    cache_per_worker,
    read_tokenizer_file,
    tokenizer_path,
)

_ENCODED_COLUMN_TYPES = {
    "token_ids": "array<int>",
    "has_parity": "boolean",
    "round_trips": "boolean",
}
_DECODE_BATCH_SIZE = 256


class _Codec:
    """A worker's converted tokenizer and the reference tokenizer used for parity checks."""

    def __init__(self, model_bytes: bytes, threads: int):
        # The tokenizers library reads these when the process first initializes its thread pool.
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        model = SentencePieceModel(model_bytes)
        self.encode = model.encoder(model.tokenizer())
        self.decode = model.decoder()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def encode_pieces(documents: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize each full ``text``; add or replace ``token_ids``, ``has_parity`` and ``round_trips``.

    ``has_parity`` is true if the sentencepiece library produces the same ids, and ``round_trips``
    if decoding them reproduces the text. No BOS or EOS token is added. Each task uses ``threads``
    threads, so set ``spark.task.cpus`` to match. No shuffle is required.

    There is one output row per input row, including duplicates. Null and empty texts produce no
    ids, invalid UTF-8 is treated as U+FFFD, and all other columns pass through.
    """
    model_bytes = read_tokenizer_file(model_path)
    # Reject an unsupported model on the driver rather than in every task.
    SentencePieceModel(model_bytes).tokenizer()
    get_codec = cache_per_worker(
        documents.sparkSession, lambda: _Codec(model_bytes, threads)
    )

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        codec = get_codec()

        def encode_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            ids = [
                np.frombuffer(id_bytes, TOKEN_ID_DTYPE).astype(np.int32)
                for id_bytes in codec.encode(texts)
            ]
            expected_ids = codec.original.encode(texts, out_type="numpy", num_threads=1)
            sequences = pa.array(ids, pa.list_(pa.int32()))
            columns = [
                sequences,
                pa.array(list(map(np.array_equal, ids, expected_ids))),
                pa.array(list(map(str.__eq__, texts, codec.decode(sequences)))),
            ]
            return pa.StructArray.from_arrays(columns, list(_ENCODED_COLUMN_TYPES))

        return encode_batch

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENCODED_COLUMN_TYPES.items()
    )
    encoded = documents.select(
        F.struct("*").alias("row"),
        map_text_batches(sanitized_text(), make_encoder, result_schema).alias(
            "encoded"
        ),
    )
    return encoded.withColumn(
        "row", F.col("row").dropFields(*_ENCODED_COLUMN_TYPES)
    ).select("row.*", "encoded.*")


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text`` by decoding the ``token_ids`` array.

    Control tokens are skipped, and byte pieces that form invalid UTF-8 decode to U+FFFD. The text
    is null if the array is null or contains a null or out-of-vocabulary id. There is one output row
    per input row, and all other columns pass through.
    """
    model_bytes = read_tokenizer_file(model_path)
    vocab_size = SentencePieceModel(model_bytes).tokenizer().get_vocab_size()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = SentencePieceModel(model_bytes).decoder()
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield pa.array(
                    decode(batch[start : start + _DECODE_BATCH_SIZE]), pa.string()
                )

    all_in_vocab = F.forall(
        "token_ids", lambda token_id: token_id.between(0, vocab_size - 1)
    )
    valid_ids = F.when(all_in_vocab, F.col("token_ids")).otherwise(F.array())
    return df.withColumn(
        "text", F.when(all_in_vocab, F.arrow_udf(decode_batches, "string")(valid_ids))
    )


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with its parity and round-trip results."""
    documents = read_corpus(spark, data_dir, "documents")
    encoded = encode_pieces(documents, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        *_ENCODED_COLUMN_TYPES,
    )
