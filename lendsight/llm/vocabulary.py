"""Tokenizer loading, and text encoding with a per-word cache."""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

# Token ids are packed into binary values with this dtype, which Spark copies as opaque bytes.
TOKEN_ID_DTYPE = np.dtype("<u4")
SPACE_MARKER = "▁"

REMEMBERED_WORDS = 500_000

Built = TypeVar("Built")
Encoder = Callable[[Sequence[str]], list[bytes]]

_WHOLE_WORD_PATTERN = rf"^ [^\pZ\x09-\x0D\x1C-\x1F\x85{SPACE_MARKER}]+$"
# Latin, Greek or Cyrillic letters, which are stable across Unicode versions, and trailing punctuation.
_LETTER_PATTERN = "[" + "".join(filter(str.isalpha, map(chr, range(0x500)))) + "]"
_PUNCTUATION_PATTERN = "[.,;:!?]"
_SIMPLE_WORD_PATTERN = f"^ {_LETTER_PATTERN}+{_PUNCTUATION_PATTERN}*$"
_WORDS_PER_CALL = 64


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Executors receive its content, not its path."""
    return Path(path).read_bytes()


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Cache the result of ``build`` per Python worker, so tasks share it and its word cache.

    A worker reuses its own copy of a broadcast variable across tasks. It is used only as a cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> Built:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


def load_plain_tokenizer(content: bytes) -> Tokenizer:
    """Load a JSON tokenizer with truncation, padding and post-processing disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def splits_at_word_boundaries(content: bytes) -> bool:
    """Return whether a JSON tokenizer encodes both sides of every word boundary independently.

    This holds for plain byte-level BPE: no match of its pre-tokenizer regex contains a space after
    a non-whitespace character, and the regex has no lookbehind.
    """
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    """Return the packed token ids of each text, using one multithreaded batch call."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings]


def build_word_encoder(
    tokenizer: Tokenizer,
    token_byte_lengths: np.ndarray,
    prefix: str = "",
    simple: Tokenizer | None = None,
) -> Encoder:
    """Build a faster, caching ``encode_texts``. Tokens must never cross a word boundary.

    ``token_byte_lengths`` maps each token id to the byte length of its text. ``prefix`` is the
    space, if any, that the tokenizer prepends to a text. ``simple`` is an optional cheaper
    tokenizer for simple words.
    """
    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.large_binary()
    )

    def encode_concatenated(words: pa.Array, word_tokenizer: Tokenizer) -> pa.Array:
        """Encode whole words in concatenated batches, then split the ids by word byte length."""
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = [
            batch.removeprefix(prefix)
            for batch in concat_segments(words, batch_offsets)
        ]
        ids = b"".join(encode_texts(word_tokenizer, batches))
        word_ends = np.cumsum(pc.binary_length(words))
        token_ends = np.cumsum(token_byte_lengths[np.frombuffer(ids, TOKEN_ID_DTYPE)])
        id_offsets = (
            np.append(0, np.searchsorted(token_ends, word_ends, "right"))
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(id_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(cached_ids.type, len(words), buffers)

    def encode_words(words: pa.Array) -> pa.Array:
        is_simple = np.asarray(pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN))
        is_whole = np.asarray(pc.match_substring_regex(words, _WHOLE_WORD_PATTERN))
        group_indices = list(
            map(np.flatnonzero, (is_simple, is_whole & ~is_simple, ~is_whole))
        )
        simple_words, whole_words, other_words = map(words.take, group_indices)
        other_texts = [word.removeprefix(prefix) for word in other_words.to_pylist()]
        ids = [
            encode_concatenated(simple_words, simple or tokenizer),
            encode_concatenated(whole_words, tokenizer),
            pa.array(encode_texts(tokenizer, other_texts), cached_ids.type),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate(group_indices), kind="stable")
        )

    def encode(texts: Sequence[str]) -> list[bytes]:
        nonlocal cached_words, cached_ids
        words, text_starts = _split_words(
            [prefix + text if text else "" for text in texts]
        )
        # Dictionary encoding orders words by first occurrence, so uncached words come last.
        dict_array, n_cached = pa.concat_arrays(
            [cached_words, words]
        ).dictionary_encode(), len(cached_words)
        ids = pa.concat_arrays(
            [cached_ids, encode_words(dict_array.dictionary[n_cached:])]
        )
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        cached_words, cached_ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return concat_segments(ids.take(dict_array.indices[n_cached:]), text_starts)

    return encode


def concat_segments(values: pa.Array, starts: np.ndarray) -> list:
    """Concatenate the strings or bytes between each pair of consecutive offsets in ``starts``."""
    segments = pa.LargeListArray.from_arrays(starts, values)
    return pc.binary_join(segments, pa.scalar("", values.type)).to_pylist()


def _split_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading space, and the index of each text's first word.

    A word boundary is a space that follows a visible character and does not end its text.
    """
    _, offsets_buffer, data_buffer = pa.array(texts, pa.large_string()).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.concatenate(
        [np.frombuffer(data_buffer, np.uint8, text_offsets[-1]), np.zeros(3, np.uint8)]
    )
    spaces = np.flatnonzero(data == ord(" "))
    # In UTF-8, all non-ASCII whitespace and the space marker have the lead byte C2 or E1 to E3.
    may_follow_whitespace = (data[spaces - 2] == 0xC2) | np.isin(
        data[spaces - 3], (0xE1, 0xE2, 0xE3)
    )
    is_start = np.zeros(len(data), bool)
    is_start[spaces[(data[spaces - 1] > ord(" ")) & ~may_follow_whitespace]] = True
    is_start[text_offsets - 1], is_start[text_offsets] = False, True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data_buffer
    )
    return words, np.searchsorted(starts, text_offsets)


def build_json_encoder(content: bytes) -> Encoder:
    """Build an encoder from a tokenizers JSON file. The encoder adds no special tokens."""
    tokenizer = load_plain_tokenizer(content)
    if not splits_at_word_boundaries(content):
        return lambda texts: encode_texts(tokenizer, texts)
    ids = range(tokenizer.get_vocab_size())
    lengths = np.array([len(tokenizer.id_to_token(token_id) or "") for token_id in ids])

    # The pre-tokenizer regex takes half the runtime and can be skipped if no token spans its splits.
    decoded_vocab = "\n".join(
        tokenizer.decode_batch([[token_id] for token_id in ids], False)
    )
    if re.search(
        f"(?:{_LETTER_PATTERN}|\ufffd)(?: |{_PUNCTUATION_PATTERN})|{_PUNCTUATION_PATTERN} ",
        decoded_vocab,
    ):
        return build_word_encoder(tokenizer, lengths)
    no_regex_tokenizer = Tokenizer(tokenizer.model)
    no_regex_tokenizer.add_tokens(list(tokenizer.get_added_tokens_decoder().values()))
    no_regex_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return build_word_encoder(tokenizer, lengths, simple=no_regex_tokenizer)
