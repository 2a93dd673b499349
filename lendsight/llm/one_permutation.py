"""One-permutation MinHash with optimal densification (Shrivastava, 2017) for a batch of texts."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SKETCH_SCHEMA = "n_shingles long, set_hash binary, buckets array<long>"

_EMPTY_BIN = np.uint64(2**64 - 1)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def compute_sketches(
    texts: pa.Array, width: int, bands: int, rows_per_band: int
) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit shingle set hash and one LSH bucket per band."""
    sets = shingle_sets(texts, width)
    buckets = np.tile(np.arange(bands, dtype=np.uint64), len(sets))
    for row in (
        compute_minhash_signatures(sets, bands * rows_per_band)
        .reshape(-1, rows_per_band)
        .T
    ):
        buckets = _combine_hashes(buckets, row)
    columns = [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * bands, buckets.view(np.int64)
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_hash", "buckets"])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    encoded = words.filter(is_word).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text to complete a short shingle and prevent it from spanning into the next text.
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * width] = vocab_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = _combine_hashes(hashes, padded[offset : offset - width])

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + width) - (word_counts + width)
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        _deduplicate_sorted(np.sort(hashes[start:end]))
        for start, end in zip(starts, ends, strict=True)
    ]


def compute_minhash_signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Compute each set's MinHash signature as the minimum hash per bin.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same
    for all sets. Each bin of two signatures then matches with probability equal to the Jaccard
    similarity of their sets.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    hashes = np.concatenate(sets)
    flat_indices = np.repeat(np.arange(len(sets)) * bins, sizes) + (
        hashes % bins
    ).astype(np.int64)
    min_hashes = np.full(len(sets) * bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, flat_indices, hashes >> 1)

    densified = min_hashes.copy()
    set_indices, empty_bins = np.divmod(
        np.flatnonzero((min_hashes == _EMPTY_BIN) & np.repeat(sizes > 0, bins)), bins
    )
    for attempt in count(1):
        if not len(empty_bins):
            return densified.reshape(-1, bins)
        probe_bins = (
            _combine_hashes(np.arange(bins, dtype=np.uint64), attempt) % bins
        ).astype(np.int64)
        fill_values = min_hashes[set_indices * bins + probe_bins[empty_bins]]
        densified[set_indices * bins + empty_bins] = fill_values
        set_indices = set_indices[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _combine_hashes(state: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    mixed = state * _GOLDEN + value
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MIX
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MIX
    return mixed ^ (mixed >> 31)
