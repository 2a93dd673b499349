"""A size-bounded Bloom filter that lets non-matching rows skip a join's shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.functions.numbers import integer_divide
from lendsight.session import pinned

# Below this threshold, Spark can broadcast the keys directly.
MANY_KEYS = 100_000

# Each key sets three bits of one 64-bit word. Each row stores a block of words, up to 32 MiB total.
_KEYS_PER_WORD = 6
_BLOCK_WORDS = 256
_MAX_BLOCKS = 16_384


class BloomFilter:
    """Matches every row whose ``columns`` appear in ``keys``, with a few percent false positives.

    Rows with equal values get the same result. The false positive rate rises above 25 million keys.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str], count: int):
        num_blocks = min(math.ceil(count / _KEYS_PER_WORD / _BLOCK_WORDS), _MAX_BLOCKS)
        num_words = num_blocks * _BLOCK_WORDS
        key_hash = F.xxhash64(*columns)
        one = F.lit(1).cast("bigint")
        mask1, mask2, mask3 = (
            F.call_function(
                "shiftleft",
                one,
                (F.shiftrightunsigned(key_hash, offset) % 64).cast("int"),
            )
            for offset in (46, 52, 58)
        )
        self._word = F.pmod(key_hash, num_words)
        self._bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)

        zero_words = keys.sparkSession.range(num_words).select(
            "id", F.lit(0).alias("bits")
        )
        words = zero_words.union(keys.select(self._word, self._bits)).groupBy("id")
        self._blocks = pinned(
            words.agg(F.bit_or("bits").alias("bits"))
            .groupBy(integer_divide(F.col("id"), _BLOCK_WORDS).alias("_block"))
            .agg(
                F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias(
                    "_words"
                )
            )
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return self._where(rows, self._passes())

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which definitely match no key."""
        return self._where(rows, ~self._passes())

    def _passes(self) -> Column:
        word = F.col("_words")[(self._word % _BLOCK_WORDS).cast("int")]
        return word.bitwiseAND(self._bits) == self._bits

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        in_block = integer_divide(self._word, _BLOCK_WORDS) == F.col("_block")
        return rows.join(F.broadcast(self._blocks), in_block & condition, "left_semi")


def build_bloom_filter(keys: DataFrame, columns: Sequence[str]) -> BloomFilter | None:
    """Build a Bloom filter, scanning ``keys`` twice. Return None if they are too few to need one."""
    count = keys.count()
    return BloomFilter(keys, columns, count) if count >= MANY_KEYS else None
