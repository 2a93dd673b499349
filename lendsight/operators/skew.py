"""Joins that keep partitions balanced when join keys are skewed.

Hot key detection only affects how rows are partitioned; it never changes the join result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendsight.session import pinned, get_shuffle_partitions

# Approximate row count at which a key becomes hot. Only the largest few per task are treated as
# hot, which leaves every other key with at most a fraction of one task's share of the rows.
HOT_KEY_ROWS = 10_000
HOT_KEYS_PER_TASK = 2

# Target number of rows per shard, on each side of the join, when a skewed key is split.
TILE_ROWS = 1_000

_SALTS_PER_TASK = 16
_SAMPLED_ROWS_PER_HOT_KEY = 50


def hot_key_test(rows: DataFrame, key: str) -> Column | None:
    """Return a never-null predicate matching the hot values of ``key``, or None if none are hot."""
    hot_keys = _estimate_hot_key_sizes(rows, key)
    return _null_safe_isin(key, list(hot_keys)) if hot_keys else None


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size that has at most one row per key.

    Uses a single join, salting each hot key's facts and replicating its dimension row per salt.
    Hot keys are estimated by sampling the facts, unless the dimension is materialized and ``sizes``
    names its column of fact counts per key. ``how`` must be ``inner`` or a left join type.
    """
    hot_keys = (
        _collect_hot_keys(dimension, key, sizes, HOT_KEY_ROWS)
        if sizes
        else _estimate_hot_key_sizes(facts, key)
    )
    if not hot_keys:
        return facts.join(dimension, key, how)

    # Allocate a fixed salt budget across hot keys by size, to bound the number of replicated rows.
    salts_per_row = (
        _SALTS_PER_TASK
        * get_shuffle_partitions(facts.sparkSession)
        / sum(hot_keys.values())
    )
    keys_by_salt_count = defaultdict(list)
    for value, size in hot_keys.items():
        keys_by_salt_count[1 << int(size * salts_per_row).bit_length()].append(value)
    salt_counts = (
        F.when(_null_safe_isin(key, values), count)
        for count, values in keys_by_salt_count.items()
    )
    num_salts = F.coalesce(*salt_counts, F.lit(1))

    numeric_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, NumericType)
    ]
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *numeric_cols), num_salts)
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def sharded_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Each input is scanned twice.

    The distinct rows of a skewed key are hashed into shards on each side, and each pair of shards
    is joined in its own task. Rows of other keys are neither sharded nor replicated.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = DataFrame.union(
        *(sides[s].select(*keys, F.lit(s).alias("side")) for s in sides)
    )
    max_shards = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession))
    shard_cols = {
        f"{side}_shards": F.least(
            F.ceil(F.count_if(F.col("side") == side) / TILE_ROWS), max_shards
        )
        for side in sides
    }
    shard_counts = tagged_keys.groupBy(*keys).agg(
        *(count.alias(name) for name, count in shard_cols.items())
    )
    # Usually empty. Materializing it lets Spark broadcast it if small, or split skewed joins if not.
    skewed_keys = pinned(shard_counts.filter(F.greatest(*shard_cols) > 1))
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    def shard_side(this_side: str, other_side: str) -> DataFrame:
        num_shards, num_replicas = (
            F.greatest(f"{side}_shards", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            sides[this_side]
            .join(skewed_keys, list(keys), "left")
            .withColumn(
                this_side, F.pmod(F.xxhash64(*sides[this_side].columns), num_shards)
            )
            .withColumn(other_side, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .drop(*shard_cols)
        )

    # A broadcast join would produce all of a skewed key's pairs in the tasks that scan one side.
    joined = shard_side("_left", "_right").join(
        shard_side("_right", "_left").hint("merge"), [*keys, *sides]
    )
    return joined.drop(*sides)


def _estimate_hot_key_sizes(rows: DataFrame, key: str) -> dict[object, int]:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return _collect_hot_keys(counts, key, "count", HOT_KEY_ROWS * fraction)


def _collect_hot_keys(
    counts: DataFrame, key: str, size: str, min_rows: float
) -> dict[object, int]:
    frequent_keys = (
        counts.filter(F.col(size) >= min_rows).select(key, size).orderBy(F.desc(size))
    )
    return dict(
        frequent_keys.take(
            HOT_KEYS_PER_TASK * get_shuffle_partitions(counts.sparkSession)
        )
    )


def _null_safe_isin(key: str, values: list) -> Column:
    non_null_values = [value for value in values if value is not None]
    return F.when(F.col(key).isNull(), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )
