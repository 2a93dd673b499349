"""Deterministic pseudorandom values derived from a seed and a key.

Unlike ``rand``, they are unaffected by partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, salt: str, key: Column) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent draws."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def uniform(seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, salt, key), 11) / float(2**53)


def uniform_integer(draw: Column, low: Column | int, high: Column | int) -> Column:
    """Map a ``uniform`` draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low
