"""Numeric helpers for finiteness checks, clamping and integer division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
