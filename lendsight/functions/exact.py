"""Exact sums of arbitrarily large amounts, so scores, ranks and ties never depend on row order.

Amounts are fixed-point integers in micros (millionths). A decimal cannot cover the full double
range, so each amount is represented as ``weight * 1024**scale`` and weights are summed per scale.
The scale is 0 up to about 6e18. A loan book with larger amounts needs one extra partial sum per
additional scale, and only then are the sums combined using Python's arbitrary-precision integers.
"""

import math
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, DoubleType, LongType

from lendsight.functions.numbers import is_finite
from lendsight.functions.scoring import mean_score

MICROS_PER_UNIT = 1_000_000
SCALE_BITS = 10

# Scaled amounts have 53 to 63 bits, so they are integers that fit in a long. The half-bit margin at
# each end absorbs rounding error in the logarithm.
_MIN_PRECISION_BITS = 52.5
_UNSCALED_LIMIT = 2.0**62
# An infinite payment is encoded as one unit at a scale that exceeds every finite sum.
_INFINITE_SCALE = 120
# Multiples of this are split off before rounding, so the remainder in micros fits in a double.
_WHOLE_BLOCK = 2.0**30
_KEY_BYTES = 168


def magnitude_of(amount: Column) -> Column:
    """Return ``n``, possibly negative, such that a nonzero amount is a multiple of ``1024**n``."""
    magnitude = F.floor(
        (F.log2(F.abs(amount)) - _MIN_PRECISION_BITS) / SCALE_BITS
    ).cast("int")
    return F.when(is_finite(amount), magnitude).otherwise(_INFINITE_SCALE)


def scale_of(amount: Column) -> Column:
    """Return the scale that ``to_fixed_point_weight`` uses for an amount."""
    return F.when(F.abs(amount) >= _UNSCALED_LIMIT, magnitude_of(amount)).otherwise(0)


def shift_scale(value: Column, exponent: Column) -> Column:
    """Multiply by ``1024**exponent`` in two steps, as the factor may not fit in a double."""
    sqrt_factor = F.pow(2.0, exponent * (SCALE_BITS // 2))
    return value * sqrt_factor * sqrt_factor


def to_fixed_point_weight(amount: Column) -> Column:
    """Convert an amount to micros at its own scale, rounding half up."""

    def to_micros(value: Column) -> Column:
        return F.floor(value * MICROS_PER_UNIT + 0.5).cast("decimal(28,0)")

    scaled = shift_scale(amount, -scale_of(amount))
    units = F.when(is_finite(amount), scaled).otherwise(F.signum(amount))
    high_part = (units - units % _WHOLE_BLOCK).cast("bigint").cast("decimal(19,0)")
    combined_micros = high_part * MICROS_PER_UNIT + to_micros(units % _WHOLE_BLOCK)
    return F.when(F.abs(amount) < _WHOLE_BLOCK, to_micros(amount)).otherwise(
        combined_micros
    )


@dataclass(frozen=True)
class Scales:
    """The positive scales present in a DataFrame, with arithmetic on totals over its rows.

    A total is a decimal if there are no positive scales, otherwise an array of one sum per scale.
    """

    larger: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Collect the distinct positive values of ``scale``. There are about a hundred at most."""
        rows = df.where(F.col("scale") > 0).select("scale").distinct().collect()
        return cls(tuple(sorted(row.scale for row in rows)))

    @classmethod
    def of_amounts(cls, df: DataFrame, column: str = "loan_amount") -> Self:
        """Collect the scales of an amount column, using a highly selective pushed-down filter."""
        amount = F.col(column)
        large_amounts_df = df.where(
            (amount >= _UNSCALED_LIMIT) | (amount <= -_UNSCALED_LIMIT)
        )
        return cls.of(large_amounts_df.select(scale_of(amount).alias("scale")))

    def parts(self, value: Column | str) -> list[Column]:
        """Return one column per scale, holding the value at the row's ``scale`` and 0 elsewhere."""
        value = F.col(value) if isinstance(value, str) else value
        if not self.larger:
            return [value]
        return [
            F.when(F.col("scale") == scale, value).otherwise(0)
            for scale in (0, *self.larger)
        ]

    def total(self, sums: Iterable[Column]) -> Column:
        """Build a total from the per-scale sums of its ``parts``."""
        return F.array(*sums) if self.larger else next(iter(sums))

    def sum(self, value: Column | str, window: WindowSpec | None = None) -> Column:
        """Sum a value over a group or window."""
        return self._added(self.parts(value), window)

    def resum(self, total_col: str, window: WindowSpec | None = None) -> Column:
        """Sum a column of pre-aggregated totals over a group or window."""
        sums = [F.col(total_col)[i] for i in range(len(self.larger) + 1)]
        return self._added(sums if self.larger else [F.col(total_col)], window)

    def without(self, total: Column, value_col: str) -> Column:
        """Subtract the current row's contribution from a total."""
        if not self.larger:
            return total - F.col(value_col)
        return self.total(
            total[i] - part for i, part in enumerate(self.parts(value_col))
        )

    def mean_score(self, weighted_score: Column, weight: Column) -> Column:
        """Return the truncated weighted mean from two totals, or 0 if the total weight is zero."""
        if not self.larger:
            return mean_score(weighted_score, weight)
        divide_udf = self._exactly(
            lambda num, denom: denom and num // denom, LongType()
        )
        return divide_udf(weighted_score, weight)

    def amount(self, weight: Column) -> Column:
        """Convert a total weight back to an amount."""
        if not self.larger:
            return weight.cast("double") / MICROS_PER_UNIT

        def micros_to_amount(micros: int) -> float:
            if abs(micros) // MICROS_PER_UNIT > sys.float_info.max:
                return math.inf if micros > 0 else -math.inf
            return micros / MICROS_PER_UNIT

        return self._exactly(micros_to_amount, DoubleType())(weight)

    def sort_key(self, weight: Column) -> Column:
        """Return a key that sorts total weights in descending order and preserves ties exactly."""
        if not self.larger:
            return -weight
        bias = 1 << (8 * _KEY_BYTES - 1)
        key_udf = self._exactly(
            lambda micros: (bias - micros).to_bytes(_KEY_BYTES), BinaryType()
        )
        return key_udf(weight)

    def _added(self, parts: list[Column], window: WindowSpec | None) -> Column:
        return self.total(
            F.sum(part).over(window) if window else F.sum(part) for part in parts
        )

    def _exactly(self, func: Callable, return_type: DataType) -> Callable[..., Column]:
        shifts = [scale * SCALE_BITS for scale in (0, *self.larger)]

        def combine_sums(sums: list | None) -> int:
            return sum(
                int(part or 0) << shift for part, shift in zip(sums or (), shifts)
            )

        def apply(*totals: pa.Array) -> pa.Array:
            operands = (map(combine_sums, total.to_pylist()) for total in totals)
            return pa.array(map(func, *operands), to_arrow_type(return_type))

        return F.arrow_udf(apply, return_type)
