"""Window calculations over groups that are too large for one task.

A standard window sends a whole group to one task. Here large groups are range-partitioned into
slices of consecutive rows. Windows run per slice, and values carried over from preceding slices
come from a summary with one row per slice and group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendsight.operators.skew import hot_key_test, salted_lookup_join
from lendsight.session import pinned, get_shuffle_partitions

# Columns for a row's slice id (null if its group is not split) and its target partition.
_SLICE, _TASK = "_slice", "_task"


@dataclass(frozen=True)
class OrderedRows:
    """Rows that are ordered within their group by ascending ``order`` columns, nulls first.

    Tied rows share a slice, so the sort key should be nearly unique.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_split: bool
    is_in_tasks: bool = False

    @classmethod
    def overall(
        cls, df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
    ) -> Self:
        """Order all rows globally, or ``within`` low-cardinality groups such as the risk bands."""
        return cls(_slice_by_range(df, [*within, *order]), within, order, is_split=True)

    @classmethod
    def per_key(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Order rows within each value of a non-null ``key``. Only hot keys are sliced."""
        is_hot = hot_key_test(df, key)
        if is_hot is None:
            return cls(df, [key], order, is_split=False)
        hot_rows = _slice_by_range(df.filter(is_hot), [key, *order])
        non_hot_rows = df.filter(~is_hot).withColumn(_TASK, F.hash(key))
        return cls(
            non_hot_rows.unionByName(hot_rows, allowMissingColumns=True),
            [key],
            order,
            is_split=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal partitioning columns."""
        return self.sliced.drop(_SLICE, _TASK)

    def with_running_sums(self, values: Mapping[str, Column]) -> Self:
        """Add a running sum, including the current row, for each named non-null expression."""
        running_window = self._in_slice(F.asc).rowsBetween(Window.unboundedPreceding, 0)
        return self._with(
            within={
                name: F.sum(value).over(running_window)
                for name, value in values.items()
            },
            per_slice={name: F.sum(value) for name, value in values.items()},
            inherited=lambda name: F.sum(name).over(self._slices_passed(F.asc)),
            combined=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` among the group's earlier rows."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` among the group's later rows."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def _with_nearest(
        self, name: str, value: Column, direction: Callable, last_by: Callable
    ) -> Self:
        preceding_window = self._in_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        return self._with(
            within={name: F.last(value, True).over(preceding_window)},
            per_slice={name: last_by(value, sort_key)},
            inherited=lambda col_name: F.last(col_name, True).over(
                self._slices_passed(direction)
            ),
            combined=F.coalesce,
        )

    def _in_slice(self, direction: Callable) -> WindowSpec:
        partition_cols = [*self.group, _TASK] if self.is_split else self.group
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _slices_passed(self, direction: Callable) -> WindowSpec:
        window = Window.partitionBy(*self.group).orderBy(direction(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with(
        self,
        within: Mapping[str, Column],
        per_slice: Mapping[str, Column],
        inherited: Callable[[str], Column],
        combined: Callable[[Column, Column], Column],
    ) -> Self:
        """Add window columns by merging per-slice results with values from preceding slices.

        ``within`` is evaluated inside each slice, ``inherited`` computes the carry-over from the
        ``per_slice`` aggregates, and ``combined`` merges the two.
        """
        if not self.is_split:
            return replace(self, sliced=self.sliced.withColumns(within))

        keys = [*self.group, _SLICE]
        # Slices are ranges, so this has at most one row per slice plus one per sliced group.
        carry_over = (
            self.sliced.filter(F.col(_SLICE).isNotNull())
            .groupBy(keys)
            .agg(*(agg_expr.alias(name) for name, agg_expr in per_slice.items()))
            .withColumn(
                "_carry", F.struct(*(inherited(name).alias(name) for name in within))
            )
            .select(*keys, "_carry")
        )
        df = self.sliced
        if not self.is_in_tasks:
            # Hash partitioning would assign several slices to some tasks and leave others idle.
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), _TASK)
        result_cols = {
            name: combined(local_expr, F.col("_carry")[name])
            for name, local_expr in within.items()
        }
        df = (
            df.join(F.broadcast(carry_over), keys, "left")
            .withColumns(result_cols)
            .drop("_carry")
        )
        return replace(self, sliced=df, is_in_tasks=True)


def rank_descending(
    df: DataFrame, value_col: str, order_col: str | None = None
) -> DataFrame:
    """Add ``rank`` (1 for the largest ``value_col``) and the descending running sum ``from_top``.

    ``order_col`` optionally names a more precise sort key that increases as the value decreases.
    Tied rows get the same rank and sum. ``df`` is read twice and should be ``pinned``.
    """
    value = F.col(value_col)
    tie_count = F.col("count")
    join_key = order_col or value_col
    sort_key = F.col(order_col) if order_col else -value
    value_counts = (
        df.groupBy(*sorted({join_key, value_col}))
        .count()
        .withColumn("descent", sort_key)
    )
    ordered = OrderedRows.overall(value_counts, ["descent"])
    running_totals = ordered.with_running_sums(
        {"reached": tie_count, "from_top": value * tie_count}
    ).rows
    rank = F.col("reached") - tie_count + 1
    ranks = pinned(
        running_totals.select(
            join_key, rank.alias("rank"), "from_top", tie_count.alias("_ties")
        )
    )
    return salted_lookup_join(df, ranks, join_key, sizes="_ties").drop("_ties")


def _slice_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Every action resamples the range bounds, so materialise the result to keep slice ids stable.
    sliced = pinned(
        df.repartitionByRange(*columns).withColumn(_SLICE, F.spark_partition_id())
    )
    return sliced.withColumn(_TASK, F.col(_SLICE))
