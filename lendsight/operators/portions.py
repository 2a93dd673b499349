"""Per-key aggregation with bounded memory per task, regardless of key cardinality.

A standard aggregate keeps a buffer for every key in a task's input split. When most keys have only
a few scattered rows, partial aggregation saves little and uses many times the memory of the rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from lendsight.operators.skew import hot_key_test

# Approximate memory per task in the worst case, where every row has a distinct key.
TASK_BYTES = 256 << 20


@dataclass(frozen=True, eq=False)
class SkewAwareAggregator:
    """Aggregates rows by ``key``, reusing one row count and hot-key sample across aggregations."""

    rows: DataFrame
    key: str

    def summarised(
        self, aggregate: Callable[[DataFrame], DataFrame], bytes_per_row: int
    ) -> DataFrame:
        """Apply ``aggregate``, which must process each key independently, to the rows.

        Large inputs are first repartitioned by key, with the partition count based on the
        aggregation's memory use, ``bytes_per_row``. Hot keys are few, so they skip the repartition
        and are partially aggregated before their shuffle.
        """
        min_partitions = math.ceil(self._count * bytes_per_row / TASK_BYTES)
        if min_partitions <= 1:
            return aggregate(self.rows)
        num_partitions = self._whole_waves(min_partitions)
        if self._is_hot is None:
            return aggregate(self.rows.repartition(num_partitions, self.key))
        non_hot_rows = self.rows.filter(~self._is_hot).repartition(
            num_partitions, self.key
        )
        return aggregate(non_hot_rows).union(aggregate(self.rows.filter(self._is_hot)))

    def _whole_waves(self, min_partitions: int) -> int:
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(min_partitions / parallelism) * parallelism

    @cached_property
    def _count(self) -> int:
        return self.rows.count()

    @cached_property
    def _is_hot(self) -> Column | None:
        return hot_key_test(self.rows, self.key)
