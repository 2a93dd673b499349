"""DataFrame and query plan helpers shared by the operators."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.session import default_settings, scratch_folder, scratch_scope

SLICE_BYTES = 4 << 20

_STAGED_JOB_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, if every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row despite optimizer rewrites."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_safe_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys, treating nulls as equal.

    A null-safe join never reuses the partitioning of an upstream aggregation. Both sides are
    reshuffled, which lets adaptive query execution split skewed partitions.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(name)) for key, name in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def run_staged_job(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a job with materialised steps, keeping only its result in the shared scratch folder.

    Each step writes a table that survives executor loss, so its shuffle files can be deleted
    immediately.
    """
    output_path = scratch_folder(spark, "staged")
    with scratch_scope(spark), default_settings(spark, _STAGED_JOB_CONF):
        result = build()
        result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES`` to bound task memory."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_text_batches(
    texts: Column,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Map size-bounded text batches with a function that ``make_batch_fn`` builds once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for text_slice in text_slices(batch):
                yield batch_fn(batch[text_slice])

    return F.arrow_udf(apply, return_type)(texts)
