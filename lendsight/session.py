"""SparkSession setup and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendsight.functions.reuse import built_once
from lendsight.sources.files import new_temporary_folder, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A streaming job runs several plans per batch, which would overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_get_or_create_temp_folder = built_once(new_temporary_folder)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("lendsight")
    return builder.config(map={**_SPARK_CONFIG, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path that all executors can reach, below the folder in ``spark.checkpoint.dir``.

    What is written there lasts until the enclosing ``scratch_scope`` or the application ends.
    """
    return f"{_current_scratch_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_or_create_temp_folder(
        spark, checkpoint_dir or f"file:{tempfile.gettempdir()}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in long-running jobs."""
    with temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _current_scratch_scope.set(folder)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def pinned(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage and read them back.

    Later passes see the same rows even after executor loss, and the optimizer chooses broadcast
    joins based on the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "pinned")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
