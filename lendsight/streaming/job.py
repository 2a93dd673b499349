"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendsight.session import default_settings, scratch_scope
from lendsight.sources.batches import KeyedTable

_STREAM_DEFAULTS = {
    # State has an entry per customer, loan or message, so use RocksDB to keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark's default timestamp encoding (INT96) lacks the statistics needed to skip old batches.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# A query copies the session config on startup, so a concurrent start must not reset it meanwhile.
_start_lock = Lock()


class StreamingJob(ABC):
    """Base class for a streaming transformation that maintains tables under ``folder``.

    Restarting a job with the same folder resumes from its checkpoint. Spark replays the in-flight
    micro-batch, and the tables overwrite that batch instead of duplicating it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query plan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
        )
        with _start_lock, default_settings(stream.sparkSession, _STREAM_DEFAULTS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


class UpsertingJob(StreamingJob):
    """A streaming aggregation whose updated rows are upserted into one table by ``key``."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, *self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
