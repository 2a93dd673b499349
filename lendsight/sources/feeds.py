"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendsight.schemas import INPUT_TABLES

# Input limit per core, which splits a backlog into separately committed micro-batches.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once, including late arrivals.

    By default Spark skips files that are a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    )


def stream_folder(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a folder using the named input table's fixed schema."""
    return (
        create_file_stream_reader(spark)
        .schema(INPUT_TABLES[table_name])
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream."""
    # Use a glob pattern so that the path can be either a single file or a folder.
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)
