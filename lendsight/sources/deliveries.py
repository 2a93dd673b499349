"""Read delivered CSV files as raw lines, and write archived lines back to text files."""

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import scratch_folder, get_shuffle_partitions
from lendsight.sources.feeds import create_file_stream_reader
from lendsight.sources.files import exists, list_hidden_files
from lendsight.sources.tables import read_table

# A landing folder may be partitioned by delivery time, using subfolders named
# ``delivered=<microseconds since the epoch>``.
_DELIVERY_TIME_KEY = "delivered"

_LINES_PER_FILE = 250_000

# At the start of a file, the BOM identifies the encoding and is not part of the first line.
_BYTE_ORDER_MARK = "\ufeff"

_log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` for every line under a file, folder or glob pattern.

    Files whose names start with ``.`` or ``_`` are treated as incomplete uploads and skipped with
    a warning. Raises ``FileNotFoundError`` if no input files remain.
    """
    text_df = (
        spark.read.text(path, recursiveFileLookup=True) if exists(spark, path) else None
    )
    folders = (
        {unquote(file).rpartition("/")[0] for file in text_df.inputFiles()}
        if text_df
        else set()
    )
    for hidden_file in list_hidden_files(
        spark, [path, *(f"{folder}/[._]*" for folder in folders | {path})]
    ):
        _log.warning(
            "%s is not read, because its name starts with a dot or underscore",
            hidden_file,
        )
    if not folders:
        raise FileNotFoundError(f"no input files at {path}")
    return text_df.select(_file_name(), F.col("value").alias("raw_line"))


def stream_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from a landing folder, adding a ``delivered_at`` timestamp.

    Files outside a delivery-time partition fall back to their modification time.
    """
    text_df = create_file_stream_reader(spark).text(
        landing_dir, recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    partition_prefix = f"/{_DELIVERY_TIME_KEY}="
    partition_value = F.substring_index(
        F.substring_index(path, partition_prefix, -1), "/", 1
    )
    partition_time = F.when(
        path.contains(partition_prefix),
        F.timestamp_micros(partition_value.try_cast("bigint")),
    )
    return text_df.select(
        _file_name(),
        F.coalesce(partition_time, "_metadata.file_modification_time").alias(
            "delivered_at"
        ),
        F.col("value").alias("raw_line"),
    )


def _file_name() -> Column:
    return F.col("_metadata.file_path").alias("file_name")


def land_lines(lines: DataFrame, landing_dir: str) -> None:
    """Append archived lines to a landing folder as text files, partitioned by delivery time."""
    # Split large deliveries into multiple files so that tasks can write them in parallel.
    chunk_id = F.floor(F.col("line_id") / _LINES_PER_FILE)
    timestamped_df = lines.withColumn(_DELIVERY_TIME_KEY, F.unix_micros("delivered_at"))
    partitioned_df = timestamped_df.repartition(
        get_shuffle_partitions(lines.sparkSession), _DELIVERY_TIME_KEY, chunk_id
    )
    # Prepend a header to any line that starts with a BOM, so that it is never first in a file.
    line = _escape_raw_line(F.lit(True), ",".join(LOAN_COLUMNS) + "\n")
    partitioned_df.select(_DELIVERY_TIME_KEY, line).write.mode("append").partitionBy(
        _DELIVERY_TIME_KEY
    ).text(landing_dir)


def restore_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived delivery lines back to text files and return the output folder."""
    folder = scratch_folder(spark, "deliveries")
    # The reader strips a file's leading BOM, so add an extra one if the first line starts with one.
    line = _escape_raw_line(
        F.monotonically_increasing_id() % 2**33 == 0, _BYTE_ORDER_MARK
    )
    lines = read_table(spark, data_dir, "loan_lines").select(line)
    lines.write.option("maxRecordsPerFile", 0).text(folder)
    return folder


def _escape_raw_line(may_start_file: Column, prefix: str) -> Column:
    line = F.col("raw_line")
    needs_prefix = may_start_file & line.startswith(_BYTE_ORDER_MARK)
    return (
        F.when(needs_prefix, F.concat(F.lit(prefix), line))
        .otherwise(line)
        .alias("raw_line")
    )
