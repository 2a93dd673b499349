"""Read input tables from ``<data folder>/<name>.parquet`` and create small local DataFrames."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendsight.schemas import INPUT_TABLES

PAGE_ROWS = 1_000


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from a path using the named input table's fixed schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_path(spark, f"{data_dir}/{name}.parquet", name)


def iter_pages(rows: DataFrame, key: str) -> Iterator[list[Row]]:
    """Yield ordered pages of a config table of any size, using keyset pagination on a unique key."""
    page = rows.orderBy(key).take(PAGE_ROWS)
    while page:
        yield page
        if len(page) < PAGE_ROWS:
            return
        page = rows.where(F.col(key) > page[-1][key]).orderBy(key).take(PAGE_ROWS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
