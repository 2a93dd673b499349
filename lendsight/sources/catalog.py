"""Versioned tables that are replaced atomically and can be opened by name from later sessions.

Spark's overwrite deletes a Parquet table's files before it writes new ones. Here each write goes
to the next numbered folder in ``<table>.versions``, and the latest committed version is current.
A failed run leaves the table unchanged, in-flight readers finish on the old files, and a session
whose catalog lacks the table needs only the same warehouse directory to register it again.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendsight.session import scratch_folder
from lendsight.sources.files import SUCCESS_MARKER_OPTIONS, list_matching_paths

_TABLE_NAME_PATTERN = re.compile(r"(?:(\w+)\.)?(\w+)", re.ASCII)


class _TableVersions:
    """The version folders of ``[database.]table``."""

    def __init__(self, spark: SparkSession, name: str):
        parts = _TABLE_NAME_PATTERN.fullmatch(name.lower())
        if not parts:
            raise ValueError(f"expected a table name like database.table, got {name!r}")
        self.spark = spark
        self.database = parts[1] or spark.catalog.currentDatabase()
        self.qualified = f"`{self.database}`.`{parts[2]}`"
        location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.database}.db"
        self.is_registered = False
        if spark.catalog.databaseExists(self.database):
            location = spark.catalog.getDatabase(self.database).locationUri
            self.is_registered = spark.catalog.tableExists(self.qualified)
        self.folder = f"{location}/{parts[2]}.versions"

    def last(self, marker_suffix: str = "") -> int:
        """Return the latest version number, optionally requiring a marker file, or 0 if none."""
        paths = list_matching_paths(self.spark, f"{self.folder}/v[0-9]*{marker_suffix}")
        versions = (
            path.removesuffix(marker_suffix).rpartition("/v")[2] for path in paths
        )
        return max(map(int, versions), default=0)

    def register(self, version: int, df: DataFrame | None = None) -> None:
        """Point the catalog entry at a version, creating the table and its database if needed."""
        folder = f"{self.folder}/v{version}"
        if self.is_registered:
            self.spark.sql(
                f"ALTER TABLE {self.qualified} SET LOCATION :folder", {"folder": folder}
            )
        else:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            self.spark.catalog.createTable(
                self.qualified, folder, "parquet", df and df.schema
            )


def replace_table(df: DataFrame, name: str) -> None:
    """Atomically replace ``[database.]table`` with ``df``, creating both if they are missing."""
    versions = _TableVersions(df.sparkSession, name)
    table_exists = versions.is_registered or versions.last("/_SUCCESS")
    if table_exists and open_table(df.sparkSession, name).dtypes != df.dtypes:
        raise ValueError(f"table {name} exists with other columns")
    version = versions.last() + 1
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{versions.folder}/v{version}")
    versions.is_registered = bool(table_exists)
    versions.register(version, df)


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the latest table version committed by any session, and register it for SQL queries."""
    versions = _TableVersions(spark, name)
    if version := versions.last("/_SUCCESS"):
        versions.register(version)
    return spark.table(versions.qualified)


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in shared scratch storage and return its name."""
    name = f"lendsight_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": scratch_folder(spark, "db")},
    )
    return name
