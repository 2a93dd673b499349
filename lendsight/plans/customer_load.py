"""Full load: aggregate delivered CSV files into one record per customer and quarantine rejects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendsight.functions.scoring import FLAT, TIERED, ScoreModel
from lendsight.operators.ingest import aggregate_with_rejects
from lendsight.operators.rollup import (
    CUSTOMER_RECORDS_SCHEMA,
    to_customer_records,
    category_report,
    finalise_customer_sums,
)
from lendsight.plans.published import read_named_table
from lendsight.session import scratch_folder, scratch_scope
from lendsight.sources.catalog import replace_table, scratch_database
from lendsight.sources.deliveries import read_lines, restore_files
from lendsight.sources.exports import read_json_lines, write_json_lines
from lendsight.sources.files import list_matching_paths, require_replaceable


def load_to_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    model: ScoreModel = TIERED,
    as_of: datetime | None = None,
) -> None:
    """Overwrite a catalog table with customer records built from the input files."""
    load_lines(read_lines(spark, input_path), table, model, as_of)


def load_lines(
    lines: DataFrame,
    table: str,
    model: ScoreModel = TIERED,
    as_of: datetime | None = None,
) -> None:
    """Overwrite a catalog table with customer records built from the ``raw_line`` column.

    Rejected lines are written to ``<table>_rejects`` with all their columns. The customer table is
    swapped last and atomically, so an interrupted run leaves it unchanged.
    """
    with scratch_scope(lines.sparkSession):
        totals, rejects = aggregate_with_rejects(lines, model)
        replace_table(rejects, f"{table}_rejects")
        replace_table(to_customer_records(finalise_customer_sums(totals), as_of), table)


def load_to_json(
    spark: SparkSession,
    input_path: str,
    folder: str,
    model: ScoreModel = FLAT,
    as_of: datetime | None = None,
) -> None:
    """Overwrite a folder with customer records as JSON Lines; rejects go to ``<folder>_rejects``."""
    lines = read_lines(spark, input_path)
    rejects_path = f"{folder.rstrip('/')}_rejects"
    output_kinds = {folder: "customers-json", rejects_path: "rejects-json"}
    for output_path, kind in output_kinds.items():
        require_replaceable(
            spark, output_path, kind, list_matching_paths(spark, input_path)
        )
    with scratch_scope(spark):
        totals, rejects = aggregate_with_rejects(lines, model)
        write_json_lines(
            to_customer_records(finalise_customer_sums(totals), as_of),
            folder,
            output_kinds[folder],
        )
        write_json_lines(rejects, rejects_path, output_kinds[rejects_path])


def build_table_report(spark: SparkSession, table: str) -> DataFrame:
    """Build the portfolio report for the named customer table, whichever process wrote it."""
    return category_report(read_named_table(spark, table))


def _load_archive(spark: SparkSession, data_dir: str) -> str:
    table = f"{scratch_database(spark)}.customer_loans"
    with scratch_scope(spark):
        load_to_table(spark, restore_files(spark, data_dir), table)
    return table


def job_tiered_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files with the tiered model and return the customer table."""
    return spark.table(_load_archive(spark, data_dir))


def job_flat_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files to JSON with the flat model and return the written records."""
    folder = scratch_folder(spark, "customers-json")
    with scratch_scope(spark):
        load_to_json(spark, restore_files(spark, data_dir), folder)
    return read_json_lines(spark, folder, CUSTOMER_RECORDS_SCHEMA)


def risk_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files, then report customer count and mean borrowing per risk category."""
    return build_table_report(spark, _load_archive(spark, data_dir))
