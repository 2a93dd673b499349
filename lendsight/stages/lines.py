"""Delivered lines after each of the load job's validation checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.ingest import HEADER, MALFORMED, REJECT_REASONS, validate_lines
from lendsight.sources.deliveries import read_lines, restore_files
from lendsight.sources.tables import read_table

_CHECKS = (HEADER, *REJECT_REASONS)


def filter_through_check(lines: DataFrame, check: str) -> DataFrame:
    """Return the lines that pass the named check and all preceding checks."""
    applied_checks = _CHECKS[: _CHECKS.index(check) + 1]
    return (
        validate_lines(lines)
        .filter(~F.col("verdict").isin(*applied_checks))
        .select("line_id", "raw_line")
    )


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line as the load job reads it from the text files, including empty lines."""
    return read_lines(spark, restore_files(spark, data_dir)).select("raw_line")


def filter_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines with header rows removed."""
    return filter_through_check(read_table(spark, data_dir, "loan_lines"), HEADER)


def filter_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines that have all six fields."""
    return filter_through_check(read_table(spark, data_dir, "loan_lines"), MALFORMED)


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed data lines with a positive numeric amount."""
    return filter_through_check(
        read_table(spark, data_dir, "loan_lines"), "non_positive_amount"
    )


def filter_uncomputable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted lines, whose rate and term also allow a repayment to be computed."""
    return filter_through_check(read_table(spark, data_dir, "loan_lines"), "zero_term")
