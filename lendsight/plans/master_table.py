"""One master record per loan, with lineage, from the loan book, delivered files and change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import is_valid_loan, loan_defect
from lendsight.operators.changes import (
    deduplicate_messages,
    has_loan_id,
    is_cancellation,
)
from lendsight.operators.ingest import HEADER, validate_lines, is_rejected
from lendsight.schemas import LOAN_COLUMNS
from lendsight.sources.catalog import open_table, replace_table, scratch_database
from lendsight.sources.tables import read_table

# Ordered from lowest to highest precedence.
SOURCES = ("book", "file", "feed")

_PRECEDENCE = (
    *("strength", "recorded_at", "source_id"),
    *("loan_amount", "interest_rate", "loan_term", "customer_id", "issue_date"),
)


def union_sources(loans: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the three sources into a common schema. Invalid records have a ``reject_reason``."""

    def to_common_schema(
        source: str, df: DataFrame, reject_reason: Column, **metadata: Column
    ) -> DataFrame:
        return df.select(
            *LOAN_COLUMNS,
            F.lit(source).alias("source"),
            F.lit(SOURCES.index(source)).alias("strength"),
            F.coalesce(reject_reason, F.when(~has_loan_id(), "no_loan_id")).alias(
                "reject_reason"
            ),
            *(value.alias(name) for name, value in metadata.items()),
        )

    file_records = to_common_schema(
        "file",
        validate_lines(lines).filter(F.col("verdict") != HEADER),
        F.when(is_rejected(), F.col("verdict")),
        recorded_at=F.col("delivered_at"),
        source_id=F.col("line_id"),
        raw_line=F.col("raw_line"),
    )
    feed_records = to_common_schema(
        "feed",
        deduplicate_messages(changes),
        F.when(~is_cancellation(), loan_defect()),
        recorded_at=F.col("changed_at"),
        source_id=F.col("change_id"),
        is_cancelled=is_cancellation(),
    )
    combined = to_common_schema("book", loans, loan_defect()).unionByName(
        file_records, allowMissingColumns=True
    )
    return combined.unionByName(feed_records, allowMissingColumns=True).fillna(
        {"is_cancelled": False}
    )


def select_master_records(records: DataFrame) -> DataFrame:
    """Select each loan's highest-precedence record, with the number of records it ``superseded``.

    The feed overrides the files, which override the book. Within a source the latest record wins;
    book rows are ranked by their field values, highest first. Cancellations and invalid changes are
    also candidates, and the loan is dropped if one ranks first. A single aggregation lets hot keys
    be partially aggregated before the shuffle.
    """
    is_candidate = has_loan_id() & (
        F.col("reject_reason").isNull() | (F.col("source") == "feed")
    )
    top_record = F.max(F.struct(*_PRECEDENCE, "source", "is_cancelled"))
    return (
        records.filter(is_candidate)
        .groupBy("loan_id")
        .agg(top_record.alias("winner"), (F.count("*") - 1).alias("superseded"))
        .select("loan_id", "winner.*", "superseded")
        .filter(~F.col("is_cancelled") & is_valid_loan())
        .select(*LOAN_COLUMNS, "source", "source_id", "superseded")
    )


def build_master_table(
    loans: DataFrame, lines: DataFrame, changes: DataFrame, table: str
) -> None:
    """Overwrite a table with the master records, and ``<table>_rejects`` with rejected records."""
    records = union_sources(loans, lines, changes)
    rejects = records.filter(F.col("reject_reason").isNotNull())
    reject_details = rejects.select(
        "source", "source_id", "reject_reason", *LOAN_COLUMNS, "raw_line"
    )
    replace_table(reject_details, f"{table}_rejects")
    replace_table(select_master_records(records), table)


def job_master_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per loan from the book, files and change feed, with source lineage."""
    table = f"{scratch_database(spark)}.master_loans"
    source_tables = "loans", "loan_lines", "loan_changes"
    build_master_table(
        *(read_table(spark, data_dir, name) for name in source_tables), table
    )
    return open_table(spark, table)
