"""Repair and replay quarantined lines that were rejected only for their number formatting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.csv_text import split_fields
from lendsight.operators.ingest import ACCEPTED, accepted_loans, validate_lines
from lendsight.operators.rollup import build_customer_records
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.plans.customer_load import load_lines
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned, scratch_scope
from lendsight.sources.catalog import open_table, replace_table, scratch_database
from lendsight.sources.tables import read_table

_GROUPED_THOUSANDS_PATTERN = r"\A\d{1,3}(?:,\d{3})++(?:\.\d++)?\z"


def repair_fields(line: Column) -> Column:
    """Split a line into fields and fix unambiguous formatting errors.

    Semicolons are treated as delimiters if the line has no commas. Strips the currency symbol and
    thousands separators from the amount, ``%`` from the rate, and ``.0`` or `` months`` from the term.
    """

    def repair_field(field: Column, index: Column) -> Column:
        trimmed = F.btrim(field, F.lit(" \t\n\x0b\f\r"))
        amount = F.regexp_replace(trimmed, r"\A[€$]", "")
        without_commas = F.when(
            amount.rlike(_GROUPED_THOUSANDS_PATTERN), F.replace(amount, F.lit(","))
        )
        column_name = F.get(F.lit(list(LOAN_COLUMNS)), index)
        return (
            F.when(column_name == "loan_amount", without_commas.otherwise(amount))
            .when(column_name == "interest_rate", F.regexp_replace(trimmed, r"%\z", ""))
            .when(
                column_name == "loan_term",
                F.regexp_replace(trimmed, r"(?:\.0| months)\z", ""),
            )
            .otherwise(field)
        )

    normalised_line = F.when(line.contains(","), line).otherwise(
        F.translate(line, ";", ",")
    )
    return F.transform(split_fields(normalised_line), repair_field)


def classify_rejects(rejects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add the repaired loan columns and a ``status`` to quarantined lines.

    A line is ``unusable`` if it still fails validation after repair, ``superseded`` if its loan was
    accepted from any line or repaired from a later one, and ``recovered`` otherwise.
    """
    is_valid = F.col("verdict") == ACCEPTED
    arrival_order = F.struct("delivered_at", "line_id")
    repaired = pinned(
        validate_lines(rejects, repair_fields(F.col("raw_line"))).withColumns(
            {name: F.when(is_valid, F.col(name)) for name in LOAN_COLUMNS}
        )
    )
    by_loan = repaired.filter(F.col("loan_id") != "").groupBy("loan_id")
    latest_repairs = by_loan.agg(F.max(arrival_order).alias("winner"))
    latest_repairs = latest_repairs.join(
        accepted.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    status = (
        F.when(~is_valid, "unusable")
        .when(
            (F.col("loan_id") == "") | (arrival_order == F.col("winner")), "recovered"
        )
        .otherwise("superseded")
    )
    joined = salted_lookup_join(repaired, latest_repairs, "loan_id", "left")
    return joined.select(*rejects.columns, status.alias("status"), *LOAN_COLUMNS)


def replay_rejects(
    table: str, lines: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Merge recoverable rejects into a table that ``load_lines`` built from the archived ``lines``.

    Writes every reject and its status to ``<table>_replayed`` and returns that table. Affected
    customers are recomputed from all their loans, so the replay is idempotent.
    """
    spark = lines.sparkSession
    stored = open_table(spark, table)
    rejects = open_table(spark, f"{table}_rejects")
    with scratch_scope(spark):
        accepted = pinned(
            accepted_loans(validate_lines(lines)).select(*LOAN_COLUMNS[:-1])
        )
        replace_table(classify_rejects(rejects, accepted), f"{table}_replayed")
        classified = open_table(spark, f"{table}_replayed")

        recovered = classified.filter(F.col("status") == "recovered").select(
            accepted.columns
        )
        affected_ids = pinned(recovered.select("customer_id").distinct())
        loans = salted_lookup_join(
            accepted, affected_ids, "customer_id", "left_semi"
        ).unionByName(recovered)
        unchanged = stored.join(affected_ids, "customer_id", "left_anti")
        replace_table(
            unchanged.unionByName(
                build_customer_records(build_scored_book(loans), as_of)
            ),
            table,
        )
    return classified


def job_replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined line with its replay status and repaired loan columns."""
    lines = read_table(spark, data_dir, "loan_lines")
    table = f"{scratch_database(spark)}.customer_loans"
    load_lines(lines, table)
    return replay_rejects(table, lines).select(
        "line_id", "reject_reason", "status", *LOAN_COLUMNS
    )
