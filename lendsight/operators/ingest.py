"""Parse raw CSV lines into typed loans and rejected records. Invalid lines never fail a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.csv_text import plain_double, plain_long, split_fields
from lendsight.functions.loans import LOAN_DEFECTS, loan_defect
from lendsight.functions.reuse import built_once
from lendsight.functions.scoring import TIERED, ScoreModel
from lendsight.operators.rollup import ALL_SUMS, sum_columns, with_contributions
from lendsight.operators.scoring import loan_figures
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned
from lendsight.sources.catalog import replace_table, scratch_database
from lendsight.sources.tables import read_table

HEADER = "header"
ACCEPTED = "accepted"
MALFORMED = "malformed"
REJECT_REASONS = (MALFORMED, *LOAN_DEFECTS)

_NUMERIC_PARSERS = {
    "loan_amount": plain_double,
    "interest_rate": plain_double,
    "loan_term": plain_long,
}


def is_header(fields: Column) -> Column:
    """Return whether a split line is a header. Concatenated files can have headers on any line."""
    return F.get(fields, 0).eqNullSafe(LOAN_COLUMNS[0])


def is_rejected() -> Column:
    """Return whether a validated line is neither a header nor an accepted loan."""
    return ~F.col("verdict").isin(HEADER, ACCEPTED)


def validate_lines(lines: DataFrame, fields: Column | None = None) -> DataFrame:
    """Parse each ``raw_line`` into the six loan columns by position and add a ``verdict``.

    The verdict is ``header``, ``accepted`` or the first of ``REJECT_REASONS`` that applies.
    ``fields`` overrides the default expression for splitting lines.
    """
    split_expr, loan_cols, validated_cols = _parsing_expressions()
    split_expr = split_expr if fields is None else fields
    return (
        lines.withColumn("fields", split_expr)
        .withColumns(loan_cols)
        .select(*lines.columns, validated_cols)
    )


@built_once
def _parsing_expressions() -> tuple[Column, dict[str, Column], Column]:
    fields = F.col("fields")
    loan_cols = {
        name: F.get(fields, position) for position, name in enumerate(LOAN_COLUMNS)
    }
    loan_cols |= {
        name: parse(loan_cols[name]) for name, parse in _NUMERIC_PARSERS.items()
    }
    verdict = (
        F.when(is_header(fields), HEADER)
        .when(F.size(fields) < len(LOAN_COLUMNS), MALFORMED)
        .otherwise(F.coalesce(loan_defect(), F.lit(ACCEPTED)))
    )
    # The generator blocks predicate pushdown. Filters pushed below it would split the line again
    # for every field they reference.
    validated_cols = F.inline(
        F.array(F.struct(*LOAN_COLUMNS, verdict.alias("verdict")))
    )
    return split_fields(F.col("raw_line")), loan_cols, validated_cols


def accepted_loans(validated: DataFrame) -> DataFrame:
    """Return the loans from lines that passed validation."""
    return validated.filter(F.col("verdict") == ACCEPTED).drop("verdict", "raw_line")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their ``reject_reason``."""
    rejects = validated.filter(is_rejected()).drop(*LOAN_COLUMNS)
    return rejects.withColumnRenamed("verdict", "reject_reason")


def drop_accepted_text(validated: DataFrame) -> DataFrame:
    """Keep ``raw_line`` only for lines to be quarantined, which halves the size when cached."""
    return validated.withColumn("raw_line", F.when(is_rejected(), F.col("raw_line")))


def aggregate_with_rejects(
    lines: DataFrame, model: ScoreModel = TIERED, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted lines summed as in ``compute_partial_sums``, and the ``rejected_lines``.

    Parsing dominates load time, so both are computed in one pass: each rejected line is shuffled as
    its own group. Accepted lines are aggregated before anything is materialised.
    """
    reject_record = F.struct(*lines.columns, F.col("verdict").alias("reject_reason"))
    # A unique id keeps duplicate rejects in separate groups. Their numeric fields are set to null
    # so that invalid values never reach the calculations.
    group_keys = {
        "customer_id": F.when(~is_rejected(), F.col("customer_id")),
        "reject": F.when(is_rejected(), reject_record),
        "reject_number": F.when(is_rejected(), F.monotonically_increasing_id()),
    }
    masked_cols = {
        name: F.when(~is_rejected(), F.col(name)) for name in _NUMERIC_PARSERS
    }
    validated = (
        validate_lines(lines)
        .filter(F.col("verdict") != HEADER)
        .withColumns(group_keys | masked_cols)
    )
    contributions = with_contributions(validated.withColumns(loan_figures(model)))
    aggregated = pinned(
        contributions.groupBy(*group_keys, "scale").agg(
            *sum_columns(ALL_SUMS), *extra_aggs
        )
    )
    is_reject = F.col("reject_number").isNotNull()
    totals = aggregated.filter(~is_reject).drop("reject", "reject_number")
    return totals, aggregated.filter(is_reject).select("reject.*")


def parse_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every input line into fields, including headers and lines with missing fields."""
    lines = read_table(spark, data_dir, "loan_lines")
    return lines.select(
        "line_id", split_fields(F.col("raw_line")).alias("fields")
    ).withColumns(
        {
            "n_fields": F.size("fields").cast("bigint"),
            "is_header": is_header(F.col("fields")),
        }
    )


def typed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted lines as typed loans, each with its source ``line_id``."""
    validated = validate_lines(read_table(spark, data_dir, "loan_lines"))
    return accepted_loans(validated).select("line_id", *LOAN_COLUMNS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the quarantine table of rejected lines, with reasons for their senders."""
    lines = read_table(spark, data_dir, "loan_lines").select(
        "line_id", "file_name", "raw_line"
    )
    quarantine_table = f"{scratch_database(spark)}.rejected_records"
    replace_table(rejected_lines(validate_lines(lines)), quarantine_table)
    return spark.table(quarantine_table)
