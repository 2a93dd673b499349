"""Completeness and plausibility checks for the loan book."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import parse_iso_date
from lendsight.functions.loans import customer_key, is_valid_loan, loan_defect
from lendsight.functions.numbers import is_finite
from lendsight.operators.ordering import OrderedRows
from lendsight.schemas import LOAN_COLUMNS
from lendsight.sources.tables import read_table

# Numeric ids are compared within blocks of 2**16 to bound the size of each window partition.
_BLOCK_BITS = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, unusable and distinct counts and the min/max of each string or numeric column.

    Blank strings, NaN and infinities count as unusable. For strings, min/max refer to length.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, *column) for column in df.dtypes)
    )


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    # Scan and aggregate each column separately. Multiple distinct counts in one aggregation
    # would expand every row once per column.
    value, count = F.col("value"), F.col("count")
    is_string = dtype == "string"
    usable_value = F.when(~_is_blank(value) if is_string else is_finite(value), value)
    range_value = F.length(usable_value) if is_string else usable_value

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    return (
        df.groupBy(F.col(name).alias("value"))
        .count()
        .agg(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(count), F.lit(0)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value.isNotNull() & usable_value.isNull()).alias(
                "unusable_count"
            ),
            F.count(usable_value).alias("distinct_count"),
            F.min(range_value).cast("double").alias("min_value"),
            F.max(range_value).cast("double").alias("max_value"),
        )
    )


def flag_suspect_loans(
    loans: DataFrame,
    min_date: date = date(2022, 1, 1),
    max_date: date = date(2025, 3, 1),
) -> DataFrame:
    """Flag valid loans with blank ids, bad dates, or out-of-range rates or terms.

    Returns one row per loan and ``warning``.
    """
    issue_day = F.col("issue_day")
    rate = F.col("interest_rate")
    rules = {
        "blank_loan_id": _is_blank(F.col("loan_id")),
        "blank_customer_id": _is_blank(F.col("customer_id")),
        "bad_date": issue_day.isNull(),
        "date_out_of_range": ~issue_day.between(min_date, max_date),
        "negative_rate": rate < 0,
        "rate_over_100": rate > 100,
        "negative_term": F.col("loan_term") < 0,
    }
    warnings = F.array(
        *(F.when(condition, warning) for warning, condition in rules.items())
    )
    return (
        loans.filter(is_valid_loan())
        .withColumn("issue_day", parse_iso_date(F.col("issue_date")))
        .select(*LOAN_COLUMNS, F.explode(warnings).alias("warning"))
        .filter(F.col("warning").isNotNull())
    )


def find_dropped_customers(loans: DataFrame) -> DataFrame:
    """Return customers who appear in the loan book but have no valid loans."""
    return (
        loans.select(customer_key().alias("customer_id"), loan_defect().alias("defect"))
        .groupBy("customer_id")
        .agg(
            F.count("defect").alias("dropped_rows"),
            F.count_if(F.col("defect") == "non_positive_amount").alias(
                "non_positive_rows"
            ),
            F.bool_or(F.col("defect").isNull()).alias("has_valid_loan"),
        )
        .filter(~F.col("has_valid_loan"))
        .drop("has_valid_loan")
    )


def find_id_gaps(loans: DataFrame) -> DataFrame:
    """Return the contiguous ranges of missing ids between the lowest and highest numeric id."""
    numeric_id = F.col("serial")
    numeric_ids = (
        loans.filter(F.col("loan_id").rlike(r"\A\d{1,18}\z"))
        .select(F.col("loan_id").try_cast("bigint").alias("serial"))
        .withColumn("block", F.shiftright(numeric_id, _BLOCK_BITS))
    )
    block_window = Window.partitionBy("block").orderBy(numeric_id)
    within_blocks = numeric_ids.distinct().select(
        F.lag(numeric_id).over(block_window).alias("below"), numeric_id
    )

    block_bounds = numeric_ids.groupBy("block").agg(
        F.min(numeric_id).alias("serial"), F.max(numeric_id).alias("top")
    )
    between_blocks = OrderedRows.overall(block_bounds, ["block"]).with_previous(
        "below", F.col("top")
    )

    return (
        within_blocks.unionByName(between_blocks.rows.select("below", numeric_id))
        .select(
            (F.col("below") + 1).alias("gap_start"),
            (numeric_id - 1).alias("gap_end"),
            (numeric_id - F.col("below") - 1).alias("missing_ids"),
        )
        .filter(F.col("missing_ids") > 0)
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the loan book, including invalid rows."""
    return profile_columns(read_table(spark, data_dir, "loans"))


def suspect_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that pass validation but fail a plausibility check."""
    return flag_suspect_loans(read_table(spark, data_dir, "loans"))


def dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers silently dropped from the customer table for having only invalid loans."""
    return find_dropped_customers(read_table(spark, data_dir, "loans"))


def loan_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the loan id sequence as a completeness check on the loan book."""
    return find_id_gaps(read_table(spark, data_dir, "loans"))
