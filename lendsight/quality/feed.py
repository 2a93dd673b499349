"""Consistency and reconciliation checks for the loan change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import to_utc_date
from lendsight.functions.loans import is_valid_loan
from lendsight.operators.changes import CHANGE_ORDER, has_loan_id, is_cancellation
from lendsight.operators.ordering import OrderedRows
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned
from lendsight.sources.tables import read_table


def _with_before_after_states(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate change events and add the loan's state ``before`` and ``after`` each one.

    A state is a struct of ``is_cancelled`` and the valid ``principal``, or null for unknown loans.
    """
    principal = F.when(is_valid_loan(), F.col("loan_amount")).otherwise(0.0)
    opening_state = F.struct(
        F.lit(False).alias("is_cancelled"), F.sum(principal).alias("principal")
    )
    after_state = F.struct(
        is_cancellation().alias("is_cancelled"),
        F.when(is_cancellation(), 0.0).otherwise(principal).alias("principal"),
    )
    changes_with_ids = changes.filter(has_loan_id())
    events = pinned(
        changes_with_ids.select(
            "loan_id", *CHANGE_ORDER, "change_type", after_state.alias("after")
        ).distinct()
    )
    opening_book = loans.groupBy("loan_id").agg(opening_state.alias("opening"))
    joined = pinned(salted_lookup_join(events, opening_book, "loan_id", "left"))
    timeline = OrderedRows.per_key(joined, "loan_id", CHANGE_ORDER)
    return timeline.with_previous("before", F.col("after")).rows.withColumn(
        "before", F.coalesce("before", "opening")
    )


def find_conflicts(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Return change events that conflict with the loan's state at the time of the change."""
    is_new = F.col("change_type") == "new"
    was_cancelled = F.col("before.is_cancelled")
    conflict = (
        F.when(is_new & ~was_cancelled, "already_exists")
        .when(~is_new & was_cancelled, "already_cancelled")
        .when(~is_new & was_cancelled.isNull(), "unknown_loan")
    )
    return (
        _with_before_after_states(loans, changes)
        .select("change_id", "loan_id", "change_type", conflict.alias("conflict"))
        .filter(F.col("conflict").isNotNull())
    )


def roll_forward(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the change in valid principal from new, amended and cancelled loans per UTC day."""
    delta = F.col("after.principal") - F.coalesce("before.principal", F.lit(0.0))
    is_new = F.col("change_type") == "new"
    conditions = {
        "new_amount": is_new,
        "amended_amount": ~is_new & ~is_cancellation(),
        "cancelled_amount": is_cancellation(),
    }
    daily_changes = (
        _with_before_after_states(loans, changes)
        .groupBy(to_utc_date(F.col("changed_at")).alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            *(
                F.sum(F.when(conditions[name], delta).otherwise(0.0)).alias(name)
                for name in conditions
            ),
        )
    )
    opening_principal = (
        loans.filter(is_valid_loan()).agg(F.sum("loan_amount")).first()[0] or 0.0
    )
    # The window is not partitioned, but holds only one row per calendar day.
    cumulative_delta = F.sum(sum(map(F.col, conditions))).over(
        Window.orderBy("change_day")
    )
    return daily_changes.withColumn(
        "closing_principal", opening_principal + cumulative_delta
    )


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change events that create an existing loan or modify a cancelled or unknown loan."""
    changes = read_table(spark, data_dir, "loan_changes")
    return find_conflicts(read_table(spark, data_dir, "loans"), changes)


def book_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily principal movements that reconcile the opening book to the merged book."""
    changes = read_table(spark, data_dir, "loan_changes")
    return roll_forward(read_table(spark, data_dir, "loans"), changes)
