"""Point-in-time restatement of the category report."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.operators.rollup import (
    SCALED_SUMS,
    exact_totals,
    summarise_categories,
    sum_columns,
    with_contributions,
    with_risk_rating,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.plans.loan_history import LoanHistory
from lendsight.session import pinned, scratch_folder
from lendsight.sources.tables import read_table

WEEKLY_AS_OF_TIMES = tuple(
    datetime(2025, 3, day, tzinfo=UTC) for day in range(2, 31, 7)
)


def restate_report(
    loans: DataFrame, versions: DataFrame, instants: Sequence[datetime]
) -> DataFrame:
    """Build the report as of each timestamp from the opening book and ``LoanHistory.versions``.

    An opening row is valid until its loan's first version. Loans are pre-aggregated by customer and
    range of valid timestamps, so the book is read and shuffled once for any number of timestamps.
    """
    as_of_times = F.lit(sorted(set(instants))).cast("array<timestamp>")

    def count_times_before(bound_column: str, default: Column | int) -> Column:
        count = F.size(F.filter(as_of_times, lambda ts: ts < F.col(bound_column)))
        return F.when(F.col(bound_column).isNotNull(), count).otherwise(default)

    first_changes = versions.groupBy("loan_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    opening = salted_lookup_join(loans, first_changes, "loan_id", "left")
    changed = versions.filter(~F.col("is_cancelled")).select(
        *opening.columns, "valid_from"
    )
    start = count_times_before("valid_from", 0)
    end = count_times_before("valid_to", F.size(as_of_times))
    interval_totals = pinned(
        with_contributions(
            build_scored_book(opening.unionByName(changed, allowMissingColumns=True))
        )
        .groupBy("customer_id", "scale", start.alias("start"), end.alias("end"))
        .agg(*sum_columns(["total_loans", *SCALED_SUMS]))
    )

    scales = Scales.of(interval_totals)
    valid_times = F.slice(
        as_of_times, F.col("start") + 1, F.col("end") - F.col("start")
    )
    totals = interval_totals.withColumn("as_of", F.explode(valid_times)).groupBy(
        "as_of", "customer_id"
    )
    totals = totals.agg(*sum_columns(["total_loans"]), *exact_totals(scales))
    return summarise_categories(with_risk_rating(totals, scales), "as_of")


def category_report_as_of(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = WEEKLY_AS_OF_TIMES,
) -> DataFrame:
    """Return the category report restated for each Sunday of March 2025."""
    history = LoanHistory(spark, scratch_folder(spark, "loan-history"))
    history.record(read_table(spark, data_dir, "loan_changes"))
    return restate_report(
        read_table(spark, data_dir, "loans"), history.versions(), instants
    )
