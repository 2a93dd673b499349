"""Checks on branch deliveries: line reconciliation, duplicate files and resubmitted rejects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.csv_text import split_fields
from lendsight.functions.dates import seconds_between
from lendsight.functions.exact import Scales
from lendsight.functions.scoring import risk_band
from lendsight.operators.ingest import (
    ACCEPTED,
    HEADER,
    REJECT_REASONS,
    accepted_loans,
    validate_lines,
    is_header,
    is_rejected,
)
from lendsight.operators.ordering import OrderedRows
from lendsight.operators.rollup import (
    SCALED_SUMS,
    compute_partial_sums,
    sum_columns,
    with_contributions,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned
from lendsight.sources.tables import read_table

_DELIVERY_ORDER = ("delivered_at", "line_id")


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Count each file's header lines, accepted lines and rejected lines by reason."""
    verdict = F.col("verdict")
    counts = [
        F.count_if(verdict == status).alias(status)
        for status in (ACCEPTED, *REJECT_REASONS)
    ]
    accepted_amount = F.when(verdict == ACCEPTED, F.col("loan_amount")).otherwise(0.0)
    return (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(verdict == HEADER).alias("headers"),
            *counts,
            F.sum(accepted_amount).alias("accepted_amount"),
        )
    )


def find_redeliveries(lines: DataFrame) -> DataFrame:
    """Return files that contain the same data lines as an earlier file, ignoring line order.

    Each file is fingerprinted by its line count and three independent sums of 64-bit line hashes.
    Sums are order-independent, account for duplicate lines and support map-side aggregation, so a
    file's lines never have to be shuffled to a single task.
    """
    line = F.col("raw_line")
    is_data = F.col("is_data")
    hashes = [F.xxhash64(F.lit(seed), line).cast("decimal(20,0)") for seed in range(3)]
    fingerprints = pinned(
        lines.withColumn("is_data", ~is_header(split_fields(line)))
        .groupBy("file_name")
        .agg(
            *(F.min(name).alias(name) for name in _DELIVERY_ORDER),
            F.count_if(is_data).alias("data_lines"),
            F.array(*(F.sum(F.when(is_data, line_hash)) for line_hash in hashes)).alias(
                "content"
            ),
        )
        .filter(F.col("data_lines") > 0)
        .withColumn("content", F.struct("data_lines", "content").cast("string"))
    )
    originals = fingerprints.groupBy("content").agg(
        F.min_by("file_name", F.struct(*_DELIVERY_ORDER)).alias("original_file")
    )
    return (
        salted_lookup_join(fingerprints, originals, "content")
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )


def match_rejects_to_resubmissions(lines: DataFrame) -> DataFrame:
    """Match each rejected line to the next accepted line with the same ``loan_id``, if any.

    Looks ahead through each loan's lines in delivery order, which avoids a self-join.
    """
    submissions = pinned(
        validate_lines(lines)
        .filter(F.col("verdict") != HEADER)
        .select(
            *_DELIVERY_ORDER,
            F.coalesce("loan_id", F.lit("")).alias("loan_id"),
            is_rejected().alias("is_rejected"),
        )
    )
    is_accepted_with_id = ~F.col("is_rejected") & (F.col("loan_id") != "")
    timeline = OrderedRows.per_key(submissions, "loan_id", _DELIVERY_ORDER).with_next(
        "mend", F.when(is_accepted_with_id, F.struct(*_DELIVERY_ORDER))
    )
    return timeline.rows.filter("is_rejected").select(
        "line_id",
        "loan_id",
        F.col("mend.line_id").alias("mended_line_id"),
        seconds_between(F.col("delivered_at"), F.col("mend.delivered_at")).alias(
            "seconds_to_mend"
        ),
    )


def measure_resend_impact(lines: DataFrame) -> DataFrame:
    """Compare totals and scores before and after deduplication for customers with resent loans.

    Two accepted lines are duplicates if all six parsed values match, regardless of formatting.
    """
    copies = F.col("count")
    distinct_loans = (
        accepted_loans(validate_lines(lines)).groupBy(*LOAN_COLUMNS).count()
    )
    metrics = {
        "resent_lines": copies - 1,
        "overstated_amount": (copies - 1) * F.col("loan_amount"),
        "true_amount": F.col("loan_amount"),
    }
    loaded_cols = {f"loaded_{name}": F.col(name) * copies for name in SCALED_SUMS}
    contributions = with_contributions(build_scored_book(distinct_loans)).withColumns(
        metrics | loaded_cols
    )
    partial_sums = pinned(
        compute_partial_sums(contributions, [*SCALED_SUMS, *metrics, *loaded_cols])
    )
    scales = Scales.of(partial_sums)

    def score_expr(prefix: str) -> Column:
        weight, weighted_score = (scales.sum(prefix + name) for name in SCALED_SUMS)
        return scales.mean_score(weighted_score, weight)

    changes_category = risk_band(F.col("loaded_score")) != risk_band(
        F.col("true_score")
    )
    return (
        partial_sums.groupBy("customer_id")
        .agg(
            *sum_columns(metrics),
            score_expr("loaded_").alias("loaded_score"),
            score_expr("").alias("true_score"),
        )
        .filter(F.col("resent_lines") > 0)
        .withColumn("changes_category", changes_category)
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by validation result and the accepted principal for each file."""
    return reconcile_files(read_table(spark, data_dir, "loan_lines"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files redelivered under a different name, which a full load would double-count."""
    return find_redeliveries(read_table(spark, data_dir, "loan_lines"))


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected line was successfully resubmitted, and how long that took."""
    return match_rejects_to_resubmissions(read_table(spark, data_dir, "loan_lines"))


def resent_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error in the customer table from loading resent loans without deduplication."""
    return measure_resend_impact(read_table(spark, data_dir, "loan_lines"))
