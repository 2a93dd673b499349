"""Test that large repayment schedules have bounded partitions and a storage-efficient row order."""

from pyspark.sql import functions as F

from lendsight.operators.scoring import build_scored_book
from lendsight.portfolio import repayments
from lendsight.portfolio.repayments import expand_instalments, repayment_schedule
from tests.support import assert_same_rows, finished_stages, run_reference_sql


def make_sequential_book(spark, num_loans, splits=1, **overrides):
    """Build identical loans with sequential IDs; override columns with SQL expressions on ``id``."""
    default_exprs = {
        "loan_id": "string(1000000000 + id)",
        "customer_id": "'c'",
        "loan_amount": "900D",
        "interest_rate": "5D",
        "loan_term": "1L",
        "issue_date": "'2024-01-31'",
    }
    select_exprs = [
        f"{expr} AS {name}" for name, expr in (default_exprs | overrides).items()
    ]
    return build_scored_book(
        spark.range(num_loans, numPartitions=splits).selectExpr(*select_exprs)
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_single_large_partition_of_similar_loans_is_repartitioned(spark):
    sizes = get_partition_sizes(
        expand_instalments(make_sequential_book(spark, 150_000))
    )
    assert sum(sizes) == 150_000
    assert max(sizes) < 60_000


def test_duplicate_loans_do_not_cause_partition_skew(spark):
    duplicates_df = make_sequential_book(
        spark, 150_000, splits=6, loan_id="string(NULL)"
    )
    sizes = get_partition_sizes(expand_instalments(duplicates_df))
    assert sum(sizes) == 150_000
    assert max(sizes) < 60_000


def test_range_partitioning_reduces_total_bytes_written_with_unique_amounts(
    spark, tmp_path, monkeypatch
):
    num_loans = 300_000
    book = make_sequential_book(
        spark,
        num_loans,
        loan_amount=f"500 + id * 7919 % {num_loans} * 17 / 100",
        interest_rate="2 + pmod(hash(id, 1), 1500) / 100",
        loan_term="24L + 12 * pmod(hash(id, 2), 4)",
        issue_date="string(date_add(DATE '2022-01-01', pmod(hash(id, 3), 1000)))",
    )

    def write_and_measure(dir_name):
        with finished_stages(spark) as stages:
            expand_instalments(book).write.parquet(str(tmp_path / dir_name))
        bytes_written = sum(
            stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
        )
        return bytes_written, sum(stage.shuffleWriteRecords() for stage in stages)

    range_partitioned_bytes, shuffled_rows = write_and_measure("ranges")
    assert shuffled_rows == num_loans
    monkeypatch.setattr(repayments, "LOANS_PER_TASK", num_loans)
    baseline_bytes, _ = write_and_measure("in_place")
    assert range_partitioned_bytes < 0.9 * baseline_bytes


def test_range_partitioning_produces_identical_instalments(
    spark, awkward_dir, monkeypatch
):
    baseline = repayment_schedule(spark, awkward_dir).toArrow()
    monkeypatch.setattr(repayments, "LOANS_PER_TASK", 20)
    range_partitioned_df = repayment_schedule(spark, awkward_dir)
    assert len(get_partition_sizes(range_partitioned_df)) > 1
    assert_same_rows(range_partitioned_df, baseline, tolerance=0)
    assert_same_rows(
        range_partitioned_df, run_reference_sql(repayment_schedule, awkward_dir)
    )
