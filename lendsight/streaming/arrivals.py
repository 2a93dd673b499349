"""Streaming jobs for delivered lines. None uses a watermark, so late files are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.ingest import (
    HEADER,
    accepted_loans,
    validate_lines,
    drop_accepted_text,
    is_rejected,
    rejected_lines,
)
from lendsight.operators.rollup import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SUMS_SCHEMA,
    compute_partial_sums,
    finalise_customer_sums,
    with_contributions,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.session import cached, scratch_folder
from lendsight.sources.batches import BatchTable
from lendsight.sources.feeds import stream_table
from lendsight.streaming.job import StreamingJob, UpsertingJob

ALERT_PERCENT = 10


class ScoredLoanStream(StreamingJob):
    """Appends each incoming data line to the scored or quarantine table, exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.scored = BatchTable(
            spark,
            f"{folder}/scored",
            "line_id bigint, loan_id string, customer_id string, loan_amount double, "
            "total_repayment double, monthly_payment double, credit_risk_score bigint, "
            "risk_category string",
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "line_id bigint, file_name string, raw_line string, reject_reason string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return drop_accepted_text(
            validate_lines(stream.select("line_id", "file_name", "raw_line"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines:
            self.quarantine.append(rejected_lines(lines), batch_id)
            self.scored.append(build_scored_book(accepted_loans(lines)), batch_id)

    def result(self) -> DataFrame:
        return self.scored.read()


class CustomerTableStream(UpsertingJob):
    """Maintains each customer's totals, score and risk category.

    The state store holds one row of sums per customer and scale.
    """

    schema = CUSTOMER_SUMS_SCHEMA
    key = ("customer_id", "scale")

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_partial_sums(
            with_contributions(
                build_scored_book(accepted_loans(validate_lines(stream)))
            )
        )

    def result(self) -> DataFrame:
        return finalise_customer_sums(self.table.read()).select(*CUSTOMER_COLUMNS)


class RejectMonitor(UpsertingJob):
    """Tracks each branch's reject rate over 7-day sliding windows starting at each UTC midnight."""

    schema = (
        "branch string, window_start timestamp, data_lines bigint, rejected bigint, "
        "reject_rate double, alert boolean"
    )
    key = ("branch", "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        sliding_window = F.window("delivered_at", "7 days", "1 day")
        line_count = F.count("*")
        rejected_count = F.count_if(is_rejected())
        return (
            validate_lines(stream)
            .filter(F.col("verdict") != HEADER)
            .groupBy("branch", sliding_window.start.alias("window_start"))
            .agg(
                line_count.alias("data_lines"),
                rejected_count.alias("rejected"),
                (rejected_count / line_count).alias("reject_rate"),
                (rejected_count * 100 > line_count * ALERT_PERCENT).alias("alert"),
            )
        )


def stream_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines and return the scored loans table."""
    job = ScoredLoanStream(spark, scratch_folder(spark, "scored-loans"))
    return job.catch_up(stream_table(spark, data_dir, "loan_lines"))


def stream_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines and return the live customer table."""
    job = CustomerTableStream(spark, scratch_folder(spark, "live-customers"))
    return job.catch_up(stream_table(spark, data_dir, "loan_lines"))


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's 7-day reject rates, flagging those above 10%."""
    job = RejectMonitor(spark, scratch_folder(spark, "reject-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "loan_lines"))
