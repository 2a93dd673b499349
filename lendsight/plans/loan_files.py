"""Jobs that write loans as CSV files in the full load's input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import loan_defect
from lendsight.operators.ingest import accepted_loans, validate_lines
from lendsight.operators.synthetic import LoanGenerator
from lendsight.schemas import LOAN_COLUMNS, LOANS_SCHEMA
from lendsight.session import scratch_folder
from lendsight.sources.deliveries import read_lines
from lendsight.sources.exports import LOANS_CSV, write_loans_csv
from lendsight.sources.files import replacing, require_replaceable
from lendsight.sources.tables import read_table


def generate_csv(spark: SparkSession, num_loans: int, seed: int, folder: str) -> None:
    """Overwrite a folder with ``num_loans`` synthetic loans as CSV, including invalid amounts."""
    write_loans_csv(LoanGenerator(num_loans, seed).generate(spark), folder)


def export_csv(loans: DataFrame, folder: str) -> None:
    """Overwrite a folder with valid loans as CSV; other rows go to ``<folder>_rejects`` as Parquet.

    A valid loan is also rejected if a line-based reader would mistake it for a header or split it.
    """
    text = F.concat_ws("", "loan_id", "customer_id", "issue_date")
    csv_reject_reason = F.when(
        F.col("loan_id") == LOAN_COLUMNS[0], "looks_like_header"
    ).when(text.contains("\n") | text.contains("\r"), "line_break")
    validated = loans.withColumn(
        "reject_reason", F.coalesce(loan_defect(), csv_reject_reason)
    )
    is_rejected = F.col("reject_reason").isNotNull()
    rejects_path = f"{folder.rstrip('/')}_rejects"
    require_replaceable(loans.sparkSession, folder, LOANS_CSV)
    with replacing(
        validated.filter(is_rejected), rejects_path, "rejected-loans"
    ) as writer:
        write_loans_csv(validated.filter(~is_rejected), folder)
        writer.parquet(rejects_path)


def job_synth_to_csv(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a synthetic CSV dataset with the same row count as the loan book and read it back."""
    folder = scratch_folder(spark, "synthetic-loans")
    generate_csv(spark, read_table(spark, data_dir, "loans").count(), seed, folder)
    return spark.read.csv(folder, LOANS_SCHEMA, header=True, mode="FAILFAST")


def loans_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loan book to CSV and read it back with the full load's parser."""
    folder = scratch_folder(spark, "loans-csv")
    export_csv(read_table(spark, data_dir, "loans"), folder)
    return accepted_loans(validate_lines(read_lines(spark, folder))).select(
        *LOAN_COLUMNS
    )
