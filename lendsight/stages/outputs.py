"""Round-trip loans and customer records through each output format to show what consumers read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.loans import is_valid_loan
from lendsight.operators.rollup import CUSTOMER_RECORDS_SCHEMA, customer_rollup
from lendsight.schemas import LOANS_SCHEMA
from lendsight.session import scratch_folder
from lendsight.sources.catalog import replace_table, scratch_database
from lendsight.sources.exports import read_json_lines, write_json_lines, write_loans_csv
from lendsight.sources.tables import read_table


def sink_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a catalog table with the loan book's customer records and read it back by name."""
    table_name = f"{scratch_database(spark)}.customer_loans"
    replace_table(customer_rollup(spark, data_dir), table_name)
    return spark.table(table_name)


def sink_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan book's customer records as JSON Lines and read them back."""
    folder = scratch_folder(spark, "customers-json")
    write_json_lines(customer_rollup(spark, data_dir), folder)
    return read_json_lines(spark, folder, CUSTOMER_RECORDS_SCHEMA)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid loans as CSV and read them back with a standard CSV reader.

    Null strings are returned as empty strings.
    """
    loans = read_table(spark, data_dir, "loans").filter(is_valid_loan())
    has_newline = F.concat_ws("", "loan_id", "customer_id", "issue_date").rlike(
        "[\r\n]"
    )

    def round_trip(multi_line: bool) -> DataFrame:
        # Files are not splittable in multiLine mode, so use it only for the rare rows that need it.
        folder = scratch_folder(spark, "loans-csv")
        write_loans_csv(loans.filter(has_newline == multi_line), folder)
        return spark.read.csv(
            folder, LOANS_SCHEMA, header=True, escape='"', multiLine=multi_line
        )

    return round_trip(False).union(round_trip(True)).fillna("")
