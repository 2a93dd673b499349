"""Export formats: CSV for loans and JSON Lines for customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendsight.schemas import LOAN_COLUMNS
from lendsight.sources.files import replacing

LOANS_CSV = "loans-csv"

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}


def write_loans_csv(loans: DataFrame, folder: str) -> None:
    """Overwrite a folder with UTF-8 CSV files in the delivery format, each with a header."""
    with replacing(loans.select(*LOAN_COLUMNS), folder, LOANS_CSV) as writer:
        writer.csv(
            folder,
            header=True,
            encoding="UTF-8",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_json_lines(df: DataFrame, folder: str, kind: str = "json-lines") -> None:
    """Overwrite a folder with JSON Lines part files, preserving null fields."""
    with replacing(df, folder, kind) as writer:
        writer.options(**_JSON_OPTIONS).json(folder, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files written by ``write_json_lines``."""
    return spark.read.options(**_JSON_OPTIONS).json(folder, schema, mode="FAILFAST")
