"""Publish upsert tables to the catalog so that any process can read their current rows by name.

A published table is a pointer that stores only the owning job and its folder. Publishing copies no
data and is needed only once: reads reflect all later batches, including those of a running stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendsight.plans.customer_refresh import CustomerTable
from lendsight.plans.incremental_load import IncrementalLoad
from lendsight.plans.loan_book import LoanBook
from lendsight.plans.loan_history import LoanHistory
from lendsight.sources.catalog import open_table, replace_table
from lendsight.sources.files import qualify_path
from lendsight.sources.tables import create_local_df
from lendsight.streaming.alerts import BandAlerts
from lendsight.streaming.arrivals import (
    CustomerTableStream,
    RejectMonitor,
    ScoredLoanStream,
)
from lendsight.streaming.live_book import LiveCategoryReport, LoanUpserts
from lendsight.streaming.originations import (
    BorrowingBursts,
    EarlyCancellations,
    HourlyOriginations,
)

# Maps each streaming job name to its class and input table.
STREAMS = {
    "scored-loans": (ScoredLoanStream, "loan_lines"),
    "customer-table": (CustomerTableStream, "loan_lines"),
    "reject-monitor": (RejectMonitor, "loan_lines"),
    "hourly-originations": (HourlyOriginations, "loan_changes"),
    "borrowing-bursts": (BorrowingBursts, "loan_changes"),
    "early-cancellations": (EarlyCancellations, "loan_changes"),
    "loan-upserts": (LoanUpserts, "loan_changes"),
    "category-report": (LiveCategoryReport, "loan_changes"),
    "band-alerts": (BandAlerts, "loan_changes"),
}

_CURRENT_ROW_READERS: dict[str, tuple[type, Callable]] = {
    "load-new": (IncrementalLoad, IncrementalLoad.result),
    "merge-book": (LoanBook, LoanBook.valid_loans),
    "record-history": (LoanHistory, LoanHistory.versions),
    "refresh": (CustomerTable, lambda table: table.customers.read()),
    **{name: (job_class, job_class.result) for name, (job_class, _) in STREAMS.items()},
}

_POINTER_COLUMNS = ("kept_by_job", "kept_in_folder")


def publish(spark: SparkSession, name: str, job: str, folder: str) -> None:
    """Register ``[database.]table`` as a pointer to the current rows of ``job`` in ``folder``."""
    if job not in _CURRENT_ROW_READERS:
        raise ValueError(f"expected one of the jobs {', '.join(_CURRENT_ROW_READERS)}")
    schema = ", ".join(f"{column} string" for column in _POINTER_COLUMNS)
    replace_table(
        create_local_df(spark, [(job, qualify_path(spark, folder))], schema), name
    )


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the current rows of a catalog table, resolving the pointer if it is a published table."""
    table_df = open_table(spark, name)
    if tuple(table_df.columns) != _POINTER_COLUMNS:
        return table_df
    job, folder = table_df.first()
    job_class, read_current_rows = _CURRENT_ROW_READERS[job]
    return read_current_rows(job_class(spark, folder))
