"""Repayment reports: instalment schedules, cash flows, balances and peak monthly payments.

A loan with a valid issue date and a positive term is repaid in that many monthly instalments,
starting one month after issue. Only the schedule explodes loans into instalments; the other reports
use each loan's first and last month. Windows run over monthly aggregates, never individual loans.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.dates import MAX_MONTH_INDEX, month_index, month_start
from lendsight.functions.exact import Scales, scale_of, to_fixed_point_weight
from lendsight.operators.portions import SkewAwareAggregator
from lendsight.operators.rollup import sum_columns
from lendsight.operators.scoring import filter_valid_issue_dates, read_book

# Sized so that a task's ID, principal and interest columns each fit a 1 MiB Parquet dictionary.
LOANS_PER_TASK = 50_000

_CASH_FLOW_COLUMNS = ("instalments", "principal_due", "interest_due")

# Peak months are offsets from January 10000, the latest start, so start + term cannot overflow.
_MAX_START_MONTH = MAX_MONTH_INDEX + 1
# Approximate maximum month offset that a date can represent.
_MAX_DATE_MONTHS = 70_000_000
# Bytes per scale for a loan's start and end events in the peak aggregations and sorts.
_PEAK_BYTES = 800


def _get_scheduled_loans(book: DataFrame) -> DataFrame:
    """Return loans with instalments, adding the ``issued`` month and calendar-capped term, ``months``."""
    loans = filter_valid_issue_dates(book.filter(F.col("loan_term") > 0))
    return loans.withColumn("issued", month_index(F.col("issue_day"))).withColumn(
        "months", F.least("loan_term", MAX_MONTH_INDEX - F.col("issued"))
    )


def _principal_due() -> Column:
    return F.col("loan_amount") / F.col("loan_term")


def _interest_due() -> Column:
    return F.col("loan_amount") * F.col("interest_rate") / 1200


def _principal_for_instalments(instalments: Column) -> Column:
    return F.col("loan_amount") * instalments / F.col("loan_term")


def _repartition_by_schedule(loans: DataFrame) -> DataFrame:
    """Range-partition and sort a large book by schedule, about ``LOANS_PER_TASK`` loans per partition.

    Day of month and term determine the due date pattern, and amounts with the same fractional part
    give balances with the same low-order bits. Clustering similar schedules improves compression.
    """
    min_partitions = math.ceil(loans.count() / LOANS_PER_TASK)
    if min_partitions <= 1:
        return loans
    num_partitions = max(
        min_partitions, loans.sparkSession.sparkContext.defaultParallelism
    )
    sort_keys = [
        F.day("issue_day"),
        "loan_term",
        F.col("loan_amount") % 1,
        "loan_amount",
    ]
    # Prevent partition skew from a standard product or a heavily duplicated loan.
    tie_breaker = F.hash("loan_id", F.spark_partition_id())
    return loans.repartitionByRange(
        num_partitions, *sort_keys, tie_breaker
    ).sortWithinPartitions(*sort_keys)


def expand_instalments(book: DataFrame) -> DataFrame:
    """Return one row per instalment with its due date, principal, interest and remaining principal.

    Triggers an eager count of the loans. A large book is repartitioned before it is exploded.
    """
    instalment_no = F.col("instalment_no")
    return (
        _repartition_by_schedule(_get_scheduled_loans(book).filter(F.col("months") > 0))
        .withColumns(
            {"principal_due": _principal_due(), "interest_due": _interest_due()}
        )
        .withColumn("instalment_no", F.explode(F.sequence(F.lit(1), "months")))
        .select(
            "loan_id",
            instalment_no,
            F.add_months("issue_day", instalment_no.cast("int")).alias("due_date"),
            "principal_due",
            "interest_due",
            _principal_for_instalments(F.col("loan_term") - instalment_no).alias(
                "principal_left"
            ),
        )
    )


def project_cash_flows(book: DataFrame) -> DataFrame:
    """Project the instalments, principal and interest due per calendar month and loan band.

    Loans with the same band and issue month pay a constant total between maturities, so only those
    intervals are exploded into months. Totals use no subtraction, so the small values late in the
    projection carry no rounding error from the large early ones.
    """
    maturities = (
        _get_scheduled_loans(book)
        .filter(F.col("months") > 0)
        .groupBy("risk_category", "issued", "months")
        .agg(
            F.count("*").alias("instalments"),
            F.sum(_principal_due()).alias("principal_due"),
            F.sum(_interest_due()).alias("interest_due"),
        )
    )
    maturity_window = Window.partitionBy("risk_category", "issued").orderBy(
        F.desc("months")
    )
    intervals = maturities.select(
        "risk_category",
        (F.col("issued") + F.lead("months", default=0).over(maturity_window) + 1).alias(
            "first"
        ),
        (F.col("issued") + F.col("months")).alias("last"),
        *(F.sum(name).over(maturity_window).alias(name) for name in _CASH_FLOW_COLUMNS),
    )
    return (
        intervals.withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy(month_start(F.col("month")).alias("due_month"), "risk_category")
        .agg(*sum_columns(_CASH_FLOW_COLUMNS))
    )


def compute_balances_as_of(book: DataFrame, day: date) -> DataFrame:
    """Compute each customer's scheduled outstanding balance on active loans at the end of ``day``."""
    elapsed_months = month_index(F.lit(day)) - F.col("issued")
    is_not_yet_due = F.add_months("issue_day", elapsed_months.cast("int")) > day
    instalments_left = F.col("instalments_left")
    instalments_paid = F.greatest(elapsed_months - is_not_yet_due.cast("int"), F.lit(0))
    return (
        _get_scheduled_loans(book)
        .withColumn("instalments_left", F.col("loan_term") - instalments_paid)
        .filter((F.col("issue_day") <= day) & (instalments_left > 0))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("running_loans"),
            F.sum(_principal_for_instalments(instalments_left)).alias("principal_left"),
            F.sum(F.col("monthly_payment") * instalments_left).alias("repayments_left"),
            F.sum("monthly_payment").alias("monthly_payment"),
        )
    )


def find_peak_months(book: DataFrame) -> DataFrame:
    """Find each customer's month with the highest total payment due, taking the earliest on ties.

    The total only changes when a loan starts or ends, so a running sum over those events finds the
    peak. The sum is exact, so a loan's end event fully cancels its start. A peak can follow the end
    of a loan with negative payments; ``peak_month`` is null if that month is out of the date range.
    """
    scales = Scales.of_amounts(book, "monthly_payment")
    return SkewAwareAggregator(book, "customer_id").summarised(
        lambda loans: _compute_peak_months(loans, scales),
        _PEAK_BYTES * (1 + len(scales.larger)),
    )


def _compute_peak_months(book: DataFrame, scales: Scales) -> DataFrame:
    def build_event(month: Column, sign: int) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(sign).alias("loans"),
            (F.col("payment") if sign > 0 else -F.col("payment")).alias("load"),
        )

    payment = F.col("monthly_payment")
    start = F.col("issued") + 1 - _MAX_START_MONTH
    month = F.col("month")
    amount_due = F.col("load")
    events = F.array(build_event(start, 1), build_event(start + F.col("loan_term"), -1))
    monthly_deltas = (
        _get_scheduled_loans(book)
        .withColumns(
            {"payment": to_fixed_point_weight(payment), "scale": scale_of(payment)}
        )
        .select("customer_id", "scale", F.inline(events))
        .groupBy("customer_id", "month")
        .agg(*sum_columns(["loans"]), scales.sum(amount_due).alias("load"))
    )
    customer_window = Window.partitionBy("customer_id")
    running_window = customer_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    first_day = month_start(month + _MAX_START_MONTH)
    running_totals = {
        "loans": F.sum("loans").over(running_window),
        "load": scales.resum("load", running_window),
    }
    return (
        monthly_deltas.withColumns(running_totals)
        .filter(F.col("loans") > 0)
        .withColumn("heaviest_first", scales.sort_key(amount_due))
        .withColumn(
            "place",
            F.row_number().over(customer_window.orderBy("heaviest_first", "month")),
        )
        .filter(F.col("place") == 1)
        .select(
            "customer_id",
            F.when(month <= _MAX_DATE_MONTHS, first_day).alias("peak_month"),
            scales.amount(amount_due).alias("peak_payment"),
            F.col("loans").alias("loans_at_peak"),
        )
    )


def repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly simple-interest instalments of every loan."""
    return expand_instalments(read_book(spark, data_dir))


def cash_flow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole book's scheduled principal and interest by month and risk category."""
    return project_cash_flows(read_book(spark, data_dir))


def outstanding_balances(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 28)
) -> DataFrame:
    """Return each customer's scheduled balance and current monthly payment on a reporting date."""
    return compute_balances_as_of(read_book(spark, data_dir), day)


def peak_monthly_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak repayment month, summing only concurrently active loans."""
    return find_peak_months(read_book(spark, data_dir))
