"""Loan validation and simple-interest repayment expressions over the standard loan columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight.functions.numbers import is_finite
from lendsight.functions.reuse import built_once

# Reasons a loan cannot be scored, in the order the validation rules are evaluated.
LOAN_DEFECTS = (
    "bad_amount",
    "non_positive_amount",
    "bad_rate",
    "bad_term",
    "zero_term",
)


@built_once
def is_valid_loan() -> Column:
    """Return true for a finite positive amount, finite rate and nonzero term; else false or null."""
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    term = F.col("loan_term")
    return (amount > 0) & is_finite(amount) & is_finite(rate) & (term != 0)


@built_once
def loan_defect() -> Column:
    """Return the first matching reason in ``LOAN_DEFECTS``, or null for a valid loan."""
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    term = F.col("loan_term")
    return (
        F.when(amount.isNull() | ~is_finite(amount), "bad_amount")
        .when(amount <= 0, "non_positive_amount")
        .when(rate.isNull() | ~is_finite(rate), "bad_rate")
        .when(term.isNull(), "bad_term")
        .when(term == 0, "zero_term")
    )


def customer_key() -> Column:
    """Return the loan's raw ``customer_id``, with null coalesced to an empty string."""
    return F.coalesce("customer_id", F.lit(""))


def total_repayment(rate: Column | None = None) -> Column:
    """Return principal plus simple interest over the term; ``rate`` overrides the loan's rate."""
    rate = F.col("interest_rate") if rate is None else rate
    return F.col("loan_amount") * (1 + (rate / 100) * (F.col("loan_term") / 12))


def monthly_payment(rate: Column | None = None) -> Column:
    """Divide the total repayment into equal monthly instalments."""
    return F.try_divide(total_repayment(rate), F.col("loan_term"))
