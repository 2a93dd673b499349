"""Loan-level attribution of weighted customer scores and detection of masked high-risk loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.functions.scoring import MEDIUM_RISK_FROM, risk_band
from lendsight.operators.rollup import (
    SCALED_SUMS,
    compute_partial_sums,
    finalise_customer_sums,
    aggregate_customer_scores,
    with_contributions,
)
from lendsight.operators.scoring import read_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned


def compute_leave_one_out_scores(book: DataFrame) -> DataFrame:
    """For each loan, compute the customer's score with and without that loan.

    The underlying sums are exact, so excluding a loan is a single subtraction. The book is scanned
    twice: once to compute the sums, which also identify hot keys, and once to join against them.
    """
    loans = with_contributions(
        book.select("loan_id", "customer_id", "loan_amount", "credit_risk_score"),
        ["loans", *SCALED_SUMS],
    )
    partial_sums = pinned(compute_partial_sums(loans, ["loans", *SCALED_SUMS]))
    scales = Scales.of(partial_sums)
    customers = finalise_customer_sums(partial_sums, scales=scales).select(
        "customer_id",
        F.col("avg_risk_score").alias("customer_score"),
        *(F.col(name).alias(f"all_{name}") for name in ("loans", *SCALED_SUMS)),
    )
    weight, weighted_score = (
        scales.without(F.col(f"all_{name}"), name) for name in SCALED_SUMS
    )
    leave_one_out_score = scales.mean_score(weighted_score, weight)
    changes_category = risk_band(F.col("score_without")) != risk_band(
        F.col("customer_score")
    )
    return (
        salted_lookup_join(loans, customers, "customer_id", sizes="all_loans")
        .select(
            "loan_id",
            "customer_id",
            "customer_score",
            F.when(F.col("all_loans") > 1, leave_one_out_score).alias("score_without"),
        )
        .withColumn(
            "changes_category", F.col("score_without").isNotNull() & changes_category
        )
    )


def find_masked_risk(book: DataFrame) -> DataFrame:
    """Return the high-risk loan exposure of customers who are not rated high risk overall."""
    score = F.col("credit_risk_score")
    amount = F.col("loan_amount")
    is_high_risk = score < MEDIUM_RISK_FROM
    high_risk_amount = F.sum(F.when(is_high_risk, amount))
    customers = aggregate_customer_scores(
        book,
        {"avg_risk_score": score},
        F.min(score).alias("worst_score"),
        F.count_if(is_high_risk).alias("high_risk_loans"),
        high_risk_amount.alias("high_risk_amount"),
        (high_risk_amount / F.sum(amount)).alias("high_risk_share"),
    )
    is_low_or_medium_risk = F.col("avg_risk_score") >= MEDIUM_RISK_FROM
    return customers.filter((F.col("high_risk_loans") > 0) & is_low_or_medium_risk)


def marginal_loan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out impact of each loan on its customer's score and risk category."""
    return compute_leave_one_out_scores(read_book(spark, data_dir))


def masked_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk exposure that is masked by a low- or medium-risk average score."""
    return find_masked_risk(read_book(spark, data_dir))
