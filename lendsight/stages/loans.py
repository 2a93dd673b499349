"""Per-loan metrics alongside the input columns they are computed from."""

from pyspark.sql import DataFrame, SparkSession

from lendsight.functions.scoring import FLAT, TIERED, ScoreModel
from lendsight.operators.scoring import score_loans
from lendsight.sources.tables import read_table


def _select_loan_metrics(
    spark: SparkSession, data_dir: str, *columns: str, model: ScoreModel = TIERED
) -> DataFrame:
    scored_loans = score_loans(read_table(spark, data_dir, "loans"), model)
    return scored_loans.select(
        "loan_id", "loan_amount", "interest_rate", "loan_term", *columns
    )


def total_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return principal plus simple interest for each valid loan."""
    return _select_loan_metrics(spark, data_dir, "total_repayment")


def monthly_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment for each valid loan."""
    return _select_loan_metrics(spark, data_dir, "monthly_payment")


def dti_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid loan's monthly payment as a percentage of its principal."""
    return _select_loan_metrics(spark, data_dir, "dti_ratio")


def risk_score_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid loan's risk score under the tiered model."""
    return _select_loan_metrics(spark, data_dir, "credit_risk_score")


def risk_score_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid loan's risk score under the flat model."""
    return _select_loan_metrics(spark, data_dir, "credit_risk_score", model=FLAT)


def loan_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk band of each valid loan's tiered score."""
    return _select_loan_metrics(spark, data_dir, "credit_risk_score", "risk_category")
