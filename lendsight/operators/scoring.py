"""Validation and scoring of typed loans. All transformations are row-level and need no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.dates import parse_iso_date
from lendsight.functions.loans import (
    customer_key,
    is_valid_loan,
    monthly_payment,
    total_repayment,
)
from lendsight.functions.reuse import built_once
from lendsight.functions.scoring import BUILTIN_MODELS, TIERED, ScoreModel, risk_band
from lendsight.schemas import LOANS_SCHEMA
from lendsight.sources.tables import read_table

SCORED_LOANS_SCHEMA = (
    f"{LOANS_SCHEMA}, total_repayment double, monthly_payment double, dti_ratio double, "
    "credit_risk_score bigint, risk_category string"
)


def score_loans(loans: DataFrame, model: ScoreModel = TIERED) -> DataFrame:
    """Filter to valid loans and add their repayment metrics, risk score and risk category.

    ``dti_ratio`` is the monthly payment as a percentage of the principal, as income is unavailable.
    """
    return loans.filter(is_valid_loan()).withColumns(loan_figures(model))


@built_once
def loan_figures(model: ScoreModel) -> dict[str, Column]:
    """Return the column expressions that ``score_loans`` adds, keyed by column name."""
    payment, score = monthly_payment(), model.score()
    return {
        "total_repayment": total_repayment(),
        "monthly_payment": payment,
        "dti_ratio": F.try_divide(payment, F.col("loan_amount") / 100),
        "credit_risk_score": score,
        "risk_category": risk_band(score),
    }


def build_scored_book(loans: DataFrame, model: ScoreModel = TIERED) -> DataFrame:
    """Score loans and replace a null ``customer_id`` with an empty string for grouping."""
    return score_loans(loans, model).withColumn("customer_id", customer_key())


def read_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans table and apply ``build_scored_book``. Reports call the result ``book``."""
    return build_scored_book(read_table(spark, data_dir, "loans"))


def filter_valid_issue_dates(loans: DataFrame) -> DataFrame:
    """Filter to loans with a valid ``issue_date`` and add the parsed date as ``issue_day``."""
    # explode() blocks predicate pushdown, which would parse each date a second time.
    parsed_date = F.explode(F.array(parse_iso_date(F.col("issue_date"))))
    return loans.withColumn("issue_day", parsed_date).filter(
        F.col("issue_day").isNotNull()
    )


def explain_scores(loans: DataFrame) -> DataFrame:
    """Return one row per valid loan and built-in model, with the score and its components."""
    explanations = [
        F.struct(
            F.lit(name).alias("model"),
            *(factor.alias(label) for label, factor in model.factors().items()),
            model.score().alias("credit_risk_score"),
        )
        for name, model in BUILTIN_MODELS.items()
    ]
    explained = loans.filter(is_valid_loan()).select(
        "loan_id", F.inline(F.array(*explanations))
    )
    return explained.withColumn("base_score", F.col("base_score").cast("bigint"))


def scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid loan with its repayment, monthly payment, score and risk category."""
    return score_loans(read_table(spark, data_dir, "loans"))


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each loan's score under both models into a base score and three capped factors."""
    return explain_scores(read_table(spark, data_dir, "loans"))
