"""Sampling stages for a synthetic dataset with the same row count as the loan book."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.synthetic import LoanGenerator
from lendsight.sources.tables import read_table


def _create_book_sized_generator(spark: SparkSession, data_dir: str) -> LoanGenerator:
    return LoanGenerator(read_table(spark, data_dir, "loans").count())


def _generate_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        _create_book_sized_generator(spark, data_dir)
        .generate(spark)
        .select("loan_id", *columns)
    )


def synth_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile assigned to each synthetic customer."""
    return _create_book_sized_generator(spark, data_dir).customers(spark)


def synth_loan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ID assigned to each synthetic loan."""
    return _generate_columns(spark, data_dir, "customer_id")


def synth_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synthetic loan's customer profile and the profile's amount and rate ranges."""
    range_columns = "min_loan", "max_loan", "min_interest", "max_interest"
    return _generate_columns(spark, data_dir, "customer_id", "profile", *range_columns)


def synth_amounts_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synthetic loan's amount and rate before invalid amounts are injected."""
    clean_generator = replace(
        _create_book_sized_generator(spark, data_dir), bad_amount_share=0.0
    )
    return clean_generator.generate(spark).select(
        "loan_id", "profile", "loan_amount", "interest_rate"
    )


def synth_bad_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synthetic loan's final amount and whether it was negated to test validation."""
    return _generate_columns(spark, data_dir, "loan_amount").withColumn(
        "is_planted", F.col("loan_amount") < 0
    )


def synth_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term of each synthetic loan."""
    return _generate_columns(spark, data_dir, "loan_term")


def synth_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue date of each synthetic loan."""
    return _generate_columns(spark, data_dir, "issue_date")
