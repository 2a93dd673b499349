"""Monitor risk band calibration and score distribution drift.

Both reports first aggregate the loan book into a histogram. Scores are integers up to 850, so the
remaining steps process only a few hundred rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.numbers import integer_divide
from lendsight.functions.scoring import (
    BANDS,
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    MIN_SCORE,
    risk_band,
)
from lendsight.operators.rollup import aggregate_customers
from lendsight.operators.scoring import filter_valid_issue_dates, read_book

_BIN_WIDTH, _BINS = 50, 11

# Additive smoothing for every bin, to avoid taking the logarithm of zero when one is empty.
_BIN_PRIOR = 0.5


def calibrate_cutoffs(
    customers: DataFrame, low_percent: int = 30, medium_percent: int = 40
) -> DataFrame:
    """Find cut-offs that put at least the given shares of customers in the low and medium bands.

    Tied scores stay in the same band, so a band can exceed its target share.
    """
    score = F.col("avg_risk_score")
    count = F.col("count")
    by_score_desc = Window.orderBy(score.desc())
    full_window = by_score_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cutoff_for_top_percent(percent: int) -> Column:
        meets_target = F.col("reached_by") * 100 >= F.col("customers") * percent
        return F.max(F.when(meets_target, score)).over(full_window)

    histogram = (
        customers.groupBy(score)
        .count()
        .withColumn("reached_by", F.sum(count).over(by_score_desc))
        .withColumn("customers", F.sum(count).over(full_window))
        .withColumn("low_from", cutoff_for_top_percent(low_percent))
        .withColumn("medium_from", cutoff_for_top_percent(low_percent + medium_percent))
    )
    new_band = (
        F.when(score >= F.col("low_from"), LOW_RISK)
        .when(score >= F.col("medium_from"), MEDIUM_RISK)
        .otherwise(HIGH_RISK)
    )

    def count_customers(band: str, band_col: Column) -> Column:
        return F.coalesce(F.sum(F.when(band_col == band, count)), F.lit(0))

    cutoffs = F.max("low_from"), F.max("medium_from"), F.lit(MIN_SCORE).cast("bigint")
    bands = [
        F.struct(
            F.lit(band).alias("risk_category"),
            cutoff.alias("min_score"),
            count_customers(band, new_band).alias("new_customers"),
            count_customers(band, risk_band(score)).alias("current_customers"),
        )
        for band, cutoff in zip(BANDS, cutoffs)
    ]
    return histogram.agg(F.array(*bands).alias("bands")).select(F.inline("bands"))


def measure_drift(book: DataFrame, baseline_year: int) -> DataFrame:
    """Compute each issue month's mean score and population stability index vs. a baseline year."""
    score = F.col("credit_risk_score")
    bin_columns = [f"bin_{i}" for i in range(_BINS)]
    score_bin = F.least(integer_divide(score - MIN_SCORE, _BIN_WIDTH), F.lit(_BINS - 1))
    monthly_stats = (
        filter_valid_issue_dates(book)
        .withColumn("bin", score_bin)
        .groupBy(F.trunc("issue_day", "month").alias("issue_month"))
        .agg(
            F.count("*").alias("loans"),
            (F.sum(score) / F.count("*")).alias("mean_score"),
            *(
                F.count_if(F.col("bin") == i).alias(name)
                for i, name in enumerate(bin_columns)
            ),
        )
    )

    # This window is not partitioned, but holds only one row per calendar month.
    def baseline_sum(name: str) -> Column:
        baseline_count = F.when(
            F.year("issue_month") == baseline_year, F.col(name)
        ).otherwise(0)
        return F.sum(baseline_count).over(Window.partitionBy())

    def psi_term(name: str) -> Column:
        actual = (F.col(name) + _BIN_PRIOR) / (F.col("loans") + _BIN_PRIOR * _BINS)
        expected = (baseline_sum(name) + _BIN_PRIOR) / (
            baseline_sum("loans") + _BIN_PRIOR * _BINS
        )
        return (actual - expected) * F.log(actual / expected)

    psi = sum(map(psi_term, bin_columns), F.lit(0.0))
    return monthly_stats.select("issue_month", "loans", "mean_score", psi.alias("psi"))


def band_cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cut-offs that would split customers 30/40/30, alongside the current split."""
    return calibrate_cutoffs(aggregate_customers(read_book(spark, data_dir)))


def score_drift_by_month(
    spark: SparkSession, data_dir: str, baseline_year: int = 2022
) -> DataFrame:
    """Report the drift of each month's score distribution from the baseline year."""
    return measure_drift(read_book(spark, data_dir), baseline_year)
