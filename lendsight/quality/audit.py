"""Reproducible stratified sampling of delivered loans for manual audit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.draws import random_bits
from lendsight.functions.numbers import integer_divide
from lendsight.functions.scoring import HIGH_RISK, LOW_RISK, MEDIUM_RISK
from lendsight.operators.ingest import accepted_loans, validate_lines
from lendsight.operators.scoring import score_loans
from lendsight.session import pinned
from lendsight.sources.tables import read_table

AUDIT_PERCENT = {LOW_RISK: 1, MEDIUM_RISK: 2, HIGH_RISK: 5}

# Number of buckets per risk band. Also bounds the size of the broadcast bucket table.
_NUM_SAMPLE_BUCKETS = 2**14


def draw_stratified_sample(
    scored: DataFrame, seed: int = 0, percent_by_band: Mapping[str, int] = AUDIT_PERCENT
) -> DataFrame:
    """Uniformly sample exactly the given percentage of each risk band's lines, rounded up.

    Lines are hashed into random buckets by their unique ``line_id``. Buckets are selected in order
    until the band's quota is met, so lines only need to be ranked within a single bucket.
    """
    lines = pinned(scored.select("line_id", "loan_amount", "risk_category"))
    random_key = random_bits(seed, "audit", F.col("line_id"))
    bucketed = lines.withColumns(
        {"ticket": random_key, "lot": F.pmod(random_key, F.lit(_NUM_SAMPLE_BUCKETS))}
    )

    band_window = Window.partitionBy("risk_category")
    percent_exprs = [
        F.when(F.col("risk_category") == band, pct)
        for band, pct in percent_by_band.items()
    ]
    quota = integer_divide(
        F.col("band_loans") * F.coalesce(*percent_exprs, F.lit(0)) + 99, 100
    )
    preceding_count = F.sum("count").over(band_window.orderBy("lot")) - F.col("count")
    selected_buckets = (
        bucketed.groupBy("risk_category", "lot")
        .count()
        .withColumn("band_loans", F.sum("count").over(band_window))
        .withColumn("still_wanted", quota - preceding_count)
        .filter(F.col("still_wanted") > 0)
    )

    bucket_window = Window.partitionBy("risk_category", "lot").orderBy(
        "ticket", "line_id"
    )
    return (
        bucketed.join(F.broadcast(selected_buckets), ["risk_category", "lot"])
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(F.col("place") <= F.col("still_wanted"))
        .select("line_id", "loan_amount", "risk_category", "band_loans")
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample the accepted lines, using higher sampling rates for riskier bands."""
    lines = read_table(spark, data_dir, "loan_lines")
    return draw_stratified_sample(
        score_loans(accepted_loans(validate_lines(lines))), seed
    )
