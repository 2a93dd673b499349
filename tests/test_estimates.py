"""Validate approximate aggregations and sampling against exact results."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendsight.operators.ingest import typed_loans
from lendsight.operators.scoring import filter_valid_issue_dates, read_book, score_loans
from lendsight.portfolio.sketches import (
    approx_distinct_borrowers,
    approx_loan_quantiles,
    find_heavy_borrowers,
)
from lendsight.quality.audit import AUDIT_PERCENT, audit_sample, draw_stratified_sample
from tests.support import to_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_borrowers_are_within_five_percent(spark, data_dir):
    month = (F.year("issue_day") * 12 + F.month("issue_day")).alias("month")
    loans = (
        filter_valid_issue_dates(read_book(spark, data_dir))
        .select("customer_id", month)
        .toPandas()
    )
    estimates = approx_distinct_borrowers(spark, data_dir).collect()
    assert len(estimates) == loans.month.nunique()
    for row in estimates:
        age_months = row.issue_month.year * 12 + row.issue_month.month - loans.month
        assert row.loans == (age_months == 0).sum()
        for estimate, lookback_months in zip(row[2:], (0, 11, math.inf), strict=True):
            exact = loans.customer_id[age_months.between(0, lookback_months)].nunique()
            assert estimate == pytest.approx(exact, rel=0.05)


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    loans_by_band = dict(
        list(read_book(spark, data_dir).toPandas().groupby("risk_category"))
    )
    estimates = approx_loan_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(loans_by_band) * 3 * 7
    for band, measure, percentile, loan_count, estimate in estimates:
        values = loans_by_band[band][measure]
        assert loan_count == len(values)
        assert (values < estimate).mean() <= percentile / 100 + 0.002
        assert (values <= estimate).mean() >= percentile / 100 - 0.002


@pytest.mark.parametrize(
    "is_heavy", ["id < 501", "id >= 99499", "id % 199 = 0 AND id < 99600"]
)
def test_heavy_hitter_just_above_threshold_is_found_in_any_row_order(spark, is_heavy):
    customer_id = F.when(F.expr(is_heavy), "").otherwise(F.col("id").cast("string"))
    book = spark.range(100_000).select(customer_id.alias("customer_id"))
    assert find_heavy_borrowers(book).collect() == [("", 501, 100_000)]


def test_audit_sample_has_exact_stratum_sizes_and_no_bias(spark, data_dir):
    population = score_loans(typed_loans(spark, data_dir)).toPandas()
    sample = audit_sample(spark, data_dir).toPandas()
    assert sample.line_id.is_unique and len(pd.merge(sample, population)) == len(sample)
    for band, stratum in population.groupby("risk_category"):
        stratum_sample = sample[sample.risk_category == band]
        assert len(stratum_sample) == math.ceil(
            len(stratum) * AUDIT_PERCENT[band] / 100
        )
        assert set(stratum_sample.band_loans) == {len(stratum)}
        standard_error = stratum.line_id.std() / math.sqrt(len(stratum_sample))
        assert (
            abs(stratum_sample.line_id.mean() - stratum.line_id.mean())
            < 5 * standard_error
        )


def test_audit_sample_depends_on_seed_not_row_order(spark, small_dir):
    scored = score_loans(typed_loans(spark, small_dir))
    reordered = scored.repartition(5).sortWithinPartitions("loan_amount")
    baseline = to_sorted_rows(draw_stratified_sample(scored, seed=1))
    assert (
        baseline
        == to_sorted_rows(draw_stratified_sample(reordered, seed=1))
        != to_sorted_rows(draw_stratified_sample(scored, seed=2))
    )
