"""Outlier detection on loan amount, rate and term. Outliers usually indicate data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.numbers import clamp
from lendsight.operators.ordering import rank_descending
from lendsight.operators.scoring import read_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned

_FIELDS = ("loan_amount", "interest_rate", "loan_term")

# The middle 80% of a normal distribution spans this many standard deviations.
_DECILE_SPAN = 2.563

# Floor on the log-scale standard deviation, so near-constant fields tolerate small deviations.
_MIN_SPREAD = 0.05

# Z-scores are clipped to this magnitude when computing per-customer statistics.
_Z_SCORE_LIMIT = 3.0

# Weight of the book-wide variance prior, as an equivalent number of the customer's own loans.
_PRIOR_LOANS = 3


def score_anomalies(book: DataFrame) -> DataFrame:
    """Score and rank every loan; rank 1 is the most anomalous.

    Fields are compared on a log scale, where a misplaced decimal point is a constant offset.
    ``book_deviation`` is the loan's distance from the book's medians in robust standard deviations,
    and ``customer_deviation`` its distance from the customer's other loans. ``anomaly_score`` is
    their root mean square, and ``oddest_field`` names the field that contributes most to it.
    """
    loans = book.select("loan_id", "customer_id", *_FIELDS)
    loans = loans.withColumns(_book_deviations(loans))
    customer_stats = loans.groupBy("customer_id").agg(
        F.count("*").alias("loans"),
        *(F.sum(_clipped_z_score(name)).alias(f"{name}_sum") for name in _FIELDS),
        *(
            F.sum(_clipped_z_score(name) * _clipped_z_score(name)).alias(
                f"{name}_squares"
            )
            for name in _FIELDS
        ),
    )
    book_sq_devs = [F.col(f"{name}_z") * F.col(f"{name}_z") for name in _FIELDS]
    customer_sq_devs = [F.col(f"{name}_surprise") for name in _FIELDS]
    contributions = [
        F.struct(
            (book_sq_dev + customer_sq_dev).alias("size"), F.lit(name).alias("field")
        )
        for name, book_sq_dev, customer_sq_dev in zip(
            _FIELDS, book_sq_devs, customer_sq_devs
        )
    ]
    scored_df = (
        salted_lookup_join(loans, pinned(customer_stats), "customer_id", sizes="loans")
        .withColumns(
            {f"{name}_surprise": _squared_customer_deviation(name) for name in _FIELDS}
        )
        .select(
            "loan_id",
            "customer_id",
            *_FIELDS,
            _rounded_sqrt(sum(book_sq_devs)).alias("book_deviation"),
            _rounded_sqrt(sum(customer_sq_devs)).alias("customer_deviation"),
            _rounded_sqrt(sum(book_sq_devs + customer_sq_devs) / 2).alias(
                "anomaly_score"
            ),
            F.greatest(*contributions)["field"].alias("oddest_field"),
        )
    )
    ranked_df = rank_descending(pinned(scored_df), "anomaly_score")
    return ranked_df.select(*scored_df.columns, F.col("rank").alias("anomaly_rank"))


def _book_deviations(loans: DataFrame) -> dict[str, Column]:
    # Log-scaled doubles lie within +/-710, so rounding to 0.01 bounds the percentile buffer size.
    scaled = {name: _log_scale(F.col(name).cast("double")) for name in _FIELDS}
    deciles = loans.agg(
        *(
            F.percentile(F.rint(value * 100) / 100, [0.1, 0.5, 0.9])
            for value in scaled.values()
        )
    ).first()
    z_scores = {}
    for (name, value), field_deciles in zip(scaled.items(), deciles):
        p10, median, p90 = field_deciles or (0.0, 0.0, 0.0)
        z_scores[f"{name}_z"] = (value - median) / max(
            (p90 - p10) / _DECILE_SPAN, _MIN_SPREAD
        )
    return z_scores


def _log_scale(value: Column) -> Column:
    return F.signum(value) * F.log(1 + F.abs(value))


def _clipped_z_score(name: str) -> Column:
    return clamp(F.col(f"{name}_z"), -_Z_SCORE_LIMIT, _Z_SCORE_LIMIT)


def _squared_customer_deviation(name: str) -> Column:
    """Return the squared leave-one-out deviation from the customer's other loans.

    If the customer has no other loans, this equals the squared book-wide z-score.
    """
    z_score = _clipped_z_score(name)
    other_count = F.col("loans") - 1
    total = F.col(f"{name}_sum") - z_score
    sum_squares = F.col(f"{name}_squares") - z_score * z_score
    shrunk_mean = total / (other_count + 1)
    variance = (sum_squares - total * shrunk_mean + _PRIOR_LOANS) / (
        other_count + _PRIOR_LOANS
    )
    deviation = F.col(f"{name}_z") - shrunk_mean
    return deviation * deviation / variance


def _rounded_sqrt(sum_squares: Column) -> Column:
    return F.rint(F.sqrt(sum_squares) * 1000) / 1000


def loan_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid loans by anomaly score relative to the book and the customer's other loans."""
    return score_anomalies(read_book(spark, data_dir))
