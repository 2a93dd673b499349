"""What-if analysis of the loan book under alternative score models and interest rate shocks.

Scenarios are computed as extra columns in one per-customer aggregation to avoid duplicating rows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import fields
from itertools import islice
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.functions.loans import monthly_payment
from lendsight.functions.scoring import BANDS, FLAT, TIERED, ScoreModel, risk_band
from lendsight.operators.portions import SkewAwareAggregator
from lendsight.operators.rollup import aggregate_customer_scores, sum_columns
from lendsight.operators.scoring import read_book
from lendsight.session import scratch_folder
from lendsight.sources.tables import iter_pages, create_local_df, read_table

# With many more scores in one aggregation, Spark would stop using whole-stage codegen.
MODELS_PER_PASS = 24

_MODEL_BAND_KEYS = ["model_id", "risk_category"]
_SWEEP_SCHEMA = "model_id bigint, risk_category string, loans bigint, customers bigint, customer_amount double"

Name = TypeVar("Name")


def iter_valid_models(candidates: DataFrame) -> Iterator[tuple[int, ScoreModel]]:
    """Yield models by ``model_id``, skipping any with null/non-finite values or a zero divisor."""
    for page in iter_pages(candidates, "model_id"):
        for row in page:
            values = [row[parameter.name] for parameter in fields(ScoreModel)]
            is_complete = all(
                value is not None and math.isfinite(value) for value in values
            )
            if is_complete and row.term_divisor and row.amount_divisor:
                yield row.model_id, ScoreModel(*values)


def batch_models(
    models: Iterable[tuple[Name, ScoreModel]],
) -> Iterator[dict[Name, ScoreModel]]:
    """Yield batches of named models that can be evaluated in one pass over the loan book."""
    model_iter = iter(models)
    while model_batch := dict(islice(model_iter, MODELS_PER_PASS)):
        yield model_batch


def compare_models(book: DataFrame) -> DataFrame:
    """Return each customer's score and risk category under the flat and tiered models."""
    is_rebanded = risk_band(F.col("flat_score")) != risk_band(F.col("tiered_score"))
    customers = aggregate_customer_scores(
        book,
        {"flat_score": FLAT.score(), "tiered_score": TIERED.score()},
        F.count("*").alias("loans"),
        F.count_if(is_rebanded).alias("loans_rebanded"),
    )
    return customers.select(
        "customer_id",
        "flat_score",
        "tiered_score",
        risk_band(F.col("flat_score")).alias("flat_category"),
        risk_band(F.col("tiered_score")).alias("tiered_category"),
        "loans",
        "loans_rebanded",
    )


def sweep_models(
    book: DataFrame, models: Iterable[tuple[int, ScoreModel]]
) -> DataFrame:
    """Compute the loan count, customer count and those customers' principal per model and band.

    Each batch is written as it completes, so memory and plan size don't grow with the model count.
    """
    spark = book.sparkSession
    scales = Scales.of_amounts(book)
    folder = scratch_folder(spark, "sweep")
    aggregator = SkewAwareAggregator(book, "customer_id")
    create_local_df(spark, [], _SWEEP_SCHEMA).write.parquet(folder)
    for model_batch in batch_models(models):
        zeros = [
            (model_id, band, 0, 0, 0.0) for model_id in model_batch for band in BANDS
        ]
        counts = _count_by_band(aggregator, model_batch, scales)
        bands = counts.unionByName(
            create_local_df(spark, zeros, _SWEEP_SCHEMA)
        ).groupBy(_MODEL_BAND_KEYS)
        bands.agg(
            *sum_columns(["loans", "customers", "customer_amount"])
        ).write.parquet(folder, "append")
    return spark.read.schema(_SWEEP_SCHEMA).parquet(folder)


def _count_by_band(
    aggregator: SkewAwareAggregator, models: Mapping[int, ScoreModel], scales: Scales
) -> DataFrame:
    scores = {f"score_{i}": model.score() for i, model in enumerate(models.values())}
    bands = [
        F.struct(F.lit(model_id).cast("bigint"), risk_band(F.col(name)))
        for model_id, name in zip(models, scores)
    ]
    exploded_bands = F.inline(F.array(*bands)).alias(*_MODEL_BAND_KEYS)
    loans = (
        aggregator.rows.withColumns(scores)
        .select(exploded_bands)
        .groupBy(_MODEL_BAND_KEYS)
    )
    amount = F.sum("loan_amount").alias("customer_amount")
    customers = (
        aggregate_customer_scores(
            aggregator.rows, scores, amount, scales=scales, portions=aggregator
        )
        .select("customer_amount", exploded_bands)
        .groupBy(_MODEL_BAND_KEYS)
        .agg(F.count("*").alias("customers"), *sum_columns(["customer_amount"]))
    )
    return loans.agg(F.count("*").alias("loans")).unionByName(
        customers, allowMissingColumns=True
    )


def shock_rates(
    book: DataFrame, shocks: Sequence[int] = (-1, 1, 2, 3), model: ScoreModel = TIERED
) -> DataFrame:
    """Compute customer band migration and monthly payments per rate shock (percentage points)."""
    rates = [F.col("interest_rate") + shock for shock in shocks]
    customers = aggregate_customer_scores(
        book,
        {
            "before": model.score(),
            **{f"score_{i}": model.score(r) for i, r in enumerate(rates)},
        },
        F.sum(monthly_payment()).alias("monthly_before"),
        *(
            F.sum(monthly_payment(rate)).alias(f"monthly_{i}")
            for i, rate in enumerate(rates)
        ),
    )

    def build_shock_struct(i: int, shock: int) -> Column:
        return F.struct(
            F.lit(shock).cast("bigint").alias("shock"),
            risk_band(F.col(f"score_{i}")).alias("to_category"),
            F.col(f"monthly_{i}").alias("monthly_after"),
        )

    return (
        customers.select(
            risk_band(F.col("before")).alias("from_category"),
            "monthly_before",
            F.inline(
                F.array(
                    *(build_shock_struct(i, shock) for i, shock in enumerate(shocks))
                )
            ),
        )
        .groupBy("shock", "from_category", "to_category")
        .agg(
            F.count("*").alias("customers"),
            *sum_columns(["monthly_before", "monthly_after"]),
        )
    )


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-customer impact of replacing the flat score model with the tiered one."""
    return compare_models(read_book(spark, data_dir))


def score_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of loans and customers by risk category for each candidate model."""
    models = iter_valid_models(read_table(spark, data_dir, "score_models"))
    return sweep_models(read_book(spark, data_dir), models)


def rate_shock_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test the loan book by shifting rates by -1, +1, +2 and +3 percentage points."""
    return shock_rates(read_book(spark, data_dir))
