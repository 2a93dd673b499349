"""Simulate the portfolio's default loss distribution under a one-factor model of the economy."""

import json
import math
from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.draws import random_bits, uniform
from lendsight.operators.rollup import (
    SCALED_SUMS,
    compute_partial_sums,
    finalise_customer_sums,
    sum_columns,
    with_contributions,
)
from lendsight.risk.backtest import read_labelled
from lendsight.session import pinned
from lendsight.sources.tables import create_local_df

_CATEGORY = "overall_risk_category"
_OUTCOME_COLUMNS = ("labelled", "defaulted")


def compute_conditional_default_rates(
    rate: float, num_scenarios: int, correlation: float
) -> list[float]:
    """Return conditional default rates in equally likely scenarios, best first (Vasicek, 2002)."""
    if rate in (0, 1):
        return [float(rate)] * num_scenarios
    normal = NormalDist()
    residual_std = math.sqrt(1 - correlation)
    systematic_factors = (
        normal.inv_cdf((i + 0.5) / num_scenarios) for i in range(num_scenarios)
    )
    shifts = (math.sqrt(correlation) * factor for factor in systematic_factors)
    return [
        normal.cdf((normal.inv_cdf(rate) + shift) / residual_std) for shift in shifts
    ]


def simulate_losses(
    loans: DataFrame,
    num_scenarios: int = 1000,
    correlation: float = 0.15,
    seed: int = 0,
) -> DataFrame:
    """Simulate losses, one row per scenario, from scored loans whose ``defaulted`` is 0, 1 or null.

    A customer defaults on their full exposure, at their category's observed rate conditioned on
    the scenario. ``tail_share`` is the share of scenarios with at least this loss, so the loss is
    the value at risk at that level. ``tail_loss`` is their mean loss (the expected shortfall).
    """
    if num_scenarios < 1 or not 0 <= correlation < 1:
        raise ValueError("expected at least one scenario and a correlation in [0, 1)")
    is_labelled = F.col("defaulted").isNotNull()
    contributions = with_contributions(loans).withColumn(
        "labelled", is_labelled.cast("int")
    )
    partial_sums = pinned(
        compute_partial_sums(
            contributions, ["total_loans", *SCALED_SUMS, *_OUTCOME_COLUMNS]
        )
    )
    customers = finalise_customer_sums(partial_sums, *sum_columns(_OUTCOME_COLUMNS))
    totals = customers.groupBy(_CATEGORY).agg(
        *sum_columns(["total_loans", *_OUTCOME_COLUMNS])
    )
    categories = sorted(totals.collect())
    rates = {
        category: compute_conditional_default_rates(
            labelled and defaulted / labelled, num_scenarios, correlation
        )
        for category, _, labelled, defaulted in categories
    }
    expected_losses = [
        (i + 1, math.fsum(total * rates[name][i] for name, total, *_ in categories))
        for i in range(num_scenarios)
    ]

    # An unpartitioned window is safe here: there is only one row per scenario.
    by_loss_desc = Window.orderBy(F.desc("loss"))
    return (
        create_local_df(
            loans.sparkSession, expected_losses, "scenario bigint, expected_loss double"
        )
        .join(_simulate_defaults(customers, rates, seed), "scenario", "left")
        .fillna(0, ["defaults", "loss"])
        .withColumn("tail_share", F.cume_dist().over(by_loss_desc))
        .withColumn("tail_loss", F.avg("loss").over(by_loss_desc))
    )


def _simulate_defaults(
    customers: DataFrame, rates: Mapping[str, list[float]], seed: int
) -> DataFrame:
    """Sample and sum defaults in a single codegen stage, shuffling only per-scenario totals."""
    rates_by_category = F.from_json(
        F.lit(json.dumps(rates)), "map<string, array<double>>"
    )
    scenario_rates = F.posexplode(rates_by_category[F.col(_CATEGORY)]).alias(
        "number", "rate"
    )
    draw = uniform(seed, "default", F.col("luck").bitwiseXOR(F.col("number")))
    return (
        customers.withColumn(
            "luck", random_bits(seed, "customer", F.col("customer_id"))
        )
        .select("luck", "total_loans", scenario_rates)
        .filter(draw < F.col("rate"))
        .groupBy((F.col("number") + 1).cast("bigint").alias("scenario"))
        .agg(F.count("*").alias("defaults"), F.sum("total_loans").alias("loss"))
    )


def portfolio_loss_distribution(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Report default losses, value at risk and expected shortfall for 1,000 economic scenarios."""
    return simulate_losses(read_labelled(spark, data_dir, "left"), seed=seed)
