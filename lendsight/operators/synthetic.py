"""Synthetic loan tables of any size.

Every value is derived from the seed and the loan or customer ID, so generation needs no shuffle
and is deterministic regardless of partitioning.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.draws import uniform, uniform_integer
from lendsight.sources.tables import create_local_df

_PROFILE_SCHEMA = (
    "profile string, probability double, min_loan double, max_loan double, "
    "min_interest double, max_interest double"
)


class BorrowerProfile(NamedTuple):
    """A borrower segment with its share of customers and its loan amount and interest ranges."""

    name: str
    probability: float
    min_loan: float
    max_loan: float
    min_interest: float
    max_interest: float


@dataclass(frozen=True)
class LoanGenerator:
    """Generates a synthetic loan table with ``loans`` rows."""

    loans: int
    seed: int = 0
    # Defaults for borrower profiles, terms, dates, customers and the share of invalid amounts.
    profiles: tuple[BorrowerProfile, ...] = (
        BorrowerProfile("Low Risk", 0.3, 1_000.0, 20_000.0, 3.0, 6.0),
        BorrowerProfile("Medium Risk", 0.4, 5_000.0, 35_000.0, 5.5, 10.0),
        BorrowerProfile("High Risk", 0.3, 10_000.0, 50_000.0, 9.0, 15.0),
    )
    terms: tuple[int, ...] = (12, 24, 36, 48, 60, 72, 84, 96, 120)
    first_day: date = date(2022, 1, 1)
    last_day: date = date(2025, 3, 1)
    first_customer: int = 1001
    loans_per_customer: float = 2.5
    bad_amount_share: float = 0.02

    def __post_init__(self) -> None:
        if self.loans < 0:
            raise ValueError("the number of loans cannot be negative")
        if len({profile.name for profile in self.profiles}) < len(self.profiles):
            raise ValueError("profile names must differ")
        if not math.isclose(sum(profile.probability for profile in self.profiles), 1):
            raise ValueError("profile probabilities must add up to 1")

    @property
    def last_customer(self) -> int:
        """The highest customer ID that can be generated."""
        return self.first_customer + math.ceil(self.loans / self.loans_per_customer) - 1

    def customers(self, spark: SparkSession) -> DataFrame:
        """Return every possible customer with their borrower profile."""
        return spark.range(self.first_customer, self.last_customer + 1).select(
            F.col("id").cast("string").alias("customer_id"),
            self._profile_of(F.col("id")).alias("profile"),
        )

    def generate(self, spark: SparkSession) -> DataFrame:
        """Generate the six loan columns, plus the profile and ranges each loan was sampled from."""
        customer_id = uniform_integer(
            self._draw("customer"), self.first_customer, self.last_customer
        )
        sign = F.when(self._draw("bad amount") < self.bad_amount_share, -1).otherwise(1)
        term_index = uniform_integer(self._draw("term"), 0, len(self.terms) - 1).cast(
            "int"
        )
        day_offset = uniform_integer(
            self._draw("day"), 0, (self.last_day - self.first_day).days
        )
        return (
            spark.range(1, self.loans + 1)
            .withColumn("customer_id", customer_id)
            .withColumn("profile", self._profile_of(F.col("customer_id")))
            .join(
                F.broadcast(create_local_df(spark, self.profiles, _PROFILE_SCHEMA)),
                "profile",
            )
            .withColumns(
                {
                    "loan_id": F.col("id").cast("string"),
                    "customer_id": F.col("customer_id").cast("string"),
                    "loan_amount": sign
                    * self._hundredths("amount", "min_loan", "max_loan"),
                    "interest_rate": self._hundredths(
                        "rate", "min_interest", "max_interest"
                    ),
                    "loan_term": F.get(F.lit(list(self.terms)), term_index).cast(
                        "bigint"
                    ),
                    "issue_date": F.date_add(
                        F.lit(self.first_day), day_offset.cast("int")
                    ).cast("string"),
                }
            )
            .drop("id", "probability")
        )

    def _draw(self, purpose: str) -> Column:
        return uniform(self.seed, purpose, F.col("id"))

    def _hundredths(self, purpose: str, min_col: str, max_col: str) -> Column:
        bounds = F.rint(F.col(min_col) * 100), F.rint(F.col(max_col) * 100)
        return uniform_integer(self._draw(purpose), *bounds) / 100

    def _profile_of(self, customer_id: Column) -> Column:
        sample = uniform(self.seed, "profile", customer_id)
        cutoffs = accumulate(profile.probability for profile in self.profiles[:-1])
        cases = [
            F.when(sample < cutoff, profile.name)
            for profile, cutoff in zip(self.profiles, cutoffs)
        ]
        return F.coalesce(*cases, F.lit(self.profiles[-1].name))
