"""The credit risk score, its built-in parameter sets and its three risk bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight.functions.numbers import clamp, integer_divide

# Score range, band names and minimum scores for the low- and medium-risk bands.
MIN_SCORE, MAX_SCORE = 300, 850
LOW_RISK, MEDIUM_RISK, HIGH_RISK = BANDS = ("Low Risk", "Medium Risk", "High Risk")
LOW_RISK_FROM, MEDIUM_RISK_FROM = 750, 650


@dataclass(frozen=True)
class ScoreModel:
    """A base score per rate tier, raised for long terms and lowered for high amounts and rates."""

    low_rate_limit: float
    mid_rate_limit: float
    base_low: float
    base_mid: float
    base_high: float
    term_divisor: float
    term_cap: float
    amount_divisor: float
    amount_cap: float
    rate_weight: float
    rate_cap: float

    def factors(self, rate: Column | None = None) -> dict[str, Column]:
        """Return the four components of a valid loan's score; ``rate`` overrides the loan's rate."""
        rate = F.col("interest_rate") if rate is None else rate
        amount = F.col("loan_amount")
        term = F.col("loan_term")
        return {
            "base_score": F.when(rate <= self.low_rate_limit, self.base_low)
            .when(rate <= self.mid_rate_limit, self.base_mid)
            .otherwise(self.base_high),
            "term_factor": F.least(F.lit(self.term_cap), term / self.term_divisor),
            "amount_factor": F.least(
                F.lit(self.amount_cap), amount / self.amount_divisor
            ),
            "rate_factor": F.least(F.lit(self.rate_cap), rate * self.rate_weight),
        }

    def score(self, rate: Column | None = None) -> Column:
        """Compute a valid loan's score; lower is riskier.

        The sum is truncated, so reordering its terms can change a score by one point.
        """
        base, term_factor, amount_factor, rate_factor = self.factors(rate).values()
        return clamp(
            base + term_factor - amount_factor - rate_factor, MIN_SCORE, MAX_SCORE
        ).cast("bigint")


# Parameters of the current model.
TIERED = ScoreModel(
    low_rate_limit=6.0,
    mid_rate_limit=10.0,
    base_low=780.0,
    base_mid=700.0,
    base_high=600.0,
    term_divisor=3.0,
    term_cap=30.0,
    amount_divisor=2000.0,
    amount_cap=50.0,
    rate_weight=12.0,
    rate_cap=150.0,
)

# Parameters of the legacy model, which uses the same base score for all rates.
FLAT = ScoreModel(
    low_rate_limit=6.0,
    mid_rate_limit=10.0,
    base_low=600.0,
    base_mid=600.0,
    base_high=600.0,
    term_divisor=2.0,
    term_cap=50.0,
    amount_divisor=1000.0,
    amount_cap=100.0,
    rate_weight=10.0,
    rate_cap=100.0,
)

BUILTIN_MODELS = {"tiered": TIERED, "flat": FLAT}


def risk_band(score: Column) -> Column:
    """Map a loan or customer score to its risk band."""
    return (
        F.when(score >= LOW_RISK_FROM, LOW_RISK)
        .when(score >= MEDIUM_RISK_FROM, MEDIUM_RISK)
        .otherwise(HIGH_RISK)
    )


def apply_weight(score: Column, weight: Column) -> Column:
    """Multiply a score by a fixed-point weight without losing precision."""
    return weight * score.cast("decimal(3,0)")


def mean_score(weighted_score: Column, weight: Column) -> Column:
    """Return the truncated weighted mean from two exact sums, or 0 if the total weight is zero.

    With doubles, a single loan scoring 750 can average 749.99..., downgrading the customer's band.
    """
    # Decimal division is slow, and only the very largest customers need it.
    long_quotient = integer_divide(
        weighted_score.try_cast("bigint"), weight.try_cast("bigint")
    )
    return (
        F.when(weight == 0, 0)
        .when(weighted_score < 2**62, long_quotient)
        .otherwise(integer_divide(weighted_score, weight))
    )
