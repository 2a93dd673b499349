"""Effective interest rates (APR) per loan and internal rates of return (IRR) per customer.

Simple interest is charged on the full principal for the full term even though the principal is
repaid monthly, so the effective rate is between one and two times the quoted rate.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.operators.rollup import sum_columns
from lendsight.operators.scoring import read_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned

# The initial guess is within 8%, and Newton's method converges quadratically.
_NEWTON_STEPS = 3

# A pool usually converges in five steps. In the worst case, the initial guess is too low by a
# factor of 2**64 and each step only doubles it.
_MAX_POOLED_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-10

# When rate * term is below this, use a series expansion to avoid catastrophic cancellation.
_SERIES_EXPANSION_THRESHOLD = 1e-4

# Customers with more than this many distinct terms, each longer than this many months, use the
# distributed solver. All other customers have at most twice this many pools, which fit in one row.
POOLS_PER_ROW = 10_000


def _filter_yield_eligible(book: DataFrame) -> DataFrame:
    return book.filter((F.col("loan_term") > 0) & (F.col("interest_rate") >= 0))


def with_apr(book: DataFrame) -> DataFrame:
    """Add ``apr``: twelve times the monthly rate that discounts the payments to the principal.

    Solves for ``markup``, the ratio of that rate to the quoted rate. Newton's method needs a fixed
    number of steps here, so they are unrolled into column expressions and run in generated code.
    """
    term = F.col("loan_term").cast("double")
    quoted_rate = F.col("interest_rate") / 1200
    initial_guess = 1 + (term - 1) / (term + 1) / (1 + quoted_rate * term)
    df = _filter_yield_eligible(book).withColumn("markup", initial_guess)
    for _ in range(_NEWTON_STEPS):
        rate = F.col("markup") * quoted_rate
        df = df.withColumn("discount", -F.expm1(-term * F.log1p(rate)))
        df = df.withColumn("markup", _refine_markup(quoted_rate, term))
    apr = F.col("interest_rate") * F.greatest("markup", F.lit(1.0))
    return df.withColumn("apr", apr).drop("markup", "discount")


def _refine_markup(quoted_rate: Column, term: Column) -> Column:
    """Apply one Newton step towards the markup whose annuity payment equals the actual payment.

    ``discount`` is the fraction of the final payment lost to discounting at the current markup.
    """
    markup = F.col("markup")
    discount = F.col("discount")
    rate = markup * quoted_rate
    residual = rate / discount - 1 / term - quoted_rate
    slope = (1 - term * (1 - discount) * (rate / (1 + rate)) / discount) / discount
    avg_balance_ratio = (term + 1) / term * (0.5 + (term - 1) * rate / (12 + 6 * rate))
    return (
        F.when(term == 1, 1.0)
        .when(rate * term < _SERIES_EXPANSION_THRESHOLD, 1 / avg_balance_ratio)
        .otherwise(markup - residual / slope / quoted_rate)
    )


def _newton_terms(where: Callable, expm1: Callable, log1p: Callable) -> Callable:
    """Build a function that returns a pool's contribution to a Newton step's residual and slope.

    Works on NumPy arrays or Spark columns, depending on the operations passed in.
    """

    def compute_terms(term, share, quoted_rate, rate):
        use_series = rate * term < _SERIES_EXPANSION_THRESHOLD
        discount = -expm1(-term * log1p(rate))
        annuity = discount / rate
        implied_quote = where(
            use_series,
            rate * (term + 1) / term * (0.5 + (term - 1) * rate / (12 + 6 * rate)),
            1 / annuity - 1 / term,
        )
        sensitivity = where(
            use_series,
            rate * term * (term + 1) / 2,
            annuity - term * (1 - discount) / (1 + rate),
        )
        return (
            share * annuity * (quoted_rate - implied_quote),
            share * (1 / term + quoted_rate) * sensitivity,
        )

    return compute_terms


def _solve_in_arrow_batches(pools: DataFrame, max_steps: int) -> DataFrame:
    """Collect each customer's pools into one row and solve for yields in a vectorised Arrow UDF."""
    newton_terms = _newton_terms(np.where, np.expm1, np.log1p)

    def solve_monthly_yield(pool_lists: pa.Array) -> pa.Array:
        customer_idx = np.repeat(
            np.arange(len(pool_lists)), pool_lists.value_lengths().to_numpy()
        )
        term, amount, quoted_rate = (
            field.to_numpy() for field in pool_lists.flatten().flatten()
        )

        def group_sum(values: np.ndarray) -> np.ndarray:
            return np.bincount(customer_idx, values, len(pool_lists))

        with np.errstate(all="ignore"):
            share = amount / group_sum(amount)[customer_idx]
            payment = share * (1 / term + quoted_rate)
            # Present value is convex and decreasing, so Newton steps from below never overshoot.
            # The step from zero and the yield of the first month's payment are both lower bounds.
            first_step = group_sum(share * quoted_rate * term) / group_sum(
                payment * term * (term + 1) / 2
            )
            rate = np.where(
                first_step == 0, 0.0, np.fmax(first_step, group_sum(payment) - 1)
            )
            for _ in range(max_steps):
                residual, slope = map(
                    group_sum,
                    newton_terms(term, share, quoted_rate, rate[customer_idx]),
                )
                relative_step = np.where(rate > 0, residual / slope, 0.0)
                rate *= 1 + relative_step
                if not (np.abs(relative_step) > _CONVERGENCE_TOLERANCE).any():
                    return pa.array(rate)
        raise ArithmeticError(f"a yield did not settle in {max_steps} steps")

    collected_pools = F.collect_list(F.struct("term", "total_loans", "quoted"))
    rate = F.arrow_udf(solve_monthly_yield, "double")(collected_pools)
    return pools.groupBy("customer_id").agg(
        *sum_columns(["loans", "total_loans"]), rate.alias("rate")
    )


def _solve_distributed(pools: DataFrame, max_steps: int) -> DataFrame:
    """Solve for yields using map-side aggregation, with one pass over the pools per Newton step."""
    newton_terms = _newton_terms(
        lambda cond, a, b: F.when(cond, a).otherwise(b), F.expm1, F.log1p
    )
    term, amount, quoted_rate, rate = map(
        F.col, ("term", "total_loans", "quoted", "rate")
    )
    payment = amount * (1 / term + quoted_rate)
    first_step = F.try_divide(
        F.sum(amount * quoted_rate * term), F.sum(payment * term * (term + 1) / 2)
    )
    initial_rate = F.when(
        first_step > 0, F.greatest(first_step, F.sum(payment) / F.sum(amount) - 1)
    )
    agg_exprs = [*sum_columns(["loans", "total_loans"]), F.count("*").alias("pools")]
    estimates = pinned(
        pools.groupBy("customer_id").agg(
            *agg_exprs, initial_rate.otherwise(0.0).alias("rate")
        )
    )

    step_terms = newton_terms(
        term, amount / F.col("principal"), quoted_rate, F.when(rate > 0, rate)
    )
    relative_step = F.coalesce(F.try_divide(*map(F.sum, step_terms)), F.lit(0.0))
    step_exprs = (F.max(rate) * (1 + relative_step)).alias("rate"), F.abs(
        relative_step
    ).alias("growth")
    for _ in range(max_steps):
        current_rates = estimates.select(
            "customer_id", amount.alias("principal"), "pools", "rate"
        )
        joined = salted_lookup_join(pools, current_rates, "customer_id", sizes="pools")
        estimates = pinned(joined.groupBy("customer_id").agg(*agg_exprs, *step_exprs))
        if estimates.filter(
            F.nanvl("growth", F.lit(0.0)) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            return estimates.drop("pools", "growth")
    raise ArithmeticError(f"a yield did not settle in {max_steps} steps")


def solve_customer_yields(
    book: DataFrame, max_steps: int = _MAX_POOLED_STEPS
) -> DataFrame:
    """Compute the internal rate of return of each customer's combined loans, in percent per year.

    Loans with the same term add up to a single annuity, so the solver sees one pool per term.
    Fails if a yield has not converged after ``max_steps`` iterations.
    """
    loans = _filter_yield_eligible(book)
    amount = F.col("loan_amount")
    # Cap the weighted average at the maximum rate to guard against overflow.
    avg_rate = F.least(
        F.sum(amount * F.col("interest_rate")) / F.sum(amount), F.max("interest_rate")
    )
    pools = loans.groupBy(
        "customer_id", F.col("loan_term").cast("double").alias("term")
    ).agg(
        F.count("*").alias("loans"),
        F.sum(amount).alias("total_loans"),
        (avg_rate / 1200).alias("quoted"),
    )
    long_term_groups = loans.filter(F.col("loan_term") > POOLS_PER_ROW).groupBy(
        "customer_id"
    )
    term_counts = long_term_groups.agg(F.count_distinct("loan_term").alias("terms"))
    hot_keys = pinned(term_counts.filter(F.col("terms") > POOLS_PER_ROW))
    if hot_keys.isEmpty():
        yields = _solve_in_arrow_batches(pools, max_steps)
    else:
        regular_pools = salted_lookup_join(
            pools, hot_keys, "customer_id", "left_anti", sizes="terms"
        )
        skewed_pools = salted_lookup_join(
            pools, hot_keys, "customer_id", "left_semi", sizes="terms"
        )
        yields = _solve_in_arrow_batches(regular_pools, max_steps)
        yields = yields.unionByName(_solve_distributed(pinned(skewed_pools), max_steps))
    return yields.withColumn("annual_yield", 1200 * F.col("rate")).drop("rate")


def effective_annual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's annual percentage rate (APR) alongside its quoted rate."""
    loans_with_apr = with_apr(read_book(spark, data_dir))
    return loans_with_apr.select(
        "loan_id", "loan_amount", "interest_rate", "loan_term", "apr"
    )


def customer_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual yield of each customer's pooled loans, for comparison with their risk."""
    return solve_customer_yields(read_book(spark, data_dir))
