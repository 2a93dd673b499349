"""Connected components of customers linked by shared or transferred loans, who may default together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.operators.components import union_find
from lendsight.operators.rollup import (
    SCALED_SUMS,
    compute_partial_sums,
    with_contributions,
)
from lendsight.operators.scoring import build_scored_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import pinned
from lendsight.sources.tables import read_table


def find_connected_customers(holdings: DataFrame) -> DataFrame:
    """Map each ``customer_id`` that shares a ``loan_id`` to ``group_id``, its component's minimum ID.

    Each customer on a loan is linked only to that loan's minimum customer ID, so a loan shared by
    thousands of customers produces one edge per customer. Null and empty IDs are ignored.
    """
    customer_id = F.col("customer_id")
    valid_holdings = holdings.filter((F.col("loan_id") != "") & (customer_id != ""))
    id_bounds = F.min(customer_id).alias("first"), F.max(customer_id).alias("last")
    per_loan = valid_holdings.groupBy("loan_id").agg(
        *id_bounds, F.count("*").alias("rows")
    )
    shared = pinned(per_loan.filter(F.col("first") != F.col("last")))
    edges = (
        salted_lookup_join(valid_holdings, shared, "loan_id", sizes="rows")
        .select(customer_id, "first")
        .distinct()
    )
    forest = union_find(pinned(edges.toDF("node", "other")))
    roots = forest.select(F.col("root").alias("node"), "root").distinct()
    return forest.unionByName(roots).toDF("customer_id", "group_id")


def with_group_metrics(groups: DataFrame, book: DataFrame) -> DataFrame:
    """Add each group's member count, principal and score. The last two are null if it has no loans."""
    per_customer = compute_partial_sums(
        with_contributions(book), ["total_loans", *SCALED_SUMS]
    )
    member_sums = pinned(groups.join(per_customer, "customer_id", "left"))
    scales = Scales.of(member_sums)
    total = F.sum("total_loans")
    score = scales.mean_score(scales.sum("weighted_score"), scales.sum("weight"))
    group_metrics = member_sums.groupBy("group_id").agg(
        F.count_distinct("customer_id").alias("members"),
        total.alias("group_total"),
        F.when(total.isNotNull(), score).alias("group_score"),
    )
    joined = salted_lookup_join(
        groups, pinned(group_metrics), "group_id", sizes="members"
    )
    return joined.select("customer_id", *group_metrics.columns)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers connected through loans, with their group's combined principal and score."""
    loans, changes = (
        read_table(spark, data_dir, name) for name in ("loans", "loan_changes")
    )
    holdings = loans.union(changes.select(loans.columns))
    return with_group_metrics(
        find_connected_customers(holdings), build_scored_book(loans)
    )
