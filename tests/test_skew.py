"""Test that the skew helpers match standard joins and windows while balancing partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendsight.operators.ordering import OrderedRows, rank_descending
from lendsight.operators.skew import hot_key_test, sharded_skew_join, salted_lookup_join
from tests.support import assert_same_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with half its rows on key 0 and ``mark`` null across entire slices."""
    return spark.range(num_rows).select(
        "id",
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id") % (num_rows // 4))
        .alias("key"),
        (F.col("id") * 7 % 13).alias("value"),
        F.when(F.col("id") % 401 == 200, F.col("id")).alias("mark"),
    )


def largest_partition_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_only_frequent_keys_are_hot(spark):
    df = make_skewed_df(spark, 100_000)
    assert hot_key_test(df, "id") is None
    assert df.where(hot_key_test(df, "key")).select("key").distinct().collect() == [
        (0,)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, how):
    fact_df = make_skewed_df(spark, 900).withColumn(
        "key", F.when(F.col("id") % 5 > 0, F.col("key"))
    )
    dim_df = spark.range(0, 200, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("x")
    )
    assert_same_rows(
        salted_lookup_join(fact_df, dim_df, "key", how),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_windows_match_standard_windows(spark, group):
    df = make_skewed_df(spark, 1200)
    if group:
        ordered = OrderedRows.per_key(df, "key", ["id"])
    else:
        ordered = OrderedRows.overall(df, ["id"])
    actual = (
        ordered.with_running_sums({"sum": F.col("value"), "number": F.lit(1)})
        .with_previous("previous", F.col("mark"))
        .with_next("next", F.col("mark"))
    )
    window = Window.partitionBy(*group).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.sum("value").over(window).alias("sum"),
        F.row_number().over(window).alias("number"),
        F.last("mark", True).over(preceding_window).alias("previous"),
        F.first("mark", True).over(following_window).alias("next"),
    )
    assert_same_rows(actual.rows.select(expected_df.columns), expected_df)


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_skewed_df(spark, 100_000).repartition(8, "id")
    numbered = OrderedRows.per_key(df, "key", ["id"]).with_running_sums(
        {"number": F.lit(1)}
    )
    assert largest_partition_share(numbered.rows) < 0.2
    assert (
        largest_partition_share(
            salted_lookup_join(df, df.groupBy("key").count(), "key")
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_if_large")
def test_sharded_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df = make_skewed_df(spark, 400).select("key", "id")
    right_df = make_skewed_df(spark, 300).select("key", "value", "mark")
    joined_df = sharded_skew_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_tied_values_get_same_rank(spark):
    df = make_skewed_df(spark, 500).select("value", "id")
    descending_window = Window.orderBy(F.desc("value"))
    expected_df = df.select(
        "*", F.rank().over(descending_window), F.sum("value").over(descending_window)
    )
    assert_same_rows(rank_descending(df, "value"), expected_df)
