"""Duplicate detection for loans and customers in the loan book."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.exact import Scales
from lendsight.functions.loans import customer_key, is_valid_loan
from lendsight.operators.rollup import aggregate_customers, sum_columns
from lendsight.operators.scoring import filter_valid_issue_dates, read_book
from lendsight.operators.skew import salted_lookup_join
from lendsight.schemas import LOAN_COLUMNS
from lendsight.session import pinned
from lendsight.sources.tables import read_table

_BOOKING_KEY_COLUMNS = ("customer_id", "loan_amount", "interest_rate", "loan_term")

# Target number of bookings per shard when comparing bookings with the same key and issue date.
SHARD_BOOKINGS = 1_000


def find_duplicate_ids(loans: DataFrame) -> DataFrame:
    """Return ids shared by multiple valid loans, with the principal of all but the largest loan.

    ``versions`` is the number of distinct rows: 1 means exact duplicates, more means a conflict.
    """
    amount = F.col("loan_amount")
    max_amount = F.col("largest")
    loans_with_ids = loans.filter(is_valid_loan() & (F.col("loan_id") != ""))
    duplicate_ids = (
        loans_with_ids.groupBy("loan_id")
        .agg(F.count("*").alias("copies"), F.max(amount).alias("largest"))
        .filter(F.col("copies") > 1)
    )
    versions = (
        salted_lookup_join(loans_with_ids, pinned(duplicate_ids), "loan_id")
        .groupBy(*LOAN_COLUMNS, max_amount)
        .count()
    )
    # Subtracting the maximum from the total would lose much smaller amounts to rounding error.
    sum_below_max = F.sum(
        F.when(amount < max_amount, amount * F.col("count")).otherwise(0.0)
    )
    extra_max_copies = F.sum(F.when(amount == max_amount, F.col("count"))) - 1
    return versions.groupBy("loan_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.count_distinct(customer_key()).alias("customers"),
        (sum_below_max + extra_max_copies * F.max(max_amount)).alias("excess_amount"),
    )


def find_double_bookings(loans: DataFrame, max_days: int = 3) -> DataFrame:
    """Return loan id pairs with the same customer and terms, issued at most ``max_days`` apart.

    The join key includes the issue date, so the join only produces matches and never compares a
    customer's other loans. Hot keys are salted into shards to spread them across tasks.
    """
    bookings = _get_duplicate_candidates(loans)
    join_keys = [*_BOOKING_KEY_COLUMNS, "issue_day"]
    shard_counts = bookings.groupBy(join_keys).agg(
        F.ceil(F.count("*") / SHARD_BOOKINGS).alias("shards")
    )
    # Usually empty. Materialised so Spark can broadcast it if small and split skewed joins if not.
    hot_keys = pinned(shard_counts.filter(F.col("shards") > 1))
    num_shards = F.coalesce("shards", F.lit(1))

    later = bookings.join(hot_keys, join_keys, "left").select(
        *join_keys, F.pmod(F.xxhash64("loan_id"), num_shards).alias("shard"), "loan_id"
    )
    earlier = (
        bookings.withColumn(
            "days_apart", F.explode(F.sequence(F.lit(0), F.lit(max_days)))
        )
        .withColumn("issue_day", F.date_add("issue_day", "days_apart"))
        .join(hot_keys, join_keys, "left")
        .select(
            *join_keys,
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
            F.col("loan_id").alias("other_id"),
            "days_apart",
        )
    )
    is_canonical_order = (F.col("days_apart") > 0) | (
        F.col("other_id") < F.col("loan_id")
    )
    return (
        # A broadcast join would generate all pairs for a hot key in the single task that reads it.
        later.join(earlier.hint("merge"), [*join_keys, "shard"])
        .filter((F.col("loan_id") != F.col("other_id")) & is_canonical_order)
        .groupBy(
            F.least("loan_id", "other_id").alias("loan_id_a"),
            F.greatest("loan_id", "other_id").alias("loan_id_b"),
        )
        .agg(F.min("days_apart").cast("bigint").alias("days_apart"))
    )


def find_booking_chains(loans: DataFrame, max_days: int = 3) -> DataFrame:
    """Group suspected double bookings into chains for review.

    A chain is a run of bookings with the same key, no gap over ``max_days`` and at least two ids.
    Unlike the pairs from ``find_double_bookings``, the output cannot grow quadratically.
    ``excess_amount`` is the principal of all bookings but one.
    """
    daily_bookings = (
        _get_duplicate_candidates(loans)
        .groupBy(*_BOOKING_KEY_COLUMNS, "issue_day")
        .agg(
            F.count("*").alias("bookings"),
            F.min("loan_id").alias("lowest_id"),
            F.max("loan_id").alias("highest_id"),
        )
    )
    date_window = Window.partitionBy(*_BOOKING_KEY_COLUMNS).orderBy("issue_day")
    gap_days = F.datediff("issue_day", F.lag("issue_day").over(date_window))
    return (
        daily_bookings.withColumn("is_break", gap_days > max_days)
        .withColumn("chain", F.count_if("is_break").over(date_window))
        .groupBy(*_BOOKING_KEY_COLUMNS, "chain")
        .agg(
            F.min("issue_day").alias("first_day"),
            F.max("issue_day").alias("last_day"),
            F.min("lowest_id").alias("lowest_id"),
            F.max("highest_id").alias("highest_id"),
            F.sum("bookings").alias("bookings"),
            ((F.sum("bookings") - 1) * F.col("loan_amount")).alias("excess_amount"),
        )
        .filter(F.col("lowest_id") != F.col("highest_id"))
        .drop("chain")
    )


def _get_duplicate_candidates(loans: DataFrame) -> DataFrame:
    """Return distinct bookings that have a valid issue date and a repeated booking key hash.

    Most booking keys occur only once, so this filters out the vast majority of rows.
    """
    loans_with_ids = loans.filter(
        is_valid_loan() & (F.col("loan_id") != "") & (F.col("customer_id") != "")
    )
    hashed = loans_with_ids.withColumn("terms", F.xxhash64(*_BOOKING_KEY_COLUMNS))
    duplicate_hashes = pinned(
        hashed.groupBy("terms").count().filter(F.col("count") > 1).select("terms")
    )
    candidates = filter_valid_issue_dates(
        salted_lookup_join(hashed, duplicate_hashes, "terms", "left_semi")
    )
    return pinned(
        candidates.select("loan_id", *_BOOKING_KEY_COLUMNS, "issue_day").distinct()
    )


def find_id_variants(book: DataFrame) -> DataFrame:
    """Return customers with multiple id variants, with totals and scores merged across variants.

    Ids are variants of each other if they differ only in padding, leading zeros or letter case.
    """
    normalised_id = F.lower(F.ltrim(F.trim("customer_id"), F.lit("0")))
    most_loans_first = F.struct(-F.col("loans"), "customer_id")
    scales = Scales.of_amounts(book)
    score = scales.mean_score(scales.resum("weighted_score"), scales.resum("weight"))
    return (
        aggregate_customers(book, scales)
        .groupBy(normalised_id.alias("normal_id"))
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("customer_id", most_loans_first).alias("main_id"),
            *sum_columns(["loans", "total_loans"]),
            score.alias("merged_score"),
        )
        .filter((F.col("normal_id") != "") & (F.col("spellings") > 1))
    )


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate loan ids and the amount by which they overstate customer totals."""
    return find_duplicate_ids(read_table(spark, data_dir, "loans"))


def double_booked_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of different loan ids that appear to be the same loan booked twice."""
    return find_double_bookings(read_table(spark, data_dir, "loans"))


def double_booking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan that appears to be booked repeatedly, with the excess principal."""
    return find_booking_chains(read_table(spark, data_dir, "loans"))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose exposure is split across multiple variants of their id."""
    return find_id_variants(read_book(spark, data_dir))
