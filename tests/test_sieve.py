"""Test that a Bloom filter avoids shuffling unchanged loans when changes cannot be broadcast."""

import pytest
from pyspark.sql import functions as F

from lendsight.operators import sieve
from lendsight.operators.rollup import CUSTOMER_COLUMNS, aggregate_customers
from lendsight.plans.customer_refresh import CustomerTable
from tests.support import (
    assert_same_rows,
    make_scored_book,
    make_change,
    finished_stages,
    make_df,
    make_loan,
)


@pytest.mark.parametrize(("room_for", "most_passing"), [(5_000, 5_500), (1, 15_000)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, room_for, most_passing
):
    df = spark.range(20_000).select(F.nullif("id", F.lit(7)).alias("id"))
    bloom_filter = sieve.BloomFilter(df.filter("id % 4 = 0"), ["id"], room_for)
    candidate_rows = bloom_filter.passed(df).collect()
    assert set(range(0, 20_000, 4)) <= {row.id for row in candidate_rows}
    assert len(candidate_rows) < most_passing
    assert_same_rows(candidate_rows + bloom_filter.held_back(df).collect(), df)


def test_large_refresh_avoids_shuffling_all_loans(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sieve, "MANY_KEYS", 1)
    # Undersize the Bloom filter to force false positives among unchanged loans and customers.
    monkeypatch.setattr(sieve, "_BLOCK_WORDS", 2)
    monkeypatch.setattr(sieve, "_KEYS_PER_WORD", 10)
    loans = [make_loan(str(n), str(n % 2_000), 100.0 + n) for n in range(8_000)]
    reassigned_loans = [make_loan(str(n), f"new {n}", 50.0) for n in range(50)]
    changes = [
        make_change(n, "amend", n, row) for n, row in enumerate(reassigned_loans)
    ]
    changes += [make_change(n, "cancel", n, loans[n]) for n in range(50, 100)]
    table = CustomerTable(spark, str(tmp_path))
    table.open(make_df(spark, "loans", loans))

    with finished_stages(spark) as stages:
        report = table.refresh(make_df(spark, "loan_changes", changes)).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(loans)
    assert_same_rows(
        [row[:2] for row in report],
        [
            *((str(n), "update") for n in range(100)),
            *((row[1], "insert") for row in reassigned_loans),
        ],
    )
    expected_df = aggregate_customers(
        make_scored_book(spark, reassigned_loans + loans[100:])
    ).select(*CUSTOMER_COLUMNS)
    assert_same_rows(table.customers.read(), expected_df)
