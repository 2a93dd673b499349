from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendsight.session import (
    CHECKPOINT_DIR_KEY,
    default_settings,
    pinned,
    scratch_folder,
    scratch_scope,
)
from lendsight.sources.batches import NUM_BUCKETS_KEY, BatchTable, KeyedTable
from lendsight.sources.catalog import open_table, replace_table
from lendsight.sources.files import exists, replacing
from lendsight.sources.tables import create_local_df
from tests.support import assert_same_rows, get_file_mtimes

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, KEY_VALUE_SCHEMA)


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("stop")
    )
    return spark.range(100).withColumn("id", fail_on_last_row)


def test_failed_replace_preserves_existing_table(spark):
    replace_table(spark.range(3), "storage.numbers")
    with pytest.raises(Exception, match="stop"):
        replace_table(make_failing_df(spark), "storage.numbers")
    assert_same_rows(spark.table("storage.numbers"), spark.range(3))

    replace_table(spark.range(5, 7), "storage.numbers")
    assert_same_rows(spark.table("storage.numbers"), spark.range(5, 7))


def test_replace_table_rejects_schema_mismatch_and_invalid_name(spark, pairs):
    replace_table(spark.range(3), "unrelated")
    with pytest.raises(ValueError, match="other columns"):
        replace_table(pairs(), "unrelated")
    with pytest.raises(ValueError, match="table name"):
        replace_table(pairs(), "a`; DROP TABLE b")


def test_open_table_recovers_dropped_table_at_last_committed_version(spark):
    for num_rows in range(1, 4):
        replace_table(spark.range(num_rows), "Lasting.Numbers")
    with pytest.raises(Exception, match="stop"):
        replace_table(make_failing_df(spark), "lasting.numbers")
    spark.sql("DROP TABLE lasting.numbers")
    assert_same_rows(open_table(spark, "lasting.numbers"), spark.range(3))
    assert spark.sql("SELECT * FROM lasting.numbers").count() == 3


def test_overwrites_only_previous_output_of_same_kind(spark, tmp_path):
    def write(df, path, kind="numbers"):
        with replacing(df, str(path), kind) as writer:
            writer.parquet(str(path))

    notes_file = tmp_path / "notes.txt"
    unrelated_dir = tmp_path / "foreign [1]"
    output_dir = tmp_path / "out"
    notes_file.write_text("keep me")
    spark.range(1).write.parquet(str(unrelated_dir))
    write(spark.range(5), output_dir)
    with pytest.raises(Exception, match="stop"):
        write(make_failing_df(spark), output_dir)
    write(spark.range(2), output_dir)

    initial_mtimes = get_file_mtimes(tmp_path)
    for path, kind in [
        (tmp_path, "numbers"),
        (notes_file, "numbers"),
        (unrelated_dir, "numbers"),
        (output_dir, "other"),
    ]:
        with pytest.raises(FileExistsError, match="something other"):
            write(spark.range(1), path, kind)
    with pytest.raises(FileExistsError, match="overlaps"):
        write(spark.read.parquet(str(output_dir)), output_dir)
    assert (
        get_file_mtimes(tmp_path) == initial_mtimes
        and spark.read.parquet(str(output_dir)).count() == 2
    )


def test_append_is_idempotent_and_read_skips_uncommitted_batches(
    spark, tmp_path, pairs
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_same_rows(table.read(), [])
    for batch_id in (0, 1, 1, 2):
        table.append(pairs(("a", batch_id)), batch_id)
    (tmp_path / "_batches" / "batch=2" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(before=1), [("a", 0)])


def test_only_latest_batch_can_be_replayed(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    with pytest.raises(ValueError, match="already beyond batch 0"):
        table.append(pairs(), 0)


def test_upsert_replaces_all_rows_for_key_without_rewriting_files(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", key_repeats=True)
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)]
    table.replace(pairs(*initial_rows))
    initial_mtimes = get_file_mtimes(tmp_path)

    table.upsert(
        pairs(("a", 6), ("b", 0), ("d", 7), ("d", 8)), 0, delete_if=F.col("value") == 0
    )
    table.upsert(pairs(("a", 0), ("b", 9)), 1, delete_if=F.col("value") == 0)

    unchanged_rows = initial_rows[3:]
    assert_same_rows(table.read(), [*unchanged_rows, ("b", 9), ("d", 7), ("d", 8)])
    assert_same_rows(
        table.read(before=1), [*unchanged_rows, ("a", 6), ("d", 7), ("d", 8)]
    )
    assert_same_rows(table.read(before=0), initial_rows)
    lookup_df = pairs(("a", 0), ("b", 0), ("b", 0), ("c", 0)).select("key")
    assert_same_rows(table.read(matching=lookup_df), [("b", 9), ("c", 4), ("c", 4)])
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_compaction_supersedes_old_batches_but_allows_replay(
    spark, tmp_path, pairs, configure
):
    configure(NUM_BUCKETS_KEY, "1")
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", compact_after=2)
    for batch_id in (0, 1, 2, 3, 3):
        table.upsert(pairs(("latest", batch_id), (str(batch_id), batch_id)), batch_id)

    assert_same_rows(table.read(), [("latest", 3), *((str(n), n) for n in range(4))])
    assert_same_rows(
        table.read(before=3), [("latest", 2), *((str(n), n) for n in range(3))]
    )
    assert all("compacted=3" in path for path in table.read().inputFiles())
    assert [Path(folder).parent.name for folder in table.superseded()] == [
        "batch=0",
        "batch=1",
    ]
    assert table.next_batch() == 4

    for batch_id in (4, 5):
        table.upsert(pairs(), batch_id, instead_of=table.read(before=4))
    assert_same_rows(table.read(), [])


def test_lookups_and_compaction_prune_unrelated_buckets(
    spark, tmp_path, pairs, configure
):
    def get_buckets(paths):
        return {Path(path).parent.name for path in paths}

    configure(NUM_BUCKETS_KEY, "5")
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", compact_after=2)
    table.replace(pairs(*((str(n), n) for n in range(100))))
    configure(NUM_BUCKETS_KEY, "3")
    initial_mtimes = get_file_mtimes(tmp_path)
    for batch_id in range(3):
        table.upsert(pairs(("7", -batch_id)), batch_id)

    new_files = get_file_mtimes(tmp_path).keys() - initial_mtimes
    assert len(get_buckets(initial_mtimes)) == 5 and len(get_buckets(new_files)) == 1
    assert any("compacted=1" in str(path) for path in new_files)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    for num_copies in (1, 100):
        matched_df = table.read(matching=pairs(*[("7", 0)] * num_copies))
        assert_same_rows(matched_df, [("7", -2)])
        assert get_buckets(matched_df.inputFiles()) == get_buckets(new_files)
    assert_same_rows(table.read(), [(str(n), -2 if n == 7 else n) for n in range(100)])
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("leading_repeats", [0, 100])
def test_large_lookup_returns_all_matching_rows(
    spark, tmp_path, pairs, leading_repeats
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    stored_rows = [(str(n), n) for n in range(200)]
    table.replace(pairs(*stored_rows))
    lookup_df = pairs(*stored_rows[:1] * leading_repeats, *stored_rows[:150]).coalesce(
        1
    )
    assert_same_rows(table.read(matching=lookup_df), stored_rows[:150])


def test_scratch_data_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scoped_file = pinned(spark.range(3)).inputFiles()[0]
        assert exists(spark, scoped_file)
    unscoped_file = pinned(spark.range(3)).inputFiles()[0]
    assert not exists(spark, scoped_file)
    assert exists(spark, unscoped_file)
    assert spark.conf.get(CHECKPOINT_DIR_KEY, "") in unscoped_file


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "anything"
        )


def test_default_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
