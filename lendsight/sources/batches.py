"""Parquet tables written in numbered batches, for jobs that must recover after a restart.

Each batch is a subfolder that is committed once Spark writes its ``_SUCCESS`` marker. Reusing a
batch ID overwrites that batch, and ``read(before=n)`` returns the table state before batch ``n``,
so replaying the last batch is idempotent. A table supports one writer at a time. The subfolders
are stored under ``_batches``, so a plain Parquet reader does not pick up stale rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsight.operators.sieve import build_bloom_filter
from lendsight.operators.skew import salted_lookup_join
from lendsight.session import get_shuffle_partitions
from lendsight.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    touch_file,
    list_matching_paths,
)
from lendsight.sources.tables import create_local_df

NUM_BUCKETS_KEY = "spark.lendsight.table.buckets"

# Batch ID of a table's initial load; streaming batch IDs start at 0.
INITIAL_BATCH_ID = -1

_BATCH = "batch"
_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_BUCKET = "bucket"
_STRIPE = "_stripe"
_DELETED = "is_deleted"

# Target rows per stripe of a large bucket. Rows with the same lookup value share a stripe.
STRIPE_ROWS = 250_000
_STRIPES_PER_TASK = 5

# Up to this many lookup values are pushed down as a filter, to skip row groups and pages.
_MAX_PUSHDOWN_VALUES = 64


class _BatchFolderLayout:
    """Storage layout shared by ``BatchTable`` and ``KeyedTable``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = f"{folder}/_batches"
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([f"{_BATCH}={batch_id}"]).select(self.columns)

    def _conformed(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self._fields]
        return rows.select(*typed_cols, *extra_cols)

    def _write(
        self, rows: DataFrame, kind: str, number: int, *partition_cols: str
    ) -> None:
        if exists(self.spark, f"{self.folder}/{_BATCH}={number + 1}"):
            raise ValueError(
                f"{self.folder} is already beyond batch {number}; lost checkpoint?"
            )
        writer = rows.write.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            f"{self.folder}/{kind}={number}", "overwrite", list(partition_cols)
        )

    def _complete(self, before: float = math.inf) -> list[tuple[int, str]]:
        """Return the batch ID and kind of each committed subfolder, in write order."""
        markers = list_matching_paths(self.spark, f"{self.folder}/*=*/_SUCCESS")
        names = (marker.split("/")[-2].split("=") for marker in markers)
        return sorted(
            (int(number), kind) for kind, number in names if int(number) < before
        )

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, {_DELETED} boolean, {_BATCH} bigint"
        paths = [f"{self.folder}/{name}" for name in subfolders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class BatchTable(_BatchFolderLayout):
    """An append-only table written in batches."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch."""
        self._write(self._conformed(rows), _BATCH, batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        batches = (f"{kind}={number}" for number, kind in self._complete(before))
        return self._scan(batches).select(self.columns)


class KeyedTable(_BatchFolderLayout):
    """A merge-on-read table in which each batch replaces or deletes all rows for its keys.

    Rows are hash-bucketed and sorted on the lookup column ``by``, which defaults to the first key
    column and must never change for a key. An upsert writes only the changed keys, a lookup reads
    only the matching buckets, and each bucket is compacted independently once it has accumulated
    ``compact_after`` delta batches. The number of buckets is fixed at the first write, from
    ``NUM_BUCKETS_KEY`` or else the default parallelism. Set ``key_repeats`` if one lookup value
    can have many rows, so that joins handle skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        *key: str,
        by: str | None = None,
        key_repeats: bool = False,
        compact_after: int = 16,
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.by = by or key[0]
        self.key_repeats = key_repeats or self.key != [self.by]
        self.compact_after = compact_after

    def is_started(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._complete())

    def next_batch(self) -> int:
        """Return the next batch ID, for jobs that don't get one from a streaming query."""
        return (
            max((number for number, _ in self._complete()), default=INITIAL_BATCH_ID)
            + 1
        )

    def superseded(self) -> list[str]:
        """List folders no longer needed for reads or batch replay, for a retention job to expire."""
        last_batch_id = self.next_batch() - 1
        needed = set(chain.from_iterable(self._layers(last_batch_id).values()))
        older_commits = {
            f"{kind}={number}" for number, kind in self._complete(last_batch_id)
        }
        names = (
            name
            for name in self._bucket_folders()
            if name.split("/")[0] in older_commits
        )
        return [f"{self.folder}/{name}" for name in names if name not in needed]

    def replace(
        self, rows: DataFrame, batch_id: int = INITIAL_BATCH_ID, expected_rows: int = 0
    ) -> None:
        """Write ``rows`` as a full snapshot of the table as of the given batch.

        Given ``expected_rows``, large buckets are split by lookup value, not by input partition.
        Rows with the same value then share a file, so later sums by that value combine map-side.
        """
        flagged = self._conformed(rows, F.lit(False).alias(_DELETED))
        self._store(flagged, _SNAPSHOT, batch_id, expected_rows)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        delete_if: Column | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys.

        Rows matching ``delete_if`` are written as tombstones that delete their key. The keys of
        the stored rows in ``instead_of`` are also deleted, unless ``rows`` reinserts them.
        """
        is_deleted = F.lit(False) if delete_if is None else delete_if
        flagged = self._conformed(rows, is_deleted.alias(_DELETED))
        if instead_of is not None:
            flagged = flagged.union(self._conformed(instead_of, F.lit(True)))
        self._store(flagged, _BATCH, batch_id)
        if batch_id + 1 >= self.compact_after:
            self._compact(batch_id)

    def read(
        self,
        before: float = math.inf,
        matching: DataFrame | None = None,
        or_more: bool = False,
    ) -> DataFrame:
        """Read the current rows, or the table state before a given batch.

        ``matching`` holds the ``by`` values to look up and is evaluated more than once. ``or_more``
        avoids a shuffle by allowing false positives: extra values, each with all of its rows.
        """
        if matching is None:
            return self._overlay(self._layers(before), is_large=True)
        if not self._complete(before):
            return self._overlay({})

        lookup_keys = matching.select(self.by, self._bucket().alias(_BUCKET))
        sample = lookup_keys.take(_MAX_PUSHDOWN_VALUES + 1)
        buckets = {bucket for _, bucket in sample}
        if len(sample) <= _MAX_PUSHDOWN_VALUES:
            predicate = F.col(self.by).isin([value for value, _ in sample])
            return self._overlay(
                self._layers(before, buckets), lambda rows: rows.filter(predicate)
            )
        if len(buckets) < self._bucket_count():
            buckets = {
                row.bucket for row in lookup_keys.select(_BUCKET).distinct().collect()
            }
        layers = self._layers(before, buckets)

        def filter_exact_matches(rows: DataFrame) -> DataFrame:
            return self._among(rows, lookup_keys, [self.by], "left_semi")

        bloom_filter = build_bloom_filter(lookup_keys, [self.by])
        if bloom_filter is None:
            return self._overlay(layers, filter_exact_matches)
        rows = self._overlay(layers, bloom_filter.passed, is_large=True)
        return rows if or_more else filter_exact_matches(rows)

    def _bucket_count(self) -> int:
        markers = list_matching_paths(self.spark, f"{self.folder}/buckets-*")
        if not markers:
            count = self.spark.conf.get(NUM_BUCKETS_KEY, None)
            count = count or self.spark.sparkContext.defaultParallelism
            markers = [f"{self.folder}/buckets-{count}"]
            touch_file(self.spark, markers[0])
        return int(markers[0].rpartition("-")[2])

    def _bucket(self) -> Column:
        return self._place_among(self._bucket_count())

    def _place_among(self, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(self.by), F.lit(num_partitions))

    def _store(
        self, flagged: DataFrame, kind: str, number: int, expected_rows: int = 0
    ) -> None:
        num_buckets = self._bucket_count()
        num_stripes = num_buckets * max(
            1, math.ceil(expected_rows / num_buckets / STRIPE_ROWS)
        )
        num_tasks = max(
            get_shuffle_partitions(self.spark), num_stripes // _STRIPES_PER_TASK
        )
        striped = flagged.withColumn(_STRIPE, self._place_among(num_stripes))
        # Rebalancing assigns each stripe to one task, or several if a hot key skews it. Projecting
        # afterwards lets Spark leave constant columns out of the shuffle.
        rebalanced = striped.hint("rebalance", num_tasks, _STRIPE).select(
            *flagged.columns,
            F.lit(number).cast("bigint").alias(_BATCH),
            (F.col(_STRIPE) % num_buckets).alias(_BUCKET),
        )
        self._write(
            rebalanced.sortWithinPartitions(_BUCKET, self.by), kind, number, _BUCKET
        )

    def _bucket_folders(self, subfolder: str = "*=*", buckets: str = "*") -> list[str]:
        paths = list_matching_paths(
            self.spark, f"{self.folder}/{subfolder}/{_BUCKET}={buckets}"
        )
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _layers(
        self,
        before: float,
        buckets: Collection[int | str] | None = None,
        redone: int | None = None,
    ) -> dict[str, list[str]]:
        """Map each bucket to its latest base folder, if any, followed by later delta batches."""
        commits = {
            f"{kind}={number}": (number, kind)
            for number, kind in self._complete(before)
        }
        commits.pop(f"{_COMPACTED}={redone}", None)
        snapshots = [number for number, kind in commits.values() if kind == _SNAPSHOT]
        pattern = "*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}"
        names = (name.split("/") for name in self._bucket_folders(buckets=pattern))
        entries = sorted(
            (*commits[commit], bucket) for commit, bucket in names if commit in commits
        )

        layers = defaultdict(list)
        for number, kind, bucket in entries:
            if not snapshots or number >= snapshots[-1]:
                previous_layers = layers[bucket] if kind == _BATCH else []
                layers[bucket] = [*previous_layers, f"{kind}={number}/{bucket}"]
        return layers

    def _compact(self, batch_id: int) -> None:
        changed_buckets = [
            name.rpartition("=")[2]
            for name in self._bucket_folders(f"{_BATCH}={batch_id}")
        ]
        to_compact = {
            bucket: layers
            for bucket, layers in self._layers(
                batch_id + 1, changed_buckets, redone=batch_id
            ).items()
            if sum(name.startswith(_BATCH) for name in layers) >= self.compact_after
        }
        if to_compact:
            # Keep the latest tombstones, so a fully deleted bucket still gets a compacted folder.
            tombstones = self._scan(
                layers[-1] for layers in to_compact.values()
            ).filter(_DELETED)
            live_rows = self._overlay(to_compact).withColumn(_DELETED, F.lit(False))
            self._store(
                live_rows.unionByName(tombstones.drop(_BATCH)), _COMPACTED, batch_id
            )

    def _overlay(
        self,
        layers: dict[str, list[str]],
        row_filter: Callable = lambda rows: rows,
        is_large: bool = False,
    ) -> DataFrame:
        names = list(chain.from_iterable(layers.values()))
        delta_folders = [name for name in names if name.startswith(_BATCH)]
        base_folders = [name for name in names if not name.startswith(_BATCH)]
        rows = row_filter(self._scan(base_folders)) if base_folders else self._scan([])
        if delta_folders:
            upserts = row_filter(self._scan(delta_folders))
            if (
                base_folders
                and is_large
                and (bloom_filter := build_bloom_filter(upserts, self.key))
            ):
                false_positives = self._among(
                    bloom_filter.passed(rows), upserts, self.key, "left_anti"
                )
                rows = bloom_filter.held_back(rows).unionByName(false_positives)
            elif base_folders:
                rows = self._among(rows, upserts, self.key, "left_anti")
            if len({name.split("/")[0] for name in delta_folders}) > 1:
                is_newest = F.col(_BATCH) == F.max(_BATCH).over(
                    Window.partitionBy(*self.key)
                )
                upserts = upserts.withColumn("is_newest", is_newest).filter("is_newest")
            rows = rows.unionByName(upserts.select(rows.columns))
        return rows.filter(~F.col(_DELETED)).select(self.columns)

    def _among(
        self, rows: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        if self.key_repeats and join_keys == [self.by]:
            return salted_lookup_join(
                rows, lookup.select(self.by).distinct(), self.by, how
            )
        return rows.join(lookup.select(join_keys), join_keys, how)
