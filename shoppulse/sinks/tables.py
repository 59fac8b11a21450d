"""Parquet tables written as numbered batches, each in a `batch=<id>` partition directory.

Batches are committed with an atomic rename, so readers never see partial writes, and recommitting
the same ID is a no-op. Files are never overwritten: newer batches supersede older rows. Like
Spark's streaming checkpoints, this requires a file system with atomic renames and a single writer.

A table with a `dated_by` time column is also partitioned by shop-local date within each batch. The
date is not exposed as a column, but `read(day)` uses it for partition pruning.
"""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.functions.time import local_day
from shoppulse.operators.joins import lookup_join
from shoppulse.session import cached
from shoppulse.sinks.folders import BATCH_COLUMN, Folder

# Number of batches between compaction checks. A keyed table is compacted once its deltas are at
# least as large as the last full snapshot. This limits the versions that readers must merge and
# caps write amplification at 2x.
COMPACT_EVERY = 32
# In a keyed table, a row with this flag supersedes its key's older rows and is hidden from reads.
TOMBSTONE_COLUMN = "_removed"
# Timestamps from 1970 through 2099 get daily partitions. Out-of-range and null values share one.
VALID_EPOCH_RANGE = (0, 4_102_415_999)

_DAY_COLUMN = "shop_day"
_TABLE_METADATA_FILE = "_table.json"
_MARKER_FILE = "_mark"
_FULL_SNAPSHOTS = "_whole"


class _Table:
    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        dated_by: str | None = None,
    ) -> None:
        if keys and dated_by and dated_by not in keys:
            raise ValueError(
                f"a key's rows could change their day, since {dated_by} is no key"
            )
        self.folder = folder
        self.keys = list(keys)
        self.partition_by = partition_by
        self.dated_by = dated_by

    def commit(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        mark: int | None = None,
        sidecars: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit `rows` as the next batch, or as `batch_id` unless that batch already exists.

        `mark` is the writer's high-water mark in its input, and `sidecars` are small tables stored
        in hidden subdirectories of the batch. Both are committed atomically with the rows.
        """
        if not (self.folder / _TABLE_METADATA_FILE).exists():
            metadata = {
                "kind": type(self).__name__,
                "keys": self.keys,
                "dated_by": self.dated_by,
            }
            self.folder.write_note(
                _TABLE_METADATA_FILE, json.dumps(metadata | rows.schema.jsonValue())
            )
        partition_cols = [self.partition_by] if self.partition_by else []
        # All batches must share a partition layout, so use the metadata from the first commit.
        if time_col := self._about().get("dated_by"):
            valid_time = F.when(
                F.col(time_col).between(*VALID_EPOCH_RANGE), F.col(time_col)
            )
            rows = rows.withColumn(_DAY_COLUMN, local_day(valid_time))
            partition_cols = [*partition_cols, _DAY_COLUMN]
        with self.folder.new_batch(batch_id) as staging_dir:
            rows.write.parquet(
                staging_dir.path, mode="append", partitionBy=partition_cols or None
            )
            for name, sidecar_df in (sidecars or {}).items():
                sidecar_df.write.parquet((staging_dir / name).path)
            if mark is not None:
                staging_dir.write_note(_MARKER_FILE, str(mark))

    def _about(self) -> dict:
        return json.loads(self.folder.read_note(_TABLE_METADATA_FILE))

    def _scan(
        self, batches: Sequence[Folder] = (), day: date | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including the batch ID column."""
        metadata = self._about()
        if day and not metadata.get("dated_by"):
            raise ValueError(f"{self.folder.path} is not stored by day")
        schema = StructType.fromJson(metadata).add(BATCH_COLUMN, "long")
        output_cols = schema.fieldNames()
        reader = self.folder.spark.read.schema(
            schema.add(_DAY_COLUMN, "date") if day else schema
        )
        paths = (batch.path for batch in batches or [self.folder])
        rows = reader.option("basePath", self.folder.path).parquet(*paths)
        return (rows.filter(F.col(_DAY_COLUMN) == day) if day else rows).select(
            *output_cols
        )


class AppendTable(_Table):
    """An append-only table with immutable rows."""

    def mark_before(self, batch_id: int) -> int | None:
        """Return the high-water mark committed with the batch before `batch_id`, if any."""
        previous_batch = self.folder.batch(batch_id - 1)
        return (
            int(previous_batch.read_note(_MARKER_FILE))
            if (previous_batch / _MARKER_FILE).exists()
            else None
        )

    def read(self, day: date | None = None) -> DataFrame:
        return self._scan(day=day).drop(BATCH_COLUMN)


class SnapshotTable(_Table):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def read(self, day: date | None = None) -> DataFrame:
        return self._scan([self.folder.newest_batch()], day).drop(BATCH_COLUMN)


class KeyedTable(_Table):
    """A merge-on-read table in which each key's rows come from the latest batch containing it."""

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace the rows for each key in `updates_df`. Batch IDs must increase."""
        active_batches = self._live_batches()
        if not _is_due_for_compaction(active_batches):
            self.commit(updates_df, batch_id)
            return
        last_id = self.folder.batch_ids()[-1]
        new_batch_df = updates_df.withColumn(BATCH_COLUMN, F.lit(last_id + 1))
        self.commit(
            self._current(new_batch_df.unionByName(self._scan(active_batches))),
            batch_id,
        )
        written_id = self.folder.batch_ids()[-1]
        if written_id > last_id:
            (self.folder / _FULL_SNAPSHOTS).write_note(str(written_id), "")

    def add(
        self, increments_df: DataFrame, batch_id: int, **agg_overrides: Column
    ) -> None:
        """Add `increments_df` to the stored values for each key and upsert the totals.

        `agg_overrides` supplies aggregate expressions for columns that should not be summed. For a
        time-partitioned table, only the partitions present in `increments_df` are read.
        """
        active_batches = self._live_batches()
        if not active_batches:
            self.upsert(increments_df, batch_id)
            return
        value_cols = [name for name in increments_df.columns if name not in self.keys]
        agg_exprs = (
            agg_overrides.get(name, F.sum(name)).alias(name) for name in value_cols
        )
        with cached(increments_df):
            if increments_df.count() > 0:
                existing_df = self._in_periods_of(
                    increments_df, self._scan(active_batches)
                )
                matched_df = lookup_join(
                    existing_df,
                    increments_df.select(*self.keys),
                    self.keys,
                    "left_semi",
                )
                combined_df = self._current(matched_df).unionByName(increments_df)
                self.upsert(combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def read(self, day: date | None = None) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        active_batches = self._live_batches()
        versions_df = self._scan(active_batches, day)
        rows = (
            versions_df.drop(BATCH_COLUMN)
            if len(active_batches) == 1
            else self._current(versions_df)
        )
        return (
            rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in rows.columns
            else rows
        )

    def _in_periods_of(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        if self.partition_by is None:
            return existing_df
        partition_values = rows.agg(F.collect_set(self.partition_by)).first()[0]
        return existing_df.filter(F.col(self.partition_by).isin(partition_values))

    def _live_batches(self) -> list[Folder]:
        """Return the latest full snapshot and all subsequent batches."""
        snapshot_id = max(
            map(int, (self.folder / _FULL_SNAPSHOTS).names()), default=-math.inf
        )
        return [
            self.folder.batch(batch_id)
            for batch_id in self.folder.batch_ids()
            if batch_id >= snapshot_id
        ]

    def _current(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", BATCH_COLUMN)
        )


def _is_due_for_compaction(active_batches: Sequence[Folder]) -> bool:
    if not active_batches or len(active_batches) % COMPACT_EVERY:
        return False
    snapshot_size, *delta_sizes = (batch.size() for batch in active_batches)
    return sum(delta_sizes) >= snapshot_size


_TABLE_TYPES = {
    table_cls.__name__: table_cls
    for table_cls in (AppendTable, SnapshotTable, KeyedTable)
}


def read_output(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """Read the current rows of any job's output table. Safe to call while the job is running.

    If `day` is given, only that shop-local date is read, and the table must be `dated_by` a column.
    """
    folder = Folder(spark, path)
    if folder.is_file() or not (folder / _TABLE_METADATA_FILE).exists():
        if day:
            raise ValueError(f"{path} is not stored by day")
        return spark.read.parquet(path)
    metadata = json.loads(folder.read_note(_TABLE_METADATA_FILE))
    return _TABLE_TYPES[metadata["kind"]](folder, metadata["keys"]).read(day)
