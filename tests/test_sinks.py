"""Tests for sink behavior under retries, failures and reruns."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoppulse import session
from shoppulse.sinks import tables
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable, KeyedTable, read_output
from tests.support import rows_of


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key long, cnt long"
    ).coalesce(1)


def test_commit_is_idempotent_per_batch_id(folder, counts):
    table = AppendTable(folder)
    for batch_id, row in [(0, (1, 1)), (1, (2, 2)), (1, (3, 3))]:
        table.commit(counts(row), batch_id)
    assert rows_of(table.read()) == [(1, 1), (2, 2)]


def test_failed_write_leaves_no_partial_output(spark, folder, counts, tmp_path):
    table = AppendTable(folder)
    table.commit(counts((1, 1)), 0)
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("cut short")
    )
    with pytest.raises(Exception, match="cut short"):
        table.commit(
            spark.range(100).select(F.col("id").alias("key"), failing_col.alias("cnt")),
            1,
        )
    assert rows_of(spark.read.parquet(folder.path)) == [(1, 1, 0)]
    assert not list(tmp_path.glob("table/_draft*"))


def test_uncommitted_batch_is_not_visible_to_readers(spark, folder, counts):
    KeyedTable(folder, ["key"]).upsert(counts((1, 1)), 0)
    with folder.new_batch(1) as staging_dir:
        counts((1, 2)).write.parquet(staging_dir.path, mode="append")
        assert rows_of(read_output(spark, folder.path)) == [(1, 1)]
    assert rows_of(read_output(spark, folder.path)) == [(1, 2)]


def test_compaction_preserves_rows_and_lets_readers_skip_old_batches(
    folder, counts, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    table = KeyedTable(folder, ["key"])
    table.upsert(counts((1, 1), (None, 1)), 0)
    table.upsert(counts((2, 1)), 1)
    for _ in range(2):
        table.upsert(counts((None, 2)), 2)
    for batch_id, increments in 2 * [(3, [(1, 4)])] + 2 * [(10, [(2, 6), (3, 1)])]:
        table.add(counts(*increments), batch_id)
    assert rows_of(table.read()) == [(None, 2), (1, 5), (2, 7), (3, 1)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=10",
    }


def test_small_upserts_do_not_rewrite_large_table(spark, folder, counts, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = KeyedTable(folder, ["key"])
    table.upsert(spark.range(10_000).selectExpr("id AS key", "id AS cnt"))
    for count in (1, 2):
        table.upsert(counts((0, count)))
    assert rows_of(spark.read.parquet(folder.newest_batch().path)) == [(0, 2)]


def test_scratch_path_uses_configured_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    path = session.scratch_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "stage"
    )
    assert path.startswith("hdfs:///shared/stage-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_path(make_fake_session({}), "stage")


def test_temporary_settings_are_reverted_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session.settings(spark, overrides):
        assert session.shuffle_partitions(spark) == 3
    assert session.shuffle_partitions(spark) == 8
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
