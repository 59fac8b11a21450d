"""Tests for tables partitioned by shop day, using synthetic input lines."""

from datetime import date
from pathlib import Path

import pytest

from shoppulse.batch.ingest import load_csv_feed
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable, KeyedTable, read_output
from shoppulse.sources.feeds import ACCESS_LOG, BEHAVIOR
from shoppulse.streaming import traffic, urls
from tests.support import rows_of

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
MIDNIGHT = 1_709_568_000


def load_views(spark, target: Path, times_by_seq: dict[int, int]):
    lines = [
        (seq, "behavior", "a.csv", f"1,2,3,pv,{time}")
        for seq, time in times_by_seq.items()
    ]
    delivery_df = spark.createDataFrame(
        lines, "seq long, feed string, file_name string, line string"
    )
    return load_csv_feed(delivery_df, str(target), feed_name="behavior")


def test_reading_one_day_prunes_other_partitions(spark, tmp_path):
    loaded_df = load_views(
        spark, tmp_path, {1: MIDNIGHT - 1, 2: MIDNIGHT, 3: 10**17, 4: -5}
    )
    assert loaded_df.columns == list(BEHAVIOR.columns) and loaded_df.count() == 4
    table_path = Path(BEHAVIOR.path(str(tmp_path)))
    other_files = [
        file for file in table_path.rglob("*.parquet") if str(TUESDAY) not in str(file)
    ]
    assert len({file.parent for file in other_files}) == 2
    for file in other_files:
        file.write_text("spoiled on purpose, so that reading it fails")
    assert rows_of(read_output(spark, str(table_path), TUESDAY).select("seq")) == [(2,)]


def test_partitioned_table_supports_batch_and_streaming_reads(spark, tmp_path, run):
    load_views(spark, tmp_path, {1: MIDNIGHT - 1, 2: MIDNIGHT, 3: MIDNIGHT + 1})
    assert BEHAVIOR.read(spark, str(tmp_path)).columns == list(BEHAVIOR.columns)
    counts = run(traffic.page_views, BEHAVIOR).result("counts")
    assert rows_of(counts) == [(MIDNIGHT, 1), (MIDNIGHT + 3600, 2)]


def test_keyed_table_returns_latest_rows_for_day(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path / "counts")), ["end"], dated_by="end")
    table.upsert(spark.createDataFrame([], "end long, cnt long"))
    assert rows_of(table.read(MONDAY)) == []
    for changes in [(MIDNIGHT - 5, 1), (MIDNIGHT, 1)], [(MIDNIGHT - 5, 2)]:
        table.upsert(spark.createDataFrame(changes, "end long, cnt long"))
    assert rows_of(table.read(MONDAY)) == [(MIDNIGHT - 5, 2)]
    assert rows_of(table.read()) == [(MIDNIGHT - 5, 2), (MIDNIGHT, 1)]


def test_table_keeps_partition_layout_of_first_batch(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "events"))
    df = spark.range(MIDNIGHT, MIDNIGHT + 1)
    AppendTable(folder).commit(df)
    AppendTable(folder, dated_by="id").commit(df)
    assert read_output(spark, folder.path).count() == 2
    with pytest.raises(ValueError, match="not stored by day"):
        read_output(spark, folder.path, MONDAY)


def test_union_of_day_partitions_matches_full_url_output(spark, tmp_path, run):
    times = enumerate(["15:55:00", "16:02:00"])
    lines = [
        (seq, f"10.0.0.1 - - 04/03/2024:{time} +0000 GET /cart") for seq, time in times
    ]
    log_df = spark.createDataFrame(lines, "seq long, line string")
    log_df.write.parquet(ACCESS_LOG.path(str(tmp_path)))
    job = run(urls.hot_urls, ACCESS_LOG)
    for label in "requests", "counts", "rankings":
        path = (job.output / label).path
        monday_df, tuesday_df = (
            read_output(spark, path, day) for day in (MONDAY, TUESDAY)
        )
        assert not monday_df.isEmpty() and not tuesday_df.isEmpty()
        assert rows_of(monday_df.union(tuesday_df)) == rows_of(job.result(label))
