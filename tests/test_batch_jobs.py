"""Tests for rerunning ingestion and publishing jobs, using synthetic input lines."""

from datetime import date

import pytest

from shoppulse.batch import ingest, item_activity, publish
from shoppulse.operators.windows import Sliding
from shoppulse.sinks.tables import read_output
from shoppulse.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    BEHAVIOR,
    DELIVERED_LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
)
from tests.awkward import make_tables
from tests.support import make_events_df, frame, prepend_seq, rows_of

DAY = 86400


def make_delivery_df(spark, feed_name, file_name, *lines, start=1):
    rows = prepend_seq([(feed_name, file_name, line) for line in lines], start)
    return frame(spark, DELIVERED_LINES, rows)


def test_load_is_idempotent_and_appends_new_files(spark, tmp_path):
    first = make_delivery_df(
        spark, "receipts", "a.csv", "007,card,5", "tx_id,channel,time", "007,card,5"
    )
    second = make_delivery_df(spark, "receipts", "b.csv", "x,,6", start=4)
    for lines in (first.union(first), first, second):
        table = ingest.load_csv_feed(lines, str(tmp_path), feed_name="receipts")
    assert rows_of(table) == [
        (1, "007", "card", 5),
        (3, "007", "card", 5),
        (4, "x", "", 6),
    ]
    assert rows_of(read_output(spark, f"{tmp_path}/quarantine/receipt_events")) == [
        (2, "receipts", "a.csv", "tx_id,channel,time", "bad_number", 2)
    ]


def test_incremental_load_adds_new_files_and_lines_without_duplicates(spark, tmp_path):
    def write_and_load(file_name, *numbers):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / file_name).write_text(
            "".join(f"t{n},card,{n}\n" for n in numbers)
        )
        lines = ingest.receive_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/d", feed_name="receipts"
        )
        table = ingest.load_csv_feed(lines, f"{tmp_path}/out", feed_name="receipts")
        return rows_of(table.select("seq", "epoch_s"))

    write_and_load("b.csv", 1, 2, 3)
    assert write_and_load("a.csv", 4, 5) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
    assert write_and_load("a.csv", 4, 5, 6) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_loads_file_split_across_deliveries(spark, tmp_path):
    lines = make_delivery_df(
        spark, "receipts", "a.csv", *(f"t,card,{n}" for n in range(1, 6))
    )
    for predicate in ("seq <= 2", "seq BETWEEN 2 AND 3", "seq > 3", "true"):
        table = ingest.load_csv_feed(
            lines.filter(predicate), str(tmp_path), feed_name="receipts"
        )
    assert rows_of(table.select("seq", "epoch_s")) == [(n, n) for n in range(1, 6)]


def corrupt_files(files):
    """Overwrite files with invalid content so that reading them fails."""
    assert [file.write_text("spoiled on purpose") for file in files]


def test_load_does_not_scan_existing_rows(spark, tmp_path):
    def load(file_name, start):
        lines = make_delivery_df(
            spark, "receipts", file_name, "t,card,5", "broken", start=start
        )
        return ingest.load_csv_feed(lines, str(tmp_path), feed_name="receipts")

    load("a.csv", 1)
    corrupt_files(list(tmp_path.glob("**/batch=0/*.parquet")))
    corrupt_files(list(tmp_path.glob("**/batch=0/shop_day=*/*.parquet")))
    load("a.csv", 1)
    load("b.csv", 5000)
    appended_df = spark.read.parquet(f"{tmp_path}/receipt_events.parquet/batch=1")
    assert rows_of(appended_df.select("seq", "file_name")) == [(5000, "b.csv")]


def test_corrected_file_has_one_manifest_entry_and_is_published_once(spark, tmp_path):
    for last_line in ("u,card", "u,card,x", "u,card,2", "u,card,2"):
        lines = make_delivery_df(spark, "receipts", "a.csv", "t,card,1", last_line)
        manifest = ingest.gate_files(lines, str(tmp_path))
    assert rows_of(manifest) == [("receipts", "a.csv", 2, 0, None, 0, True)]
    assert rows_of(read_output(spark, f"{tmp_path}/accepted").select("seq")) == [
        (1,),
        (2,),
    ]
    reasons_df = read_output(spark, f"{tmp_path}/held").select("reason").dropna()
    assert rows_of(reasons_df) == [("bad_number",), ("too_few_fields",)]


def test_merge_reads_only_affected_day_partitions(spark, tmp_path):
    behavior = make_events_df(
        spark, BEHAVIOR, [(1, 1, 1, "pv", time) for time in (0, 5 * DAY, 5 * DAY)]
    )
    item_activity.merge_delivery(behavior, str(tmp_path), through_seq=2)
    corrupt_files(list(tmp_path.glob("batch=2/day_start=-*/*.parquet")))
    item_activity.merge_delivery(behavior, str(tmp_path), through_seq=3)
    updated_df = read_output(spark, str(tmp_path)).filter("day_start > 0")
    assert rows_of(updated_df.select("window_end", "views")) == [(5 * DAY + 3600, 2)]


def test_strict_load_fails_before_writing(spark, tmp_path):
    lines = make_delivery_df(spark, "receipts", "a.csv", "t,card,5", "t,card")
    with pytest.raises(ingest.InvalidLineError, match="too_few_fields"):
        ingest.load_csv_feed(lines, str(tmp_path), feed_name="receipts", strict=True)
    assert not list(tmp_path.iterdir())
    valid_df = lines.filter("seq = 1")
    assert (
        ingest.load_csv_feed(
            valid_df, str(tmp_path), feed_name="receipts", strict=True
        ).count()
        == 1
    )


def test_access_log_load_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    lines = make_events_df(
        spark, ACCESS_LOG, [("a - - 01/01/1970:01:00:09 Z GET /",), ("# log rotated",)]
    )
    for _ in range(2):
        requests = ingest.load_access_log(lines, str(tmp_path), log_zone="+01:00")
    assert rows_of(requests) == [(1, "a", "-", 9, "GET", "/")]
    quarantine = read_output(spark, f"{tmp_path}/quarantine/access_log")
    assert rows_of(quarantine) == [(2, "# log rotated", "too_few_fields")]


def test_one_invalid_line_quarantines_entire_file(spark, tmp_path):
    lines = [("a.csv", "t,card,1"), ("b.csv", "u,card,2"), ("b.csv", "")]
    delivery_df = make_events_df(
        spark, DELIVERED_LINES, [("receipts", *line) for line in lines]
    )
    for _ in range(2):
        manifest = ingest.gate_files(
            delivery_df.union(delivery_df.filter("seq = 1")), str(tmp_path)
        )
    assert rows_of(manifest) == [
        ("receipts", "a.csv", 1, 0, None, 1, True),
        ("receipts", "b.csv", 2, 1, 3, 0, False),
    ]
    assert rows_of(read_output(spark, f"{tmp_path}/accepted").select("seq")) == [(1,)]
    assert rows_of(read_output(spark, f"{tmp_path}/held").select("seq")) == [(2,), (3,)]


def test_repeated_and_partial_merges_match_full_recompute(spark, tmp_path):
    behavior = frame(spark, BEHAVIOR, make_tables()[BEHAVIOR])
    for through_seq in (-20, 400, 400, 100):
        item_activity.merge_delivery(behavior, str(tmp_path), through_seq)
    expected_df = item_activity.item_activity(behavior.filter("seq <= 400"))
    assert rows_of(read_output(spark, str(tmp_path)).drop("day_start")) == rows_of(
        expected_df
    )
    for _ in range(2):
        table = item_activity.merge_item_activity(behavior, str(tmp_path), deliveries=2)
    assert rows_of(table) == rows_of(item_activity.item_activity(behavior))


def test_backfill_overwrites_only_affected_windows(spark, tmp_path):
    def backfill(*lines):
        lines = make_delivery_df(spark, "behavior", "a.csv", *lines)
        rankings_df = publish.backfill_hot_items(
            lines, str(tmp_path), windows=Sliding(10, 10)
        )
        return rows_of(rankings_df.select("window_end", "rank", "item_id"))

    backfill("1,1,1,pv,5", "1,2,1,pv,5", "1,3,1,pv,15", f"1,4,1,pv,{DAY}", "junk")
    expected = [(10, 1, 9), (20, 1, 3), (DAY + 10, 1, 4)]
    assert backfill("1,9,1,pv,5") == expected
    assert backfill("1,9,1,pv,5") == expected
    assert rows_of(read_output(spark, f"{tmp_path}/quarantine").select("line")) == [
        ("junk",)
    ]


def test_routing_rerun_overwrites_all_outputs_after_interrupted_write(spark, tmp_path):
    receipts = make_events_df(spark, RECEIPTS, [("t", "card", 6)])
    publish.route_order_outputs(
        make_events_df(spark, ORDERS, [(1, "create", "", 0)]), receipts, str(tmp_path)
    )
    (tmp_path / "payed/_draft-cut-short").mkdir()
    (tmp_path / "payed/_draft-cut-short/part-0.parquet").write_text("half a file")
    orders = make_events_df(spark, ORDERS, [(1, "create", "", 0), (1, "pay", "t", 5)])
    summary_df = publish.route_order_outputs(orders, receipts, str(tmp_path))
    assert rows_of(summary_df) == [("payAndReceipt", 1, 5, 5), ("payed", 1, 5, 5)]
    assert rows_of(read_output(spark, f"{tmp_path}/payed")) == [(2, 1, "payed", 5)]


def test_daily_close_rerun_preserves_other_days(spark, tmp_path):
    orders = make_events_df(spark, ORDERS, [(1, "pay", "t", 0), (2, "pay", "u", DAY)])
    publish.close_books(orders, make_events_df(spark, RECEIPTS, []), str(tmp_path))
    receipts = make_events_df(spark, RECEIPTS, [("u", "card", DAY + 2)])
    assert rows_of(
        publish.close_books(orders.filter("seq = 2"), receipts, str(tmp_path))
    ) == [
        (date(1970, 1, 1), None, 0, 1, 0, None),
        (date(1970, 1, 2), "card", 1, 0, 0, 2.0),
    ]


def test_republishing_appends_only_new_alerts(spark, tmp_path):
    empty_dfs = [
        make_events_df(spark, feed, []) for feed in (LOGINS, AD_CLICKS, ORDERS)
    ]
    for count in (1, 2):
        receipts = make_events_df(spark, RECEIPTS, [(None, "card", 5)] * count)
        alerts = publish.publish_alerts(*empty_dfs, receipts, str(tmp_path))
    assert rows_of(alerts.drop("message")) == [
        ("receiptButNoPay", seq, None, 5) for seq in (1, 2)
    ]


def test_reports_are_written_as_utf8_text_in_time_order(spark, tmp_path):
    entries = [(120, 1, "/b", 1), (60, 1, "/é", 4)]
    ranking = spark.createDataFrame(
        entries, "window_end long, rank long, url string, cnt long"
    )
    reports = publish.publish_ranking_report(ranking, str(tmp_path), key="url")
    text = "".join(
        file.read_text("utf-8") for file in sorted(tmp_path.glob("**/part-*.txt"))
    )
    assert text == "".join(f"{report}\n\n" for *_, report in rows_of(reports)) != ""
