"""Tests for streaming job startup, shutdown, failure recovery and input handling."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from shoppulse.analytics.ads import ClickCapConfig
from shoppulse.operators.windows import Sliding, sliding_counts, tumbling_counts
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKET_EVENTS,
    ORDERS,
    RECEIPTS,
)
from shoppulse.streaming import items, ledger, logins, marketing, orders, traffic, urls
from shoppulse.streaming.job import FOLLOW_DELAY_S, Mode, Source, StreamJob
from tests.support import (
    add_file,
    make_failed_login,
    prepend_seq,
    rows_moved,
    rows_of,
    stages_run,
    view,
)


def test_window_is_emitted_after_watermark_delay(run, tmp_path):
    add_file(tmp_path, BEHAVIOR, [view(1, 1, 100), view(2, 1, 3660)])
    job = run(traffic.page_views, BEHAVIOR, mode=Mode.CATCH_UP, max_delay_s=61)
    assert rows_of(job.result("counts")) == []

    add_file(tmp_path, BEHAVIOR, [view(3, 1, 3599), view(4, 1, 3700)])
    job = run(traffic.page_views, BEHAVIOR, mode=Mode.CATCH_UP, max_delay_s=61)
    assert rows_of(job.result("counts")) == [(3600, 2)]

    job = run(traffic.page_views, BEHAVIOR, max_delay_s=61)
    assert rows_of(job.result("counts")) == [(3600, 2), (7200, 2)]


def test_late_event_merges_sessions_at_gap_boundary(run, tmp_path):
    add_file(tmp_path, BEHAVIOR, [view(1, 1, 100), view(2, 1, 3700), view(3, 1, 5501)])
    run(traffic.visit_sessions, BEHAVIOR, mode=Mode.CATCH_UP)
    add_file(tmp_path, BEHAVIOR, [(4, 1, None, None, "buy", 1900)])
    visits_df = run(traffic.visit_sessions, BEHAVIOR).result("visits")
    assert rows_of(visits_df) == [(1, 100, 3700, 3, 2, 1), (1, 5501, 5501, 1, 1, 0)]


def test_peak_memory_does_not_grow_with_events_per_session(spark, tmp_path):
    def measure_peak_memory(interval_s):
        job_dir = tmp_path / str(interval_s)
        cnt = 200_000 // interval_s
        views_df = spark.range(10 * cnt, numPartitions=1).selectExpr(
            "id AS seq",
            "id % 10 AS user_id",
            "'pv' AS behavior",
            f"id div 10 * {interval_s} epoch_s",
        )
        views_df.write.parquet(str(job_dir / "in"))
        job = StreamJob(spark, str(job_dir / "out"))
        with stages_run(spark) as stages:
            job.run(traffic.visit_sessions, Source(str(job_dir / "in")))
        expected = [(user, 0, 200_000 - interval_s, cnt, cnt, 0) for user in range(10)]
        assert rows_of(job.result("visits")) == expected
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(interval_s=1) < 1.25 * measure_peak_memory(
        interval_s=1000
    )


@pytest.mark.parametrize("origin", [-(2**63), -40, 10**15])
def test_sessions_split_only_when_gap_is_exceeded_at_any_time_origin(
    run, tmp_path, origin
):
    start_times = {user: origin + user for user in range(12)}
    events = [
        (0, "pv"),
        (0, "pv"),
        (10, None),
        (20, "buy"),
        (31, "PV"),
        (42, "buy"),
        (43, "pv"),
    ]
    rows = [
        (user, 1, 1, behavior, ts + offset)
        for offset, behavior in events
        for user, ts in start_times.items()
    ]
    add_file(tmp_path, BEHAVIOR, prepend_seq(rows[::-1]))
    visits_df = run(traffic.visit_sessions, BEHAVIOR, gap_s=10).result("visits")
    assert rows_of(visits_df) == [
        (user, ts + first, ts + last, *counts)
        for user, ts in start_times.items()
        for first, last, *counts in [
            (0, 20, 4, 2, 1),
            (31, 31, 1, 0, 0),
            (42, 43, 2, 1, 1),
        ]
    ]


def test_sessions_are_written_exactly_once_after_failure_and_rerun(
    run, tmp_path, monkeypatch
):
    add_file(tmp_path, BEHAVIOR, [view(1, 1, 100), view(2, 1, 1900), view(3, 1, 3701)])
    original_commit = AppendTable.commit

    def fail_after_commit(table, df, batch_id):
        original_commit(table, df, batch_id)
        if not df.isEmpty():
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "commit", fail_after_commit)
        run(traffic.visit_sessions, BEHAVIOR)
    run(traffic.visit_sessions, BEHAVIOR)
    add_file(tmp_path, BEHAVIOR, [view(4, 1, 2000)])
    job = run(traffic.visit_sessions, BEHAVIOR)
    assert rows_of(job.result("visits")) == [
        (1, 100, 1900, 2, 2, 0),
        (1, 3701, 3701, 1, 1, 0),
    ]
    assert rows_of(job.result("too_late").select("seq")) == [(4,)]


def test_burst_alert_waits_for_period_end_and_separates_late_events(run, tmp_path):
    def run_batch(*rows):
        add_file(tmp_path, LOGINS, rows)
        return run(logins.login_fail_bursts, LOGINS, mode=Mode.CATCH_UP, max_delay_s=0)

    job = run_batch(
        make_failed_login(1, 10),
        make_failed_login(2, 11),
        make_failed_login(3, 12, user=2),
    )
    assert rows_of(job.result("alerts")) == []
    job = run_batch(
        make_failed_login(4, 12),
        make_failed_login(5, 11),
        make_failed_login(6, 13, user=3),
    )
    assert rows_of(job.result("alerts")) == [(1, 1, 10, 12, 3)]
    assert rows_of(job.result("too_late").select("seq")) == [(5,)]


def test_superseded_payment_is_not_carried_into_next_batch(run, tmp_path):
    add_file(
        tmp_path,
        ORDERS,
        prepend_seq([(1, "pay", "t", 10), (2, "pay", "t", 10), (3, "pay", "u", 12)]),
    )
    add_file(tmp_path, RECEIPTS, prepend_seq([("t", "card", 11), ("v", "card", 12)]))
    run(orders.reconcile_payments, ORDERS, RECEIPTS, mode=Mode.CATCH_UP, max_delay_s=0)
    add_file(tmp_path, RECEIPTS, [(3, "t", "card", 13), (4, "u", "card", 17)])
    job = run(orders.reconcile_payments, ORDERS, RECEIPTS, max_delay_s=0)
    assert rows_of(job.result("payAndReceipt").select("pay_seq", "receipt_seq")) == [
        (2, 1),
        (3, 4),
    ]
    assert rows_of(job.result("payButNoReceipt").select("pay_seq")) == [(1,)]
    assert rows_of(job.result("receiptButNoPay").select("receipt_seq")) == [(2,), (3,)]


def test_interval_join_matches_across_batches_with_inclusive_bounds(run, tmp_path):
    add_file(
        tmp_path, ORDERS, prepend_seq([(1, "pay", "t", 10), (2, "pay", "other", 15)])
    )
    add_file(
        tmp_path, RECEIPTS, prepend_seq([("t", "card", 12), ("another", "card", 15)])
    )
    run(orders.pay_receipt_join, ORDERS, RECEIPTS, mode=Mode.CATCH_UP, max_delay_s=0)
    add_file(tmp_path, ORDERS, [(3, 3, "pay", "t", 15)])
    add_file(tmp_path, RECEIPTS, [(3, "t", "card", 15)])
    pairs_df = run(orders.pay_receipt_join, ORDERS, RECEIPTS, max_delay_s=0).result(
        "pairs"
    )
    assert rows_of(pairs_df.select("pay_seq", "receipt_seq")) == [
        (1, 1),
        (1, 3),
        (3, 1),
        (3, 3),
    ]


def test_rows_missing_required_fields_are_quarantined(run, tmp_path):
    add_file(
        tmp_path,
        BEHAVIOR,
        [view(1, None, 5), view(2, 1, None), (3, 1, None, 1, "pv", 5)],
    )
    job = run(items.hot_items, BEHAVIOR, n=1, windows=Sliding(10, 5))
    assert rows_of(job.result("rankings")) == [(10, 1, 1, 1), (15, 1, 1, 1)]
    quarantined_df = job.result("quarantine/user_behavior").select("seq", "reason")
    assert rows_of(quarantined_df) == [(2, "missing_epoch_s"), (3, "missing_item_id")]


def test_failure_between_output_commits_causes_no_loss_or_duplicates(
    run, tmp_path, monkeypatch
):
    add_file(
        tmp_path,
        ORDERS,
        prepend_seq([(1, "create", "", 0), (1, "pay", "t", 5), (2, "create", "", 9)]),
    )
    original_commit = AppendTable.commit

    def fail_on_timeout_table(table, df, batch_id):
        if table.folder.path.endswith("timeout"):
            raise OSError("disk full")
        original_commit(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(AppendTable, "commit", fail_on_timeout_table)
        run(orders.order_timeouts, ORDERS)
    outcomes_df = run(orders.order_timeouts, ORDERS).result("payed", "timeout")
    assert rows_of(outcomes_df.select("order_id", "status")) == [
        (1, "payed"),
        (2, "timeout"),
    ]


@pytest.mark.parametrize(
    ("define", "query", "label", "expected"),
    [
        (traffic.unique_visitors_bitmap, "step", "counts", [(3600, 3)]),
        (traffic.page_views_on_time, "step", "counts", [(3600, 5, 0)]),
        (
            traffic.unique_visitors_running,
            "step",
            "readings",
            [(1, 3600, 1), (2, 3600, 1), (3, 3600, 2), (4, 3600, 2), (5, 3600, 3)],
        ),
    ],
)
def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    run, tmp_path, define, query, label, expected
):
    for rows in ([view(1, 1, 5)], [view(2, 1, 6), view(3, 2, 7)]):
        add_file(tmp_path, BEHAVIOR, rows)
        run(define, BEHAVIOR, mode=Mode.CATCH_UP)
    for commit_file in (tmp_path / "out/checkpoint/query" / query / "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    add_file(tmp_path, BEHAVIOR, [view(4, 2, 8), view(5, 3, 9)])
    assert rows_of(run(define, BEHAVIOR).result(label)) == expected


def test_rerunning_finished_job_leaves_results_unchanged(run, tmp_path, caplog):
    add_file(tmp_path, LOGINS, [make_failed_login(1, 1), make_failed_login(2, 2)])
    run(logins.login_fail_pairs, LOGINS)
    add_file(tmp_path, LOGINS, [make_failed_login(3, 3)])
    job = run(logins.login_fail_pairs, LOGINS)
    assert rows_of(job.result("alerts")) == [(1, 1, 2, 1, 2)]
    assert rows_of(job.result("too_late").select("seq")) == [(3,)]
    assert "has finished" in caplog.text


def test_resume_requires_original_job_config(run, tmp_path):
    add_file(tmp_path, LOGINS, [make_failed_login(1, 1)])
    run(logins.login_fail_pattern, LOGINS, mode=Mode.CATCH_UP)
    for define, overrides in [
        (logins.login_fail_pattern, {"times": 3}),
        (logins.login_fail_pattern, {"max_delay_s": 5}),
        (logins.login_fail_bursts, {}),
    ]:
        with pytest.raises(ValueError, match="was started as login_fail_pattern"):
            run(define, LOGINS, **overrides)
    run(logins.login_fail_pattern, LOGINS, times=2)


def test_new_file_with_old_mtime_is_processed(run, tmp_path):
    add_file(tmp_path, LOGINS, [make_failed_login(1, 1)])
    run(logins.login_fail_pairs, LOGINS, mode=Mode.CATCH_UP)
    add_file(tmp_path, LOGINS, [make_failed_login(2, 2)])
    os.utime(max((tmp_path / "login_events.parquet").iterdir()), (1e9, 1e9))
    assert rows_of(run(logins.login_fail_pairs, LOGINS).result("alerts")) == [
        (1, 1, 2, 1, 2)
    ]


def test_new_job_rejects_existing_output(spark, tmp_path):
    (tmp_path / "counts").mkdir()
    with pytest.raises(FileExistsError):
        StreamJob(spark, str(tmp_path))


def test_invalid_settings_are_rejected(spark, run, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        StreamJob(spark, str(tmp_path), max_delay_s=-1)
    with pytest.raises(ValueError, match="format"):
        Source(str(tmp_path), "csv")
    with pytest.raises(ValueError, match="no text format"):
        run(marketing.channel_behavior, Source(str(tmp_path), "text"))


@pytest.mark.parametrize(
    ("define", "waits"),
    [
        (traffic.page_views, True),
        (items.hot_items, True),
        (traffic.unique_visitors_bitmap, False),
    ],
)
def test_follow_mode_without_max_delay_rejects_jobs_that_cannot_emit(
    spark, tmp_path, define, waits
):
    add_file(tmp_path, BEHAVIOR, [])
    StreamJob(spark, str(tmp_path / "out"), Mode.CATCH_UP)
    job = StreamJob(spark, str(tmp_path / "out"), Mode.FOLLOW)
    with pytest.raises(ValueError, match="no results") if waits else nullcontext():
        define(job, Source(BEHAVIOR.path(str(tmp_path))))


def test_new_job_in_follow_mode_persists_default_delay(spark, tmp_path):
    for mode in (Mode.FOLLOW, Mode.FINISH):
        assert StreamJob(spark, str(tmp_path), mode).max_delay_s == FOLLOW_DELAY_S


def test_out_of_order_rows_go_to_side_output_and_job_continues(run, tmp_path):
    for rows in (
        [make_failed_login(5, 1)],
        [make_failed_login(4, 1)],
        [make_failed_login(3, 1), make_failed_login(6, 2)],
    ):
        add_file(tmp_path, LOGINS, rows)
        job = run(logins.login_fail_pairs, LOGINS, mode=Mode.CATCH_UP)
    assert rows_of(job.result("alerts")) == [(1, 5, 6, 1, 2)]
    out_of_order_df = job.result("out_of_order").select("seq", "reason")
    assert rows_of(out_of_order_df) == [
        (3, "came_after_seq_5"),
        (4, "came_after_seq_5"),
    ]


def test_closed_window_is_emitted_when_last_slide_is_empty(run, tmp_path):
    add_file(tmp_path, BEHAVIOR, [view(1, 1, 1), view(2, 1, 17)])
    job = run(
        items.hot_items,
        BEHAVIOR,
        mode=Mode.CATCH_UP,
        max_delay_s=2,
        windows=Sliding(20, 5),
    )
    assert rows_of(job.result("rankings").select("window_end")) == [(5,), (10,), (15,)]


@pytest.mark.parametrize(
    ("define", "feed", "event", "label", "expected"),
    [
        (logins.login_fail_pairs, LOGINS, ("10.0.0.1", "fail"), "alerts", 1),
        (marketing.province_ad_clicks, AD_CLICKS, (1, "north", "a"), "blacklist", 1),
        (traffic.dedup_behavior, BEHAVIOR, (1, 1, "pv"), "events", 5002),
        (traffic.unique_visitors_running, BEHAVIOR, (1, 1, "pv"), "readings", 5003),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_small_batch_after_large_batch_has_bounded_io(
    spark, run, tmp_path, define, feed, event, label, expected
):
    is_capped = feed is AD_CLICKS
    parameters = (
        {"cap": ClickCapConfig(limit=2), "windows": Sliding(5, 5)} if is_capped else {}
    )
    large_batch = [(user, user, *event, 10) for user in range(5000)] + [
        (5000, -1, *event, 11)
    ]
    small_batch = [(5001, 7, *event, 11 if is_capped else 10), (5002, -2, *event, 12)]
    for rows in (large_batch, small_batch):
        add_file(tmp_path, feed, rows)
        with rows_moved(spark) as io_metrics:
            job = run(define, feed, mode=Mode.CATCH_UP, max_delay_s=0, **parameters)
    assert sum(io_metrics.values()) < 500
    assert job.result(label).count() == expected


@pytest.mark.parametrize(
    ("define", "tables", "passes"),
    [
        (
            orders.reconcile_payments,
            {ORDERS: (1, "pay", "t", 5), RECEIPTS: ("t", "card", 6)},
            2,
        ),
        (
            urls.late_requests,
            {ACCESS_LOG: ("a - - 01/01/1970:00:00:05 +0000 GET /",)},
            1,
        ),
    ],
    ids=["reconciliation", "log lines"],
)
def test_replay_limits_input_scans(spark, run, tmp_path, define, tables, passes):
    for feed, event in tables.items():
        add_file(tmp_path, feed, prepend_seq([event] * 10_000))
    with rows_moved(spark) as io_metrics:
        run(define, *tables)
    assert 1 <= round(io_metrics["read"] / (10_000 * len(tables))) <= passes


def test_ledger_emits_closed_windows_and_accounts_for_all_events(run, tmp_path):
    def run_batch(start_seq, *timestamps):
        rows = [(1, "CLICK", None, ts and ts * 1000, 10**6) for ts in timestamps]
        add_file(tmp_path, MARKET_EVENTS, prepend_seq(rows, start_seq))
        return run(
            ledger.window_ledger,
            MARKET_EVENTS,
            mode=Mode.CATCH_UP,
            windows=Sliding(10, 7),
        )

    columns = ["window_start", "closed_seq", "cnt", "late_cnt"]
    assert rows_of(run_batch(1, 8, 12, 13).result("windows").select(*columns)) == [
        (0, 3, 1, 0)
    ]
    job = run_batch(4, 9, None, 5000, 20, 1)
    ledger_rows = rows_of(job.result("windows").select(*columns))
    assert ledger_rows == [(-7, 1, 0, 1), (0, 3, 1, 2), (7, 7, 4, 0)]
    assert rows_of(job.result("late").select("seq")) == [(8,)]
    quarantined_df = job.result("quarantine/market_events").select("seq", "reason")
    assert rows_of(quarantined_df) == [
        (5, "missing_epoch_ms"),
        (6, "dated_after_arrival"),
    ]


def test_one_file_per_batch_processes_all_files_and_deletes_stale_state(run, tmp_path):
    for seq in range(5):
        add_file(tmp_path, LOGINS, [make_failed_login(seq, 4 * seq)])
    source = Source(LOGINS.path(str(tmp_path)), files_per_batch=1)
    for index, file in enumerate(sorted((tmp_path / "login_events.parquet").iterdir())):
        os.utime(file, (time.time(), time.time() - 100 + index))
    alerts_df = run(logins.login_fail_pattern, source, max_delay_s=0).result("alerts")
    assert rows_of(alerts_df.select("last_seq")) == [(1,), (2,), (3,), (4,)]
    assert not (tmp_path / "out/checkpoint/carried/batch=0").exists()


def test_csv_lines_are_numbered_in_arrival_order_and_malformed_lines_quarantined(
    run, tmp_path
):
    # Synthetic input with one intentionally malformed line.
    (tmp_path / "csv").mkdir()
    source = Source(str(tmp_path / "csv"), "text")
    (tmp_path / "csv/b.csv").write_text(
        "1,a,fail,50\nuser_id,ip,type,time\n1,a,fail,10\n"
    )
    run(logins.login_fail_pairs, source, mode=Mode.CATCH_UP)
    (tmp_path / "csv/a.csv").write_text("1,a,fail,12\r\n1,a,success,12\r\n1,a,fail,12")
    job = run(logins.login_fail_pairs, source)
    assert rows_of(job.result("alerts")) == [(1, 0, 2, 50, 10), (1, 2, 3, 10, 12)]
    quarantined_df = job.result("quarantine/login_events").select(
        "seq", "line", "reason", "bad_field"
    )
    assert rows_of(quarantined_df) == [(1, "user_id,ip,type,time", "bad_number", 0)]


def test_single_log_file_is_streamed_in_configured_time_zone(run, tmp_path):
    # One synthetic request followed by a blank line.
    (tmp_path / "access.log").write_text(
        "10.0.0.1 - - 01/01/1970:08:00:05 +0000 GET /\n\n"
    )
    source = Source(str(tmp_path / "access.log"), "text")
    job = run(urls.ingest_access_log, source, log_zone="Asia/Shanghai")
    assert rows_of(job.result("requests")) == [(0, "10.0.0.1", "-", 5, "GET", "/")]
    assert rows_of(job.result("quarantine/access_log")) == [(1, "", "too_few_fields")]


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    add_file(tmp_path, BEHAVIOR, [view(1, 1, 5)])
    job = StreamJob(
        session, str(tmp_path / "out"), Mode.FOLLOW, max_delay_s=60, trigger_s=1
    )
    source = Source(BEHAVIOR.path(str(tmp_path)))

    def read_counts():
        return (
            rows_of(job.result("counts")) if (job.output / "counts").batch_ids() else []
        )

    def wait_for_count(count):
        deadline = time.monotonic() + 90
        while read_counts() != [(3600, count)]:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.run, traffic.unique_visitors_bitmap, source)
        try:
            wait_for_count(1)
            add_file(tmp_path, BEHAVIOR, [view(2, 1, 6), view(3, 2, 7)])
            wait_for_count(2)
        finally:
            for query in session.streams.active:
                query.stop()
        job_future.result()


def test_wall_clock_job_assigns_windows_by_processing_time(run, tmp_path):
    behaviors = ["CLICK", "CLICK", "UNINSTALL", None]
    add_file(
        tmp_path,
        MARKET_EVENTS,
        prepend_seq((1, behavior, "store", 0, 0) for behavior in behaviors),
    )
    start_time = time.time()
    job = run(
        marketing.channel_behavior_wall_clock, MARKET_EVENTS, windows=Sliding(15, 5)
    )
    rows = rows_of(job.result("counts"))
    first_window_end = rows[0][2]
    assert (
        start_time < first_window_end <= time.time() + 5 and first_window_end % 5 == 0
    )
    assert rows == [
        ("store", behavior, first_window_end + offset, count)
        for behavior, count in ((None, 1), ("CLICK", 2))
        for offset in (0, 5, 10)
    ]


def test_wall_clock_windows_close_while_feed_is_idle(run, tmp_path):
    add_file(tmp_path, MARKET_EVENTS, [(1, 1, "CLICK", "store", None, 0)])
    for sleep_s in (0, 4):
        time.sleep(sleep_s)
        define = marketing.channel_behavior_wall_clock
        windows = Sliding(2, 1)
        job = run(define, MARKET_EVENTS, mode=Mode.CATCH_UP, windows=windows)
    assert (
        rows_of(job.result("counts").drop("window_end")) == [("store", "CLICK", 1)] * 2
    )


@pytest.mark.parametrize("time_type", ["bigint", "timestamp"])
def test_window_counts_support_streaming_and_batch_input(spark, tmp_path, time_type):
    views = [
        view(1, 1, 9),
        view(2, 1, 10),
        view(3, None, 14),
        view(4, 1, None),
        view(5, 2, 500),
    ]
    add_file(tmp_path, BEHAVIOR, views)
    path = BEHAVIOR.path(str(tmp_path))
    stream_df, batch_df = (
        df.withColumn("at", df.epoch_s.cast(time_type))
        for df in (
            spark.readStream.schema(BEHAVIOR.schema).parquet(path),
            spark.read.load(path),
        )
    )

    def collect_stream(counts_df, output_mode):
        writer = (
            counts_df.writeStream.format("memory")
            .queryName("counted")
            .outputMode(output_mode)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return rows_of(spark.table("counted"))

    tumbling_df = tumbling_counts(batch_df, [], "at", 10)
    assert collect_stream(
        tumbling_counts(stream_df, [], "at", 10), "complete"
    ) == rows_of(tumbling_df)

    with pytest.raises(ValueError, match="watermark"):
        sliding_counts(stream_df, ["user_id"], "at", 10, 4)
    input_df = (
        stream_df.withWatermark("at", "5 seconds")
        if time_type == "timestamp"
        else stream_df
    )
    sliding_df = sliding_counts(input_df, ["user_id"], "at", 10, 4, max_delay_s=5)
    closed_windows_df = sliding_counts(batch_df, ["user_id"], "at", 10, 4).filter(
        "window_end < 495"
    )
    assert collect_stream(sliding_df, "append") == rows_of(closed_windows_df)
    plan = sliding_df._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan.partition("Expand")[2]
