"""What live jobs do about wrong dates and silent feeds, and how little they keep."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from shoppulse.operators.arrival import MIN_TIME
from shoppulse.operators.windows import Sliding
from shoppulse.sources.feeds import BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from shoppulse.streaming import items, logins, orders, traffic
from shoppulse.streaming.feedback import Feedback
from shoppulse.streaming.frontier import QUANTILES, Frontier, get_global_event_time
from shoppulse.streaming.job import Mode, Source, StreamJob
from tests.support import add_file, make_failed_login, prepend_seq, rows_of, view

NOON = 1709611200
YEAR = 365 * 86400


def event_time_after(*batches, now=10**9):
    frontier = Frontier(heard_at=0)
    for times in map(sorted, batches):
        upper = (
            [times[int(share * (len(times) - 1))] for share in QUANTILES]
            if times
            else None
        )
        frontier = frontier.after(
            Row(size=len(times), upper=upper), now, max_lead_s=100
        )
    return frontier.time


def test_a_frontier_follows_the_feed_but_not_a_few_strays():
    assert event_time_after([]) == MIN_TIME
    assert event_time_after(range(0, 5001, 10)) == 5000
    assert event_time_after([1, 2, 3, 9000, 9001]) == 3
    assert event_time_after([1] * 950 + [9000] * 50) == 1
    assert event_time_after([1] * 800 + [9000] * 200) == 9000
    assert event_time_after([1, 2], [9000], [3]) == 3
    assert event_time_after([1, 2], [9000, 9001, 9002]) == 9002
    assert event_time_after([1, 2], [9000], [9050]) == 9050
    assert event_time_after([500], [1, 2, 3], []) == 500
    assert event_time_after([90, 95, 150], now=100) == 100


def test_time_passes_over_idle_feeds_only_if_asked_to():
    feeds = [
        Frontier(heard_at=50, time=700),
        Frontier(heard_at=40, time=500),
        Frontier(heard_at=0),
    ]
    assert get_global_event_time(feeds, 55) == MIN_TIME
    assert [get_global_event_time(feeds, now, idle_s=20) for now in (55, 60, 80)] == [
        500,
        700,
        730,
    ]


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def count_state_rows(job: StreamJob) -> int:
    return (
        job.spark.read.format("statestore")
        .load(f"{job.checkpoint.path}/query/step")
        .count()
    )


@pytest.mark.parametrize(
    ("define", "label", "events", "parameters"),
    [
        (traffic.page_views, "counts", "cnt", {}),
        (traffic.page_views_sharded, "counts", "cnt", {}),
        (traffic.unique_visitors, "counts", "cnt", {}),
        (traffic.unique_visitors_approx, "counts", "event_cnt", {}),
        (traffic.unique_visitors_bitmap, "counts", "cnt", {}),
        (traffic.visit_sessions, "visits", "event_cnt", {}),
        (items.hot_items, "rankings", "cnt", {"windows": Sliding(3600, 3600)}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_wrong_dates_cost_no_real_event_and_no_event_on_time_is_stored(
    tmp_path, side_by_side, define, label, events, parameters
):
    def check(spark, define, label, events, parameters):
        folder = tmp_path / define.__name__
        spark.conf.set("spark.sql.shuffle.partitions", "2")

        def deliver(rows, mode=Mode.CATCH_UP):
            add_file(folder, BEHAVIOR, rows)
            job = StreamJob(spark, str(folder / "out"), mode, max_delay_s=60)
            return job.run(define, Source(BEHAVIOR.path(str(folder))), **parameters)

        crowd = [view(seq, seq, NOON) for seq in range(100, 1100)]
        deliver(
            [*crowd, view(1, 1, NOON * 1000), view(2, 2, NOON + YEAR), view(3, 3, None)]
        )
        assert (
            count_stored_rows(folder / "out")
            - count_stored_rows(folder / "out" / label)
            == 2
        )
        deliver([view(seq, seq, NOON + 4000 * (seq > 4)) for seq in range(4, 8)])
        job = deliver([view(8, 9, NOON + 2100), view(9, 9, NOON + 3700)], Mode.FINISH)

        assert (
            sum(count for (count,) in rows_of(job.result(label).select(events))) == 1006
        )
        for output, seq in {
            "too_early": 1,
            "quarantine/user_behavior": 3,
            "too_late": 8,
        }.items():
            assert rows_of(job.result(output).select("seq")) == [(seq,)]
        assert count_stored_rows(folder / "out/checkpoint") == 0
        assert not list((folder / "out/checkpoint/feedback/ticks").iterdir())

    side_by_side(check)


def test_an_ordered_rule_outlives_wrong_dates(run, tmp_path):
    strays = [make_failed_login(4, NOON * 1000), make_failed_login(5, NOON + YEAR)]
    add_file(
        tmp_path,
        LOGINS,
        [*(make_failed_login(seq, NOON, user=seq) for seq in (1, 2, 3)), *strays],
    )
    run(logins.login_fail_pattern, LOGINS, mode=Mode.CATCH_UP, max_delay_s=0)
    add_file(
        tmp_path,
        LOGINS,
        [make_failed_login(6, NOON + 1), make_failed_login(7, NOON + 9, user=2)],
    )
    job = run(logins.login_fail_pattern, LOGINS, mode=Mode.CATCH_UP)
    assert rows_of(job.result("alerts").select("first_seq", "last_seq")) == [(1, 6)]
    assert rows_of(job.result("too_early", "too_late").select("seq")) == [(4,)]


def test_events_after_the_end_of_a_count_are_kept_apart(run, tmp_path):
    for seq in (1, 2):
        add_file(tmp_path, BEHAVIOR, [view(seq, 1, 5)])
        job = run(traffic.page_views, BEHAVIOR)
    assert rows_of(job.result("counts")) == [(3600, 1)]
    assert rows_of(job.result("too_late").select("seq")) == [(2,)]


@pytest.mark.parametrize(("idle_s", "reported"), [(None, []), (1, [(1,)])])
def test_a_payment_outwaits_silent_receipts_after_the_idle_time(
    run, tmp_path, idle_s, reported
):
    add_file(tmp_path, RECEIPTS, [])
    for seq, second in [(1, 10), (2, 100)]:
        add_file(tmp_path, ORDERS, [(seq, seq, "pay", f"t{seq}", second)])
        options = {"mode": Mode.CATCH_UP, "max_delay_s": 0, "idle_s": idle_s}
        job = run(orders.reconcile_payments, ORDERS, RECEIPTS, **options)
        time.sleep(1)
    written = (job.output / "payButNoReceipt").exists()
    assert (
        rows_of(job.result("payButNoReceipt").select("pay_seq")) if written else []
    ) == reported


def test_silence_is_reported_while_it_lasts_and_lets_deadlines_pass(run, tmp_path):
    def watch():
        options = {"max_delay_s": 0, "idle_s": 2, "silence_s": 1, "within_s": 2}
        return run(
            orders.watch_order_feeds, ORDERS, RECEIPTS, mode=Mode.CATCH_UP, **options
        )

    add_file(tmp_path, ORDERS, prepend_seq([(1, "pay", "t", 7), (2, "create", "", 9)]))
    add_file(tmp_path, RECEIPTS, prepend_seq([("u", "card", 9)]))
    assert rows_of(watch().result("feed_alerts")) == []
    time.sleep(4)
    job = watch()
    silent = [(feed.table, "silent", 11, 9) for feed in (ORDERS, RECEIPTS)]
    assert rows_of(job.result("feed_alerts")) == silent
    for label in ("timeout", "payButNoReceipt", "receiptButNoPay"):
        assert job.result(label).count() == 1

    add_file(
        tmp_path,
        RECEIPTS,
        prepend_seq([("t", "card", at) for at in (10, 500, 501)], start=2),
    )
    job = watch()
    resumed = job.result("feed_alerts").filter("kind = 'resumed'")
    assert rows_of(resumed) == [(RECEIPTS.table, "resumed", 500, 9)]
    assert rows_of(job.result("too_late").select("feed", "seq")) == [
        (RECEIPTS.table, 2)
    ]


def test_an_idle_time_needs_a_maximum_delay(run, tmp_path):
    add_file(tmp_path, ORDERS, [])
    with pytest.raises(ValueError, match="maximum delay"):
        run(orders.order_timeouts, ORDERS, idle_s=5)


def test_the_files_that_a_query_lists_stay_level(run, tmp_path, monkeypatch):
    listed, retire = [], Feedback.retire

    def count_and_retire(feedback, *batch_id):
        listed.append(len(feedback.folder.names()))
        retire(feedback, *batch_id)

    monkeypatch.setattr(Feedback, "retire", count_and_retire)
    for seq in range(8):
        add_file(tmp_path, LOGINS, [make_failed_login(seq, seq)])
    for age, file in enumerate(sorted((tmp_path / "login_events.parquet").iterdir())):
        os.utime(file, (1e9 + age, 1e9 + age))
    source = Source(LOGINS.path(str(tmp_path)), files_per_batch=1)
    job = run(logins.login_fail_pairs, source, mode=Mode.CATCH_UP)
    assert job.result("alerts").count() == 7
    assert max(listed) == 2 and job.memory_changes.folder.names() == []


@pytest.mark.parametrize(
    ("define", "feed", "event", "label", "expected"),
    [
        (logins.login_fail_pairs, LOGINS, ("10.0.0.1", "fail"), "alerts", 2),
        (traffic.dedup_behavior, BEHAVIOR, (1, 1, "pv"), "events", 104),
        (traffic.unique_visitors_running, BEHAVIOR, (1, 1, "pv"), "readings", 105),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_state_ends_when_the_feed_has_moved_on(
    tmp_path, side_by_side, define, feed, event, label, expected
):
    def check(spark, define, feed, event, label, expected):
        folder = tmp_path / define.__name__
        later = NOON + 7259
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        deliveries = [
            [(user, *event, NOON) for user in range(99)] + [(99, *event, NOON + YEAR)],
            [(user, *event, later) for user in range(3)],
            [(0, *event, later), (1, *event, later + 1), (50, *event, NOON)],
        ]
        for number, rows in enumerate(deliveries):
            add_file(folder, feed, prepend_seq(rows, 1000 * number))
            job = StreamJob(spark, str(folder / "out"), Mode.CATCH_UP)
            job.run(define, Source(feed.path(str(folder))), keep_s=60)
        assert job.result(label).count() == expected
        assert rows_of(job.result("too_late").select("seq")) == [(2002,)]
        assert 0 < count_state_rows(job) < 15

    side_by_side(check)


def test_a_long_burst_leaves_no_scratch_tables(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "shoppulse.session._shared_folder", lambda _: str(tmp_path / "scratch")
    )
    add_file(
        tmp_path, LOGINS, [make_failed_login(second, second) for second in range(1500)]
    )
    assert run(logins.login_fail_bursts, LOGINS).result("alerts").count() == 500
    assert list((tmp_path / "scratch").iterdir()) == []
