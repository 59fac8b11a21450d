"""Tests that each streaming job, restarted between input batches, matches the single-pass result."""

from collections.abc import Callable
from dataclasses import dataclass

import pytest

from shoppulse.analytics.orders import OUTCOMES, PAYMENT_STATUSES
from shoppulse.analytics.payments import RECONCILIATION_STATUSES
from shoppulse.plans import (
    feeds_sql,
    items_sql,
    logins_sql,
    marketing_sql,
    orders_sql,
    traffic_sql,
    urls_sql,
)
from shoppulse.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKET_EVENTS,
    ORDERS,
    RECEIPTS,
    Feed,
)
from shoppulse.streaming import (
    guard,
    items,
    ledger,
    logins,
    marketing,
    orders,
    sequences,
    traffic,
    urls,
)
from shoppulse.streaming.job import Mode, Source, StreamJob
from tests.awkward import MAX_DISORDER_S, make_tables
from tests.support import add_file, assert_same, split_into_chunks, rows_of, run_sql


@dataclass
class JobCase:
    define: Callable
    feeds: list[Feed]
    outputs: dict[tuple[str, ...], str]

    def __str__(self) -> str:
        return self.define.__name__


CASES = [
    JobCase(items.hot_items, [BEHAVIOR], {("rankings",): items_sql.HOT_ITEMS}),
    JobCase(traffic.page_views, [BEHAVIOR], {("counts",): traffic_sql.PAGE_VIEWS}),
    JobCase(
        traffic.page_views_on_time,
        [BEHAVIOR],
        {("counts",): traffic_sql.PAGE_VIEWS_ON_TIME},
    ),
    JobCase(
        traffic.unique_visitors, [BEHAVIOR], {("counts",): traffic_sql.UNIQUE_VISITORS}
    ),
    JobCase(
        traffic.unique_visitors_bitmap,
        [BEHAVIOR],
        {("counts",): traffic_sql.UNIQUE_POSITIONS},
    ),
    JobCase(
        traffic.unique_visitors_running,
        [BEHAVIOR],
        {("readings",): traffic_sql.RUNNING_POSITIONS},
    ),
    JobCase(
        traffic.visit_sessions, [BEHAVIOR], {("visits",): traffic_sql.VISIT_SESSIONS}
    ),
    JobCase(
        traffic.dedup_behavior,
        [BEHAVIOR],
        {("events",): traffic_sql.DEDUPLICATED_BEHAVIOR},
    ),
    JobCase(
        urls.ingest_access_log, [ACCESS_LOG], {("requests",): feeds_sql.PARSED_REQUESTS}
    ),
    JobCase(
        urls.hot_urls,
        [ACCESS_LOG],
        {
            ("rankings",): urls_sql.HOT_URLS,
            ("counts",): urls_sql.URL_COUNTS_WITH_LATENESS,
            ("late",): urls_sql.LATE_REQUESTS,
            ("requests",): feeds_sql.PARSED_REQUESTS,
            ("quarantine/access_log",): (
                f"FROM access_log ANTI JOIN ({feeds_sql.PARSED_REQUESTS}) USING (seq)"
            ),
        },
    ),
    JobCase(
        urls.url_counts, [ACCESS_LOG], {("counts",): urls_sql.URL_COUNTS_WITH_LATENESS}
    ),
    JobCase(urls.late_requests, [ACCESS_LOG], {("late",): urls_sql.LATE_REQUESTS}),
    JobCase(
        marketing.ingest_market_events,
        [MARKET_EVENTS],
        {("events",): feeds_sql.VALID_MARKET_EVENTS},
    ),
    JobCase(
        marketing.channel_behavior,
        [MARKET_EVENTS],
        {("counts",): marketing_sql.CHANNEL_COUNTS_BY_ARRIVAL},
    ),
    JobCase(
        marketing.province_ad_clicks,
        [AD_CLICKS],
        {
            ("counts",): marketing_sql.PROVINCE_AD_CLICKS,
            (
                "blacklist",
            ): f"SELECT * EXCLUDE (dropped_cnt) FROM ({marketing_sql.AD_BLACKLIST})",
        },
    ),
    JobCase(
        ledger.window_ledger,
        [MARKET_EVENTS],
        {("windows",): marketing_sql.WINDOW_LEDGER},
    ),
    JobCase(logins.login_fail_bursts, [LOGINS], {("alerts",): logins_sql.FAIL_PERIODS}),
    JobCase(
        logins.login_fail_pairs,
        [LOGINS],
        {("alerts",): logins_sql.FAIL_PAIRS_BY_ARRIVAL},
    ),
    JobCase(
        logins.login_fail_pattern, [LOGINS], {("alerts",): logins_sql.FAIL_PATTERN}
    ),
    JobCase(
        logins.login_pattern_on_time,
        [LOGINS],
        {("alerts",): logins_sql.FAIL_PATTERN_ON_TIME},
    ),
    JobCase(
        logins.login_spraying_addresses,
        [LOGINS],
        {("alerts",): logins_sql.SPRAYING_ADDRESSES},
    ),
    JobCase(orders.order_timeouts, [ORDERS], {OUTCOMES: orders_sql.ORDER_OUTCOMES}),
    JobCase(
        orders.order_payment_status,
        [ORDERS],
        {PAYMENT_STATUSES: orders_sql.PAYMENT_STATUSES},
    ),
    JobCase(orders.order_state, [ORDERS], {("orders",): orders_sql.ORDER_STATES}),
    JobCase(
        orders.pay_receipt_join,
        [ORDERS, RECEIPTS],
        {("pairs",): orders_sql.PAY_RECEIPT_PAIRS},
    ),
    JobCase(
        orders.reconcile_payments,
        [ORDERS, RECEIPTS],
        {RECONCILIATION_STATUSES: orders_sql.RECONCILIATION},
    ),
    JobCase(
        orders.watch_order_feeds,
        [ORDERS, RECEIPTS],
        {
            ("feed_alerts",): (
                "SELECT feed, kind, ts, silent_since_ts AS last_heard_ts"
                f" FROM ({orders_sql.DEADLINES_AND_SILENCES}) WHERE seq IS NULL"
            ),
            OUTCOMES: orders_sql.ORDER_OUTCOMES,
            RECONCILIATION_STATUSES: orders_sql.RECONCILIATION,
        },
    ),
    JobCase(
        sequences.purchase_paths,
        [BEHAVIOR],
        {
            ("matched", "timeout"): (
                "SELECT start_seq AS view_seq, second_seq AS keep_seq, third_seq AS buy_seq, status"
                f" FROM ({items_sql.PURCHASE_PATHS})"
            )
        },
    ),
    JobCase(
        guard.guard_clock,
        [MARKET_EVENTS],
        {
            ("no_time", "too_early", "too_late"): (
                "SELECT seq, reason, median_ms AS median, watermark_ms AS watermark"
                f" FROM ({feeds_sql.MISTIMED_EVENTS})"
            ),
            ("tally",): (
                "SELECT coalesce(reason, 'admitted') AS verdict, count(*) AS cnt FROM market_events"
                f" LEFT JOIN ({feeds_sql.MISTIMED_EVENTS}) USING (seq) GROUP BY ALL"
            ),
        },
    ),
]


def run_incrementally_and_check(spark, case, tables, job_dir, max_delay_s) -> int:
    """Run the job after each of three input batches, then finish it and verify its outputs.

    Returns the row count of the first output before the final run, or 0 if max_delay_s is 0 or None.
    """

    def run_job(mode: Mode) -> StreamJob:
        job = StreamJob(spark, str(job_dir / "out"), mode, max_delay_s)
        return job.run(
            case.define, *(Source(feed.path(str(job_dir))) for feed in case.feeds)
        )

    spark.conf.set("spark.sql.shuffle.partitions", "2")
    for chunks in zip(*(split_into_chunks(tables[feed], 3) for feed in case.feeds)):
        for feed, chunk in zip(case.feeds, chunks):
            add_file(job_dir, feed, chunk[::-1])
        job = run_job(Mode.CATCH_UP)
    incremental_row_count = (
        len(rows_of(job.result(*next(iter(case.outputs))))) if max_delay_s else 0
    )

    job = run_job(Mode.FINISH)
    for labels, reference_sql in case.outputs.items():
        expected = run_sql(job_dir, reference_sql)
        assert_same(job.result(*labels).select(*expected.column_names), expected)
    return incremental_row_count


@pytest.mark.parametrize("case", CASES, ids=str)
def test_writes_incrementally_and_resumes_from_checkpoint(case, tmp_path, side_by_side):
    def check(spark, case):
        tables = make_tables(seed=2, reset_clocks=False)
        assert (
            run_incrementally_and_check(
                spark, case, tables, tmp_path / str(case), MAX_DISORDER_S + 20
            )
            > 0
        )

    side_by_side(check)


WATERMARKED_JOBS = (items.hot_items, traffic.page_views, traffic.visit_sessions)
WATERMARKED_JOBS += (
    marketing.province_ad_clicks,
    orders.pay_receipt_join,
    orders.reconcile_payments,
)


@pytest.mark.parametrize(
    "case", [case for case in CASES if case.define in WATERMARKED_JOBS], ids=str
)
def test_late_events_are_accepted_without_max_delay(case, tmp_path, side_by_side):
    def check(spark, case):
        run_incrementally_and_check(
            spark, case, make_tables(seed=3), tmp_path / str(case), max_delay_s=None
        )

    side_by_side(check)
