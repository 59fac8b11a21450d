"""Compare each built-in query plan with its reference SQL query."""

import pytest

from shoppulse.plans import (
    feeds,
    feeds_sql,
    items,
    items_sql,
    logins,
    logins_sql,
    marketing,
    marketing_sql,
    orders,
    orders_sql,
    traffic,
    traffic_sql,
    urls,
    urls_sql,
)
from shoppulse.plans.catalog import all_plans
from shoppulse.sources.feeds import BEHAVIOR
from tests.awkward import make_tables, write_tables
from tests.support import assert_same, rows_of, run_sql

STATEMENTS = {
    items.item_view_counts: items_sql.ITEM_VIEW_COUNTS,
    items.hot_items: items_sql.HOT_ITEMS,
    items.hot_items_job: items_sql.HOT_ITEMS,
    items.hot_items_sql_job: items_sql.HOT_ITEMS,
    items.hot_items_report: items_sql.HOT_ITEMS_REPORT,
    items.hot_items_backfill: items_sql.BACKFILLED_HOT_ITEMS,
    items.hot_items_by_category: items_sql.HOT_ITEMS_BY_CATEGORY,
    items.hot_items_without_fraud: items_sql.HOT_ITEMS_WITHOUT_FRAUD,
    items.hot_item_streaks: items_sql.HOT_ITEM_STREAKS,
    items.rising_items: items_sql.RISING_ITEMS,
    items.item_counts_merge: items_sql.ITEM_ACTIVITY,
    items.purchase_funnel: items_sql.PURCHASE_FUNNEL,
    items.next_viewed_items: items_sql.NEXT_VIEWED_ITEMS,
    items.items_bought_together: items_sql.CROSS_SELLING_RULES,
    items.item_browse_rank: items_sql.ITEM_BROWSE_RANK,
    items.event_sequence_job: items_sql.PURCHASE_PATHS,
    traffic.filter_page_views: traffic_sql.PAGE_VIEW_ROWS,
    traffic.page_views: traffic_sql.PAGE_VIEWS,
    traffic.page_views_job: traffic_sql.PAGE_VIEWS,
    traffic.page_views_on_time: traffic_sql.PAGE_VIEWS_ON_TIME,
    traffic.unique_visitors: traffic_sql.UNIQUE_VISITORS,
    traffic.unique_visitors_job: traffic_sql.UNIQUE_VISITORS,
    traffic.unique_visitors_bitmap: traffic_sql.UNIQUE_POSITIONS,
    traffic.unique_visitors_bitmap_job: traffic_sql.UNIQUE_POSITIONS,
    traffic.unique_visitors_running: traffic_sql.RUNNING_POSITIONS,
    traffic.unique_visitors_running_job: traffic_sql.RUNNING_POSITIONS,
    traffic.bitmap_undercount: traffic_sql.BITMAP_UNDERCOUNT,
    traffic.sliding_unique_visitors: traffic_sql.SLIDING_UNIQUE_VISITORS,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    traffic.visit_sessions: traffic_sql.VISIT_SESSIONS,
    traffic.visitor_retention: traffic_sql.VISITOR_RETENTION,
    traffic.dedup_behavior_stream: traffic_sql.DEDUPLICATED_BEHAVIOR,
    traffic.keyed_window_counts: traffic_sql.KEYED_WINDOW_COUNTS,
    urls.filter_get_requests: urls_sql.GET_REQUESTS,
    urls.url_view_counts: urls_sql.URL_VIEW_COUNTS,
    urls.counts_with_lateness: urls_sql.URL_COUNTS_WITH_LATENESS,
    urls.url_counts_with_lateness: urls_sql.URL_COUNTS_WITH_LATENESS,
    urls.hot_urls: urls_sql.HOT_URLS,
    urls.hot_urls_job: urls_sql.HOT_URLS,
    urls.hot_url_corrections: urls_sql.HOT_URL_CORRECTIONS,
    urls.late_requests: urls_sql.LATE_REQUESTS,
    urls.hot_pages: urls_sql.HOT_PAGES,
    marketing.filter_not_uninstall: marketing_sql.NON_UNINSTALL_EVENTS,
    marketing.channel_behavior_counts: marketing_sql.CHANNEL_COUNTS_BY_ARRIVAL,
    marketing.channel_behavior_job: marketing_sql.CHANNEL_COUNTS_BY_ARRIVAL,
    marketing.channel_behavior_event_time: marketing_sql.CHANNEL_COUNTS_BY_EVENT_TIME,
    marketing.live_window_ledger: marketing_sql.WINDOW_LEDGER,
    marketing.channel_funnel: marketing_sql.CHANNEL_FUNNEL,
    marketing.install_attribution: marketing_sql.INSTALL_ATTRIBUTION,
    marketing.install_survival: marketing_sql.INSTALL_SURVIVAL,
    marketing.cap_ad_clicks: marketing_sql.BILLABLE_CLICKS,
    marketing.ad_blacklist: marketing_sql.AD_BLACKLIST,
    marketing.province_ad_clicks: marketing_sql.PROVINCE_AD_CLICKS,
    marketing.province_ad_clicks_job: marketing_sql.PROVINCE_AD_CLICKS,
    marketing.top_ads_by_province: marketing_sql.TOP_ADS_BY_PROVINCE,
    marketing.ad_fraud_geo_rollup: marketing_sql.AD_FRAUD_GEO_ROLLUP,
    marketing.ad_click_conversions: marketing_sql.AD_CLICK_CONVERSIONS,
    logins.login_fail_bursts: logins_sql.FAIL_BURSTS,
    logins.login_fail_bursts_job: logins_sql.FAIL_BURSTS,
    logins.login_fail_pairs: logins_sql.FAIL_PAIRS_BY_ARRIVAL,
    logins.login_fail_pairs_job: logins_sql.FAIL_PAIRS_BY_ARRIVAL,
    logins.login_fail_pairs_event_time: logins_sql.FAIL_PAIRS_BY_EVENT_TIME,
    logins.login_fail_pattern: logins_sql.FAIL_PATTERN,
    logins.login_fail_pattern_job: logins_sql.FAIL_PATTERN,
    logins.login_fail_pattern_of_three: logins_sql.FAIL_PATTERN_OF_THREE,
    logins.login_pattern_on_time: logins_sql.FAIL_PATTERN_ON_TIME,
    logins.login_fail_incidents: logins_sql.FAIL_INCIDENTS,
    logins.login_spraying_addresses: logins_sql.SPRAYING_ADDRESSES,
    logins.login_takeover_suspects: logins_sql.TAKEOVER_SUSPECTS,
    logins.login_attack_rings: logins_sql.ATTACK_RINGS,
    logins.blacklist_proximity: logins_sql.BLACKLIST_PROXIMITY,
    logins.user_risk_profile: logins_sql.USER_RISK_PROFILE,
    orders.orders_paid_in_time: orders_sql.ORDERS_PAID_IN_TIME,
    orders.orders_timed_out: orders_sql.ORDERS_TIMED_OUT,
    orders.order_timeout_pattern_job: orders_sql.ORDER_OUTCOMES,
    orders.order_payment_status: orders_sql.PAYMENT_STATUSES,
    orders.order_payment_status_job: orders_sql.PAYMENT_STATUSES,
    orders.order_state_upsert: orders_sql.ORDER_STATES,
    orders.order_pay_latency: orders_sql.PAY_LATENCY,
    orders.open_orders_backlog: orders_sql.OPEN_ORDERS_BACKLOG,
    orders.filter_payments: orders_sql.PAYMENT_ROWS,
    orders.pay_receipt_interval_join: orders_sql.PAY_RECEIPT_PAIRS,
    orders.pay_receipt_join_job: orders_sql.PAY_RECEIPT_PAIRS,
    orders.reconcile_payments: orders_sql.RECONCILIATION,
    orders.reconcile_payments_job: orders_sql.RECONCILIATION,
    orders.payments_without_receipt: orders_sql.PAYMENTS_WITHOUT_RECEIPT,
    orders.receipts_without_payment: orders_sql.RECEIPTS_WITHOUT_PAYMENT,
    orders.reconciliation_daily_summary: orders_sql.DAILY_RECONCILIATION,
    orders.order_settlement: orders_sql.ORDER_SETTLEMENT,
    orders.payment_channel_outages: orders_sql.CHANNEL_OUTAGES,
    orders.reused_transactions: orders_sql.REUSED_TRANSACTIONS,
    orders.route_order_outputs: orders_sql.ROUTED_OUTPUTS,
    orders.open_transactions_job: orders_sql.OPEN_TRANSACTIONS,
    orders.silent_feed_watch_job: orders_sql.DEADLINES_AND_SILENCES,
    feeds.ingest_user_behavior: feeds_sql.TYPED_BEHAVIOR,
    feeds.ingest_ad_clicks: feeds_sql.TYPED_AD_CLICKS,
    feeds.ingest_logins: feeds_sql.TYPED_LOGINS,
    feeds.ingest_order_events: feeds_sql.TYPED_ORDER_EVENTS,
    feeds.ingest_receipts: feeds_sql.TYPED_RECEIPTS,
    feeds.ingest_access_log: feeds_sql.PARSED_REQUESTS,
    feeds.ingest_market_events: feeds_sql.VALID_MARKET_EVENTS,
    feeds.quarantine_feed_lines: feeds_sql.QUARANTINED_LINES,
    feeds.feed_file_gate: feeds_sql.FILE_VERDICTS,
    feeds.feed_quality_profile: feeds_sql.QUALITY_PROFILE,
    feeds.feed_disorder_profile: feeds_sql.DISORDER_PROFILE,
    feeds.event_clock_guard_job: feeds_sql.MISTIMED_EVENTS,
}


def _name(plan) -> str:
    return plan.__name__


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_tables())


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_tables(), [])
    )


@pytest.mark.parametrize("plan", STATEMENTS, ids=_name)
def test_matches_sql_on_sample_tables(plan, sample_tables, side_by_side):
    def check(spark, plan):
        data_dir = sample_tables / "sf0.001"
        assert_same(plan(spark, str(data_dir)), run_sql(data_dir, STATEMENTS[plan]))

    side_by_side(check)


@pytest.mark.parametrize("plan", STATEMENTS, ids=_name)
def test_matches_sql_on_edge_case_tables(
    plan, awkward_tables, tiny_pieces, side_by_side
):
    def check(spark, plan):
        expected = run_sql(awkward_tables, STATEMENTS[plan])
        assert expected.num_rows > 0
        assert_same(plan(spark, str(awkward_tables)), expected)

    side_by_side(check)


@pytest.mark.parametrize("plan", all_plans(), ids=_name)
def test_handles_empty_tables(plan, empty_tables, side_by_side):
    def check(spark, plan):
        result = plan(spark, str(empty_tables))
        if plan is feeds.feed_quality_profile:
            assert_same(result, run_sql(empty_tables, feeds_sql.QUALITY_PROFILE))
        else:
            assert rows_of(result) == []

    side_by_side(check)


@pytest.mark.parametrize(
    "plan", [traffic.page_views_salted, traffic.page_views_sharded_job], ids=_name
)
def test_shard_counts_are_balanced_and_sum_to_total(spark, plan, tmp_path):
    skewed_views = [(10_000 + 4 * i, 1, 1, 1, "pv", 5) for i in range(1000)]
    data_dir = write_tables(
        tmp_path, {BEHAVIOR: make_tables()[BEHAVIOR] + skewed_views}
    )
    result = plan(spark, str(data_dir))
    assert_same(
        result.select("window_end", "cnt"), run_sql(data_dir, traffic_sql.PAGE_VIEWS)
    )
    rows = rows_of(result)
    assert any(total >= 1000 for *_, total in rows)
    for _, *shard_counts, total in rows:
        assert len(shard_counts) == 4 and sum(shard_counts) == total
        assert total < 1000 or all(
            0.15 <= count / total <= 0.35 for count in shard_counts
        )


def test_alert_messages_include_subject(spark, awkward_tables):
    alerts = orders.alert_feed(spark, str(awkward_tables))
    assert_same(
        alerts.drop("message"),
        run_sql(awkward_tables, orders_sql.ALERTS_WITHOUT_MESSAGES),
    )
    assert len({alert_type for alert_type, *_ in rows_of(alerts)}) == 4
    for subject, message in rows_of(alerts.select("subject", "message")):
        assert message.endswith(".") and (subject or "") in message
