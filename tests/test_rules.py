"""Boundary tests for the business rules, using handwritten events."""

from datetime import date

import pytest

from shoppulse.analytics import (
    ads,
    baskets,
    items,
    logins,
    marketing,
    orders,
    payments,
    quality,
    reports,
    traffic,
)
from shoppulse.operators.windows import Sliding
from shoppulse.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKET_EVENTS,
    ORDERS,
    RECEIPTS,
)
from tests.support import make_events_df, executed_plan, rows_of

LOCAL_MIDNIGHT = 16 * 3600


def make_login_attempts(spark, script: str):
    """Build one user's logins in arrival order: 'f10 s11' fails at time 10 and succeeds at 11."""
    event_types = {"f": "fail", "s": "success", "n": None}
    return make_events_df(
        spark,
        LOGINS,
        [(1, "a", event_types[token[0]], int(token[1:])) for token in script.split()],
    )


def order(spark, script: str):
    """Build one order's events in arrival order: 'c0 p5' is created at time 0 and paid at 5."""
    event_types = {"c": "create", "p": "pay", "m": "modify"}
    return make_events_df(
        spark,
        ORDERS,
        [(1, event_types[token[0]], "", int(token[1:])) for token in script.split()],
    )


def make_payments_and_receipts(spark, pay_times, receipt_times):
    pay_events = make_events_df(
        spark, ORDERS, [(1, "pay", "t", ts) for ts in pay_times]
    )
    return pay_events, make_events_df(
        spark, RECEIPTS, [("t", "card", ts) for ts in receipt_times]
    )


def test_hot_items_excludes_window_end_and_breaks_ties_by_lowest_id(spark):
    views = [
        (1, 20, 1, "pv", 9),
        (1, 10, 1, "pv", 10),
        (1, 30, 1, "PV", 9),
        (1, None, 1, "pv", 9),
    ]
    behavior = make_events_df(spark, BEHAVIOR, views)
    windows = Sliding(10, 5)
    expected = [(10, 1, 20, 1), (15, 1, 10, 1), (20, 1, 10, 1)]
    assert rows_of(items.hot_items(behavior, 1, windows)) == expected
    for df in (behavior.limit(0), behavior):
        items.register_hot_items_sql(df)
    sql_result = spark.sql("SELECT * FROM hot_items(1, size_s => 10, slide_s => 5)")
    assert rows_of(sql_result) == expected


def test_bitmap_counts_colliding_visitors_once(spark):
    behavior = make_events_df(
        spark, BEHAVIOR, [(user, 1, 1, None, 5) for user in (1, 5, 2, 1, None)]
    )
    assert rows_of(traffic.unique_visitors(behavior)) == [(3600, 3)]
    assert rows_of(traffic.unique_visitors_bitmap(behavior, bits=2)) == [(3600, 2)]
    running_counts = traffic.unique_visitors_running(behavior, bits=2)
    assert [count for *_, count in rows_of(running_counts)] == [1, 1, 2, 2]


@pytest.mark.parametrize(
    ("made", "kept", "warned"), [(99, 99, 0), (100, 99, 1), (101, 99, 1)]
)
def test_click_cap_drops_hundredth_and_later_clicks(spark, made, kept, warned):
    clicks = make_events_df(
        spark, AD_CLICKS, [(1, 2, "north", "a", made - n) for n in range(made)]
    )
    assert rows_of(ads.cap_ad_clicks(clicks).select("ts")) == [
        (n + 1,) for n in range(kept)
    ]
    blacklist_row = (1, 2, date(1970, 1, 1), made - 99, 100, made - 99)
    assert rows_of(ads.ad_blacklist(clicks)) == [blacklist_row] * warned


def test_click_cap_applies_per_ad_and_local_day_and_always_keeps_first_click(spark):
    ad_offsets = [(2, -2), (2, -1), (3, -1), (2, 0), (2, 1)]
    clicks = make_events_df(
        spark,
        AD_CLICKS,
        [(1, ad, None, None, LOCAL_MIDNIGHT + offset) for ad, offset in ad_offsets],
    )
    capped_local = ads.cap_ad_clicks(clicks, ads.ClickCapConfig(limit=1))
    assert rows_of(capped_local.select("seq")) == [(1,), (3,), (4,)]
    capped_utc = ads.cap_ad_clicks(clicks, ads.ClickCapConfig(limit=1, zone="+00:00"))
    assert rows_of(capped_utc.select("seq")) == [(1,), (3,)]


@pytest.mark.parametrize(
    ("script", "bursts", "pairs", "patterns"),
    [
        ("f0 f2", [(0, 2)], [(0, 2)], [(0, 2)]),
        ("f0 f3 f8", [], [], [(0, 3)]),
        ("f0 n1 f1", [], [], []),
        ("f0 f1 s2", [], [(0, 1)], [(0, 1)]),
        ("f0 f1 s3", [(0, 1)], [(0, 1)], [(0, 1)]),
        ("f0 s0 f0 f2", [(0, 2)], [(0, 2)], [(0, 2)]),
        (
            "f4 f0 f2 f3",
            [(0, 2), (3, 4)],
            [(0, 2), (2, 3), (3, 4)],
            [(0, 2), (2, 3), (3, 4)],
        ),
    ],
)
def test_login_failure_rules_differ_at_boundaries(
    script, bursts, pairs, patterns, side_by_side
):
    def check(spark, script, bursts, pairs, patterns):
        rules = (
            logins.login_fail_bursts,
            logins.login_fail_pairs,
            logins.login_fail_pattern,
        )
        results = [
            rule(make_login_attempts(spark, script)).select("first_ts", "last_ts")
            for rule in rules
        ]
        assert list(map(rows_of, results)) == [bursts, pairs, patterns]

    side_by_side(check)


def test_out_of_order_failure_always_alerts_in_arrival_order_mode(spark):
    pairs = logins.login_fail_pairs(
        make_login_attempts(spark, "f100 f0 f3"), order=logins.ARRIVAL_ORDER
    )
    assert rows_of(pairs) == [(1, 1, 2, 100, 0)]


def test_three_failure_pattern_has_exclusive_time_bound(spark, tiny_pieces):
    matches = logins.login_fail_pattern(
        make_login_attempts(spark, "f0 f1 f4 f5 f9 s9 f9 f9"), times=3
    )
    assert rows_of(matches) == [(1, 1, 3, 0, 4), (1, 2, 4, 1, 5)]


@pytest.mark.parametrize("period_s", [0, 2, 6, 1500])
def test_burst_periods_match_reference_over_an_hour_of_failures(
    spark, tiny_pieces, period_s
):
    timestamps = [ts for ts in range(-700, 3000) if ts % 11 and not 1190 < ts < 1850]
    periods = []
    for ts in timestamps:
        if periods and ts <= periods[-1][0] + period_s:
            periods[-1].append(ts)
        else:
            periods.append([ts])
    failures = make_login_attempts(spark, " ".join(f"f{ts}" for ts in timestamps))
    bursts = logins.login_fail_bursts(failures, period_s, min_fails=1)
    expected = [(period[0], period[-1], len(period)) for period in periods]
    assert rows_of(bursts.select("first_ts", "last_ts", "cnt")) == expected


@pytest.mark.parametrize(
    ("script", "outcomes", "statuses"),
    [
        ("c0 m1 p899", ["payed"], ["payed"]),
        ("c0 p900", ["timeout"], ["payed"]),
        ("c0 p901", ["timeout"], ["pay timeout", "payed timeout"]),
        ("p5 c5", ["timeout"], ["payed timeout", "pay timeout"]),
        ("c0 c500 p1000", ["timeout", "payed"], ["payed"]),
        ("c0 c1 p1 p2", ["payed", "payed"], ["payed", "payed timeout"]),
    ],
)
def test_order_timeout_rules_differ_at_boundaries(
    script, outcomes, statuses, side_by_side
):
    def check(spark, script, outcomes, statuses):
        events = order(spark, script)
        assert [row[4] for row in rows_of(orders.order_outcomes(events))] == outcomes
        assert [
            row[2] for row in rows_of(orders.order_payment_status(events))
        ] == statuses

    side_by_side(check)


def test_interval_join_matches_receipts_from_3s_before_to_5s_after_payment(spark):
    pairs = payments.pay_receipt_interval_join(
        *make_payments_and_receipts(spark, [0], [-4, -3, 0, 5, 6])
    )
    assert rows_of(pairs.select("receipt_ts")) == [(-3,), (0,), (5,)]


@pytest.mark.parametrize(
    ("paid", "received", "expected"),
    [
        ([0], [5], [(0, 5)]),
        ([0], [6], [(None, 6), (0, None)]),
        ([3], [0], [(3, 0)]),
        ([4], [0], [(None, 0), (4, None)]),
        ([0, 1], [2], [(0, None), (1, 2)]),
        ([1, 3], [0, 2, 4], [(None, 4), (1, 0), (3, 2)]),
        ([0, 0], [0, 0], [(None, 0), (0, None), (0, 0)]),
    ],
)
def test_reconciliation_matches_one_to_one(paid, received, expected, side_by_side):
    def check(spark, paid, received, expected):
        reconciled = payments.reconcile_payments(
            *make_payments_and_receipts(spark, paid, received)
        )
        assert rows_of(reconciled.select("pay_ts", "receipt_ts")) == expected

    side_by_side(check)


def test_report_lists_urls_in_rank_order(spark):
    rows = [(60, 2, "/é", 1), (60, 1, "/100%", 4)]
    ranking = spark.createDataFrame(
        rows, "window_end long, rank long, url string, cnt long"
    )
    text = "Window ending 1970-01-01 00:01:00 UTC\nTOP1 url=/100% views=4\nTOP2 url=/é views=1"
    assert rows_of(reports.ranking_report(ranking, "url")) == [
        (60, 2, "/100%,/é", text)
    ]


def test_burst_detection_handles_months_of_failures_without_window_operator(spark):
    timestamps = [
        600 * block + offset for block in range(16_000) for offset in (599, 600)
    ]
    bursts = logins.login_fail_bursts(
        make_login_attempts(spark, " ".join(f"f{ts}" for ts in timestamps))
    )
    assert rows_of(bursts.select("first_ts", "cnt")) == [
        (ts, 2) for ts in timestamps[::2]
    ]
    assert "Window" not in executed_plan(bursts)


def test_hot_items_sql_requires_window_size_to_be_multiple_of_slide(spark):
    session = spark.newSession()
    items.register_hot_items_sql(
        make_events_df(session, BEHAVIOR, [(1, 1, 1, "pv", 0), (1, 1, 1, "pv", 5)])
    )
    window_counts = session.sql("SELECT window_end, cnt FROM hot_items(5, 8, 4)")
    assert rows_of(window_counts) == [(4, 1), (8, 2), (12, 1)]
    with pytest.raises(Exception, match="multiple of slide_s"):
        session.sql("SELECT * FROM hot_items(5, 10, 4)").collect()


def test_each_item_in_frequent_itemset_yields_association_rule(spark):
    user_baskets = {1: [2, 10, 30, 30], 2: [2, 10, 30, 40], 3: [2, 10], 4: [2]}
    purchases = [
        (user, item, 1, "buy", None)
        for user, basket in user_baskets.items()
        for item in basket
    ]
    rules = rows_of(
        baskets.items_bought_together(make_events_df(spark, BEHAVIOR, purchases))
    )
    assert len(rules) == 9
    assert ("10,30", 2, 2, 1.0, 1.0) in rules and ("2,10", 30, 2, 2 / 3, 4 / 3) in rules


def test_outage_spans_empty_periods_and_ends_when_only_half_of_payments_are_slow(spark):
    lags = [
        (0, 6),
        (1, 6),
        (2, 5),
        (900, 60),
        (1200, 6),
        (1201, 0),
        (1500, 9),
        (1501, 9),
    ]
    pay_rows = [(1, "pay", f"t{ts}", ts) for ts, _ in lags]
    receipt_rows = [(f"t{ts}", None, ts + lag) for ts, lag in lags] + [
        ("t2", "card", 99)
    ]
    inputs = make_events_df(spark, ORDERS, pay_rows), make_events_df(
        spark, RECEIPTS, receipt_rows
    )
    assert rows_of(payments.payment_channel_outages(*inputs)) == [(None, 0, 1200, 4, 3)]


def test_feed_becomes_idle_one_second_after_threshold(spark):
    events = spark.createDataFrame(
        [("a", 0), ("a", 11), ("a", 23), ("b", 19)], ["feed", "epoch_s"]
    )
    assert rows_of(quality.detect_idle_feeds(events, through=30, silence_s=10)) == [
        ("a", "resumed", 23, 11),
        ("a", "silent", 22, 11),
        ("b", "silent", 30, 19),
    ]


def test_install_survival_right_censors_recent_installs(spark):
    events = [
        (1, "UNINSTALL", 0),
        (1, "INSTALL", 1),
        (1, "INSTALL", 2),
        (1, "UNINSTALL", 4),
    ]
    events += [
        (2, "UNINSTALL", 1),
        (2, "INSTALL", 1),
        (3, "INSTALL", 4),
        (4, "INSTALL", 4),
    ]
    events += [(5, "CLICK", 5), (3, "UNINSTALL", 99)]
    hour_ms = 3_600_000
    rows = [
        (device, action, "store", hour * hour_ms, 9 * hour_ms)
        for device, action, hour in events
    ]
    assert rows_of(
        marketing.install_survival(make_events_df(spark, MARKET_EVENTS, rows))
    ) == [
        ("store", 0, 4, 1, 0, 0.75),
        ("store", 1, 3, 0, 2, 0.75),
        ("store", 3, 1, 1, 0, 0.0),
    ]
