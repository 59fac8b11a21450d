"""Compare sketch-based estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import payments, sketches
from shoppulse.analytics.traffic import unique_visitors
from shoppulse.batch.publish import store_audiences
from shoppulse.batch.visitor_memory import mark_returning_visitors
from shoppulse.plans import traffic, urls
from shoppulse.sources.feeds import BEHAVIOR, ORDERS, RECEIPTS
from tests.awkward import make_tables, write_tables
from tests.support import make_events_df, sort_rows, rows_of

DAY = 86400


def make_visits(spark, day: int, first_user_id: int, num_users: int):
    """Build two events in different hours per consecutive user ID, plus some null-user rows."""
    return spark.range(-4, 2 * num_users).selectExpr(
        "id AS seq",
        f"if(id < 0, NULL, {first_user_id} + id div 2) AS user_id",
        "1L AS item_id",
        "1L AS category_id",
        "CAST(NULL AS STRING) AS behavior",
        f"{day * DAY}L + 3600 * pmod(id, 2) AS epoch_s",
    )


def is_near(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def shop_day(epoch_s: int) -> date:
    return date(1970, 1, 1) + timedelta(days=(epoch_s + 8 * 3600) // DAY)


def test_reach_and_returning_visitors_are_exact_on_small_dirty_input(spark, tmp_path):
    rows = make_tables()[BEHAVIOR]
    data_dir = str(write_tables(tmp_path, {BEHAVIOR: rows}))
    audiences = defaultdict(list)
    daily_counts = Counter()
    for _, user, _, category, _, ts in rows:
        if user is not None and ts is not None:
            daily_counts[shop_day(ts), user] += 1
            for day in (None, shop_day(ts)):
                audiences[category, day].append(user)

    assert rows_of(traffic.category_reach_summaries(spark, data_dir)) == sort_rows(
        (category, day, len(users), len(set(users)))
        for (category, day), users in audiences.items()
        if category is not None
    )
    assert rows_of(traffic.returning_visitor_filter(spark, data_dir)) == sort_rows(
        (
            day,
            user,
            count,
            any(
                other_user == user and other_day < day
                for other_day, other_user in daily_counts
            ),
        )
        for (day, user), count in daily_counts.items()
    )


def test_heavy_hitters_are_exact_on_small_dirty_input(spark, tmp_path):
    data_dir = str(write_tables(tmp_path, make_tables()))
    requests = rows_of(urls.filter_get_requests(spark, data_dir).select("ts", "url"))
    totals = Counter(shop_day(ts) for ts, _ in requests)
    counts = Counter((shop_day(ts), url) for ts, url in requests)
    exact_rows = {
        (day, url, count, totals[day]) for (day, url), count in counts.items()
    }

    def filter_by_share(min_share: float) -> set:
        return {row for row in exact_rows if row[2] >= min_share * row[3]}

    assert (
        filter_by_share(0.01)
        <= set(rows_of(urls.heavy_hitter_urls(spark, data_dir)))
        <= filter_by_share(0.005)
    )


def test_hourly_visitor_estimates_are_accurate_at_low_and_high_cardinality(
    spark, tmp_path
):
    cardinalities = [1, 40, 3000, 200_000]
    for day, num_users in enumerate(cardinalities):
        make_visits(spark, day, -7, num_users).write.parquet(
            BEHAVIOR.path(str(tmp_path)), mode="append"
        )
    rows = rows_of(traffic.unique_visitors_approx(spark, str(tmp_path)))
    assert [event_cnt for _, event_cnt, _ in rows] == sorted(cardinalities * 2)
    assert all(is_near(visitors, event_cnt) for _, event_cnt, visitors in rows)
    estimates = rows_of(
        unique_visitors(BEHAVIOR.read(spark, str(tmp_path)), approx=True)
    )
    assert all(
        map(is_near, (visitors for _, visitors in estimates), sorted(cardinalities * 2))
    )


def test_reach_uses_compact_stored_sketches_and_deduplicates_users(spark, tmp_path):
    store_audiences(make_visits(spark, 0, 0, 100_000), str(tmp_path))
    stored = store_audiences(make_visits(spark, 1, 60_000, 50_000), str(tmp_path))
    assert stored.agg(F.max(F.length("audience"))).first()[0] < 17_000
    overall, first_day, second_day = (
        row[2:] for row in rows_of(sketches.category_reach(stored))
    )
    assert overall[0] == 300_000 and is_near(overall[1], 110_000)
    assert is_near(first_day[1], 100_000) and is_near(second_day[1], 50_000)


def test_finds_heavy_hitters_when_url_cardinality_exceeds_sketch_capacity(spark):
    url_expr = (
        "CASE WHEN id % 3 = 0 THEN '/' WHEN id % 300 IN (1, 2, 4) THEN '/one-percent'"
        " WHEN id % 300 = 5 THEN '/a-third-of-that' ELSE concat('/item/', id) END"
    )
    requests = spark.range(300_000).selectExpr(
        "0L AS ts", "'GET' AS method", f"{url_expr} AS url"
    )
    post_requests = requests.limit(9000).selectExpr("ts", "'POST'", "'/form'")
    rows = rows_of(
        sketches.heavy_hitter_urls(requests.union(post_requests)).drop("day")
    )
    assert [(url, total) for url, _, total in rows] == [
        ("/", 300_000),
        ("/one-percent", 300_000),
    ]
    assert [count for _, count, _ in rows] == pytest.approx([100_000, 3000], abs=750)


def test_lag_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(3)
    lags = sorted(int(rng.expovariate(0.001)) - 5 for _ in range(30_000))
    orders = make_events_df(
        spark, ORDERS, [(1, "refund", "t", 90), (1, "pay", "t", 50), (2, "pay", "", 0)]
    )
    ignored_rows = [("", None, 1), ("unpaid", None, 1), ("t", None, None)]
    receipts = make_events_df(
        spark, RECEIPTS, [("t", None, 50 + lag) for lag in lags] + ignored_rows
    )
    ((channel, count, *quantiles),) = rows_of(
        payments.receipt_lag_quantiles(orders, receipts)
    )
    assert (channel, count) == (None, len(lags))
    for q, value in zip((0.5, 0.9, 0.99), quantiles):
        min_rank = math.floor((q - 0.001) * count)
        max_rank = math.ceil((q + 0.001) * count)
        assert value in lags[min_rank:max_rank]


def run_visitor_marking(spark, output_dir, *visit_specs):
    """Run `mark_returning_visitors` once on the union of `make_visits` events for each spec."""
    behavior = reduce(
        DataFrame.union, (make_visits(spark, *spec) for spec in visit_specs)
    )
    return rows_of(mark_returning_visitors(behavior, str(output_dir)))


def test_late_events_and_reruns_do_not_corrupt_visitor_state(spark, tmp_path):
    run_visitor_marking(spark, tmp_path, (100, 1, 2))
    reset_clock = (0, 9, 1)
    yesterday = (100, 2, 2)
    today = (101, 1, 4)
    for _ in range(2):
        rows = run_visitor_marking(spark, tmp_path, reset_clock, yesterday, today)
        assert [user for _, user, _, seen_before in rows if not seen_before] == [
            9,
            2,
            3,
            4,
        ]
    rows = run_visitor_marking(spark, tmp_path, (200, 1, 9))
    assert [user for _, user, _, seen_before in rows if seen_before] == [1, 2, 3, 4, 9]


@pytest.mark.parametrize(
    "strays", [[], [(40_000, 5, 1)]], ids=["real days", "a future date"]
)
def test_reprocessing_a_week_of_visits_is_idempotent(spark, tmp_path, strays):
    visit_specs = [(100 + day, 100 * day, 100) for day in range(7)] + strays
    first_run, rerun = (
        run_visitor_marking(spark, tmp_path, *visit_specs) for _ in range(2)
    )
    assert rerun == first_run
    assert sum(seen_before for *_, seen_before in first_run) == len(strays)


def test_visitor_state_has_no_false_negatives_and_scales_with_cardinality(
    spark, tmp_path
):
    runs = [
        [(0, 0, 500)],
        [(1, 400, 500)],
        [(2, 800, 20_000), (5, 0, 40_000)],
        [(30, 0, 1)],
    ]
    rows = [
        row for specs in runs for row in run_visitor_marking(spark, tmp_path, *specs)
    ]

    first_seen = {}
    new_users = Counter()
    false_positives = Counter()
    for day, user, event_cnt, seen_before in rows:
        assert event_cnt == 2
        if first_seen.setdefault(user, day) < day:
            assert seen_before
        else:
            new_users[day] += 1
            false_positives[day] += seen_before
    assert (
        list(new_users.values()) == [500, 400, 19_900, 19_200]
        and false_positives[min(new_users)] == 0
    )
    assert all(
        false_positives[day] <= max(3, 0.01 * new_users[day]) for day in new_users
    )
    stored_bytes = sum(
        file.stat().st_size for file in max(tmp_path.iterdir()).glob("*.parquet")
    )
    assert stored_bytes < 6 * len(first_seen)
