"""Tests for sliding-window item rankings: correctness on dirty data and shuffle volume."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoppulse.analytics import items
from shoppulse.operators.windows import Sliding, sliding_counts
from shoppulse.sources.feeds import BEHAVIOR
from tests.support import (
    executed_plan,
    frame,
    sort_rows,
    prepend_seq,
    rows_moved,
    rows_of,
)

WINDOWS = [Sliding(12, 1), Sliding(10, 5), Sliding(7, 7), Sliding(40, 2)]


def make_dirty_behavior_rows() -> list[tuple]:
    """Generate events before and after the epoch, with nulls, duplicates and an outlier time."""
    rng = random.Random(6)
    choices = [
        [1, 1, 1, 2, 3, 4, None],
        [1, 1, 2, 3, 4, 5, None],
        [7, 7, 7, 8, None],
        ["pv"] * 9 + ["PV", "buy", None],
        [*range(-320, 320), *[None] * 20],
    ]
    rows = prepend_seq(tuple(map(rng.choice, choices)) for _ in range(1500))
    return [*rows, *rows[:200], (0, 1, 1, 7, "pv", 10**12)]


def windowed_views(windows: Sliding) -> list[tuple]:
    """Return `(window_end, user, item, category)` for each view and each window containing it."""
    return [
        (start + windows.size_s, user, item, category)
        for _, user, item, category, behavior, time in make_dirty_behavior_rows()
        if behavior == "pv" and None not in (item, time)
        for start in range(time - windows.size_s + 1, time + 1)
        if start % windows.slide_s == 0
    ]


def leaders(scores: Counter, n: int) -> list[tuple]:
    """Return each group's top `n` as `(*group, rank, item, score)`, given `(*group, item)` scores."""
    group_ranks, ranked = Counter(), []
    for key, score in sorted(scores.items(), key=lambda entry: (-entry[1], entry[0])):
        group_ranks[key[:-1]] += 1
        if group_ranks[key[:-1]] <= n:
            ranked.append((*key[:-1], group_ranks[key[:-1]], key[-1], score))
    return sort_rows(ranked)


@pytest.mark.parametrize("windows", [*WINDOWS, Sliding(10, 4)], ids=str)
def test_category_rankings_match_reference_distinct_viewer_counts(
    windows, side_by_side
):
    def check(spark, windows):
        distinct_views = {view for view in windowed_views(windows) if None not in view}
        viewer_counts = Counter(
            (end, category, item) for end, _, item, category in distinct_views
        )
        ranked = items.hot_items_by_category(
            frame(spark, BEHAVIOR, make_dirty_behavior_rows()), 2, windows
        )
        assert rows_of(ranked) == leaders(viewer_counts, 2)
        assert items.hot_items_by_category(
            frame(spark, BEHAVIOR, []), 2, windows
        ).isEmpty()

    side_by_side(check)


@pytest.mark.parametrize("windows", WINDOWS, ids=str)
def test_rising_items_match_reference_window_over_window_gains(windows, side_by_side):
    def check(spark, windows):
        views = Counter((end, item) for end, _, item, _ in windowed_views(windows))
        prev_views = Counter(
            {(end + windows.size_s, item): n for (end, item), n in views.items()}
        )
        expected = [
            (end, rank, item, views[end, item], prev_views[end, item], gain)
            for end, rank, item, gain in leaders(views - prev_views, 2)
        ]
        ranked = items.rising_items(
            frame(spark, BEHAVIOR, make_dirty_behavior_rows()), 2, windows
        )
        assert rows_of(ranked) == expected
        assert items.rising_items(frame(spark, BEHAVIOR, []), 2, windows).isEmpty()

    side_by_side(check)


def test_rising_items_comparison_shuffles_each_count_about_once(spark):
    views = spark.range(2000).selectExpr(
        "id AS item_id", "'pv' AS behavior", "id % 12 AS epoch_s"
    )
    with rows_moved(spark) as metrics:
        items.rising_items(views).collect()
    # One shuffle to count and one to compare, plus a few top-N candidates to rank.
    assert metrics["shuffled"] < 2 * 2000 + 500


def test_sliding_counts_allows_key_column_named_stretch(spark):
    df = spark.createDataFrame([("north", 1)], "stretch string, at long")
    counts = sliding_counts(df, ["stretch"], "at", 10, 5)
    assert rows_of(counts) == [("north", 5, 1), ("north", 10, 1)]


def test_runs_keep_null_keys_and_skip_spans_without_windows(spark):
    rows = [(None, -2, 1, 5), (None, 0, 0, 1), (1, None, None, 3), (1, 0, -1, 3)]
    spans = spark.createDataFrame(
        rows, "key long, first_end long, last_end long, cnt long"
    )
    runs = Sliding(4, 1).runs(spans, ["key"])
    assert runs.columns == ["key", "block", "first_end", "last_end", "cnt"]
    assert rows_of(runs) == [
        (None, 0, -2, -1, 5),
        (None, 4, 0, 0, 6),
        (None, 4, 1, 1, 5),
    ]


def test_span_aggregation_shuffles_each_span_about_once(spark):
    windows = items.ITEM_WINDOWS
    event_time = F.col("id") * 300
    spans = spark.range(2000).select(
        "id", windows.first_end(event_time), windows.last_end(event_time)
    )
    with rows_moved(spark) as metrics:
        windows.runs(spans.withColumn("cnt", F.lit(1)), ["id"]).collect()
    assert 2000 <= metrics["shuffled"] < 2200


def test_viewer_shuffle_excludes_exact_timestamps(spark):
    plan = executed_plan(
        items.hot_items_by_category(frame(spark, BEHAVIOR, make_dirty_behavior_rows()))
    )
    assert "_latest" not in plan


def test_high_overlap_runs_are_partitioned_and_sorted_by_key_and_block(spark):
    windows = Sliding(40, 1)
    df = spark.range(90).selectExpr("id % 3 AS key", "id")
    runs = windows.runs(windows.spans(df, ["key"], "id", cnt=F.count("*")), ["key"])
    min_counts_df = runs.withColumn(
        "low", F.min("cnt").over(Window.partitionBy("key", "block"))
    )
    assert re.findall("Exchange|Sort", executed_plan(min_counts_df)) == [
        "Sort",
        "Exchange",
        "Exchange",
    ]
