"""User journey analytics: funnels, retention, sessions and item-to-item transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.items import filter_item_views
from shoppulse.analytics.traffic import (
    PAGE_VIEW,
    PURCHASE,
    filter_page_views,
    visitor_events,
)
from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import MINUTE, SHOP_ZONE, local_day
from shoppulse.operators.funnels import funnel
from shoppulse.operators.graphs import page_rank
from shoppulse.operators.ranking import top_n
from shoppulse.operators.sequences import Pattern, PatternStep
from shoppulse.operators.timeline import Timeline, last_before

# Inactivity gap after which a session ends.
SESSION_GAP_S = 30 * MINUTE
INTENT_BEHAVIORS = ("cart", "fav")
PURCHASE_WITHIN_S = 15 * MINUTE


def build_purchase_pattern(within_s: int = PURCHASE_WITHIN_S) -> Pattern:
    """Build a view -> cart/favourite -> buy pattern per user and item, spanning under `within_s`.

    The cart or favourite event must immediately follow the view.
    """
    behavior = F.col("behavior")
    steps = [
        PatternStep("view", behavior == PAGE_VIEW),
        PatternStep("keep", behavior.isin(*INTENT_BEHAVIORS), must_be_next=True),
        PatternStep("buy", behavior == PURCHASE),
    ]
    return Pattern(["user_id", "item_id"], steps, within_s)


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count users per item at each step of the view -> cart/favourite -> buy funnel."""
    events = visitor_events(behavior).filter(all_not_null("item_id"))
    keys = ["user_id", "item_id"]
    steps = {
        "viewers": filter_page_views(events)
        .groupBy(*keys)
        .agg(F.min("epoch_s").alias("epoch_s")),
        "keepers": events.filter(F.col("behavior").isin(*INTENT_BEHAVIORS)),
        "buyers": events.filter(F.col("behavior") == PURCHASE),
    }
    counts = funnel(steps, keys, "epoch_s", by="item_id")
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def visitor_retention(behavior: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Compute daily retention for cohorts of users first seen on the same day."""
    active_days = (
        visitor_events(behavior)
        .select("user_id", local_day("epoch_s", zone))
        .distinct()
    )
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return (
        active_days.withColumn("cohort_day", cohort_day)
        .groupBy(
            "cohort_day",
            F.datediff("day", "cohort_day").cast("long").alias("day_offset"),
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Merge each user's partial sessions that are at most `gap_s` apart.

    Partial sessions must not overlap. Input and output both have the schema `(user_id, start_ts,
    end_ts, event_cnt, views, buys)`.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    is_same_session = F.col("start_ts") <= F.lag("end_ts").over(user_window) + gap_s
    session_start = F.when(is_same_session, None).otherwise(F.col("start_ts"))
    counts = (F.sum(name).alias(name) for name in ("event_cnt", "views", "buys"))
    return (
        partial_sessions.withColumn("opened_at", session_start)
        .withColumn("start_ts", F.max("opened_at").over(user_window))
        .groupBy("user_id", "start_ts")
        .agg(F.max("end_ts").alias("end_ts"), *counts)
    )


def count_item_transitions(
    behavior: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Count consecutive views of different items in a session: `(item_id, next_item_id, cnt)`."""
    views = filter_item_views(behavior).filter(all_not_null("user_id"))
    timeline = Timeline.of(views, ["user_id"], ["epoch_s", "seq"]).scan(
        left_item=last_before(F.col("item_id")), left_at=last_before(F.col("epoch_s"))
    )
    return (
        timeline.rows.filter(F.col("left_item") != F.col("item_id"))
        .filter(F.col("epoch_s") - F.col("left_at") <= gap_s)
        .select(
            F.col("left_item").alias("item_id"), F.col("item_id").alias("next_item_id")
        )
        .groupBy("item_id", "next_item_id")
        .agg(F.count("*").alias("cnt"))
    )


def next_viewed_items(transitions: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` transitions from each item, with their share of its outgoing total.

    `transitions` is the output of `count_item_transitions`.
    """
    outgoing_totals = transitions.groupBy("item_id").agg(F.sum("cnt").alias("leaving"))
    share = (F.col("cnt") / F.col("leaving")).alias("share")
    return (
        top_n(transitions, ["item_id"], [F.desc("cnt"), "next_item_id"], n)
        .join(outgoing_totals, "item_id")
        .select("item_id", "rank", "next_item_id", "cnt", share)
    )


def item_browse_rank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score items by PageRank over the `count_item_transitions` graph: `(item_id, score)`."""
    edges = transitions.withColumnsRenamed(
        {"item_id": "node", "next_item_id": "target", "cnt": "weight"}
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "item_id")
