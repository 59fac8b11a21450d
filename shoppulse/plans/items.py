"""Item popularity and browsing path queries."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import baskets, items, journeys, risk
from shoppulse.batch import item_activity, publish
from shoppulse.operators.sequences import MATCHED, TIMEOUT
from shoppulse.plans.replay import replay
from shoppulse.session import scratch_path
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, DELIVERED_LINES
from shoppulse.streaming import items as jobs
from shoppulse.streaming import sequences


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item over a one-hour window sliding every five minutes."""
    return items.item_view_counts(BEHAVIOR.read(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by views over a one-hour window sliding every five minutes."""
    return items.hot_items(BEHAVIOR.read(spark, data_dir))


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot-item rankings written by the streaming job."""
    return replay(spark, data_dir, jobs.hot_items, BEHAVIOR).result("rankings")


def hot_items_sql_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Rank hot items in SQL. Registers `user_behavior` and `hot_items(n)` in the session."""
    return items.hot_items_sql(BEHAVIOR.read(spark, data_dir), n)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each window's hot-item ranking as a text report."""
    output_path = scratch_path(spark, "report")
    return publish.publish_ranking_report(hot_items(spark, data_dir), output_path)


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hot-item rankings from raw CSV lines, partitioning the output by day."""
    raw_lines = DELIVERED_LINES.read(spark, data_dir)
    return publish.backfill_hot_items(raw_lines, scratch_path(spark, "backfill"))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per category by distinct viewers in the past hour."""
    return items.hot_items_by_category(BEHAVIOR.read(spark, data_dir))


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items, excluding views from users flagged for click flooding that day."""
    behavior = BEHAVIOR.read(spark, data_dir)
    clicks = AD_CLICKS.read(spark, data_dir)
    return risk.hot_items_without_fraud(behavior, clicks)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, duration and best rank of each item's ranking streaks."""
    return items.hot_item_streaks(hot_items(spark, data_dir))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by hour-over-hour view growth, every five minutes."""
    return items.rising_items(BEHAVIOR.read(spark, data_dir))


def item_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the hourly item activity table batch by batch and return the table."""
    behavior = BEHAVIOR.read(spark, data_dir)
    return item_activity.merge_item_activity(
        behavior, scratch_path(spark, "item_activity")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's conversion funnel from view to cart or favourite to purchase."""
    return journeys.purchase_funnel(BEHAVIOR.read(spark, data_dir))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items most often viewed immediately after each item."""
    return journeys.next_viewed_items(
        journeys.count_item_transitions(BEHAVIOR.read(spark, data_dir))
    )


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the graph of browsing transitions."""
    return journeys.item_browse_rank(
        journeys.count_item_transitions(BEHAVIOR.read(spark, data_dir))
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cross-sell association rules from the set of items each shopper bought."""
    return baskets.items_bought_together(BEHAVIOR.read(spark, data_dir))


def event_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches and timeouts for views directly followed by cart/favourite, then purchase."""
    attempts = replay(spark, data_dir, sequences.purchase_paths, BEHAVIOR).result(
        MATCHED, TIMEOUT
    )
    columns = [
        "view_seq",
        "user_id",
        "item_id",
        "deadline",
        "keep_seq",
        "buy_seq",
        "status",
    ]
    renames = {
        "view_seq": "start_seq",
        "keep_seq": "second_seq",
        "buy_seq": "third_seq",
    }
    return attempts.select(columns).withColumnsRenamed(renames)
