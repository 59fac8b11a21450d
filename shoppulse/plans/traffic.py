"""Page view, visitor and session queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics import journeys, sketches, traffic
from shoppulse.batch import publish, visitor_memory
from shoppulse.functions.time import HOUR, MINUTE
from shoppulse.operators.windows import sliding_counts, tumbling_counts
from shoppulse.plans.replay import replay
from shoppulse.session import scratch_path
from shoppulse.sources.feeds import BEHAVIOR
from shoppulse.streaming import traffic as jobs


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view events in the behavior feed."""
    return traffic.filter_page_views(BEHAVIOR.read(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return traffic.page_views(BEHAVIOR.read(spark, data_dir))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly page view counts written by the streaming job."""
    return replay(spark, data_dir, jobs.page_views, BEHAVIOR).result("counts")


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour, returning four salted partial counts and their total."""
    return traffic.page_views_salted(BEHAVIOR.read(spark, data_dir))


def page_views_sharded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four shard counts and their total per hour, as written by the streaming job."""
    return replay(spark, data_dir, jobs.page_views_sharded, BEHAVIOR).result("counts")


def page_views_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views, split by whether they arrived before or after the window closed."""
    return replay(spark, data_dir, jobs.page_views_on_time, BEHAVIOR).result("counts")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct visitors per hour."""
    return traffic.unique_visitors(BEHAVIOR.read(spark, data_dir))


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distinct visitor counts written by the streaming job."""
    return replay(spark, data_dir, jobs.unique_visitors, BEHAVIOR).result("counts")


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly distinct visitor counts from the fixed-memory streaming job."""
    return replay(spark, data_dir, jobs.unique_visitors_approx, BEHAVIOR).result(
        "counts"
    )


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct bitmap positions that each hour's visitors hash to."""
    return traffic.unique_visitors_bitmap(BEHAVIOR.read(spark, data_dir))


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming job's hourly bitmap counts."""
    return replay(spark, data_dir, jobs.unique_visitors_bitmap, BEHAVIOR).result(
        "counts"
    )


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly visitor count after each event, in arrival order."""
    return traffic.unique_visitors_running(BEHAVIOR.read(spark, data_dir))


def unique_visitors_running_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-event running visitor counts written by the streaming job."""
    return replay(spark, data_dir, jobs.unique_visitors_running, BEHAVIOR).result(
        "readings"
    )


def bitmap_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions at several bitmap sizes."""
    return traffic.bitmap_undercount(BEHAVIOR.read(spark, data_dir))


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors in one-hour windows that slide every five minutes."""
    return traffic.sliding_unique_visitors(BEHAVIOR.read(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, visitors and buyers per hour, per day and overall."""
    return traffic.traffic_rollup(BEHAVIOR.read(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a thirty-minute inactivity gap."""
    return replay(spark, data_dir, jobs.visit_sessions, BEHAVIOR).result("visits")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new visitors."""
    return journeys.visitor_retention(BEHAVIOR.read(spark, data_dir))


def returning_visitor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day's visitors as new or returning, using a compact visitor history."""
    behavior_df = BEHAVIOR.read(spark, data_dir)
    return visitor_memory.mark_returning_visitors(
        behavior_df, scratch_path(spark, "visitor_memory")
    )


def category_reach_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and overall reach per category from stored hourly sketches."""
    behavior_df = BEHAVIOR.read(spark, data_dir)
    audiences_df = publish.store_audiences(
        behavior_df, scratch_path(spark, "audiences")
    )
    return sketches.category_reach(audiences_df)


def dedup_behavior_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the behavior feed."""
    return (
        replay(spark, data_dir, jobs.dedup_behavior, BEHAVIOR)
        .result("events")
        .drop("day")
    )


def keyed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generic `events(event_type, ts)` by type in one-hour tumbling and sliding windows."""

    def with_slide_column(counts_df: DataFrame, slide_s: int) -> DataFrame:
        return counts_df.select(F.lit(slide_s).cast("long").alias("slide_s"), "*")

    events_df = spark.read.parquet(f"{data_dir}/events.parquet")
    tumbling_df = tumbling_counts(events_df, ["event_type"], "ts", HOUR)
    sliding_df = sliding_counts(events_df, ["event_type"], "ts", HOUR, 5 * MINUTE)
    return with_slide_column(tumbling_df, HOUR).union(
        with_slide_column(sliding_df, 5 * MINUTE)
    )
