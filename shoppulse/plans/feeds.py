"""Feed ingestion and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import quality
from shoppulse.batch import ingest
from shoppulse.operators.clock_guard import REASONS
from shoppulse.plans.replay import replay
from shoppulse.session import scratch_path
from shoppulse.sources.feeds import (
    ACCESS_LOG,
    DELIVERED_LINES,
    MARKET_EVENTS,
    TYPED_FEEDS,
)
from shoppulse.streaming import guard
from shoppulse.streaming import marketing as jobs


def _load_feed(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    raw_lines = DELIVERED_LINES.read(spark, data_dir)
    return ingest.load_csv_feed(
        raw_lines, scratch_path(spark, feed_name), feed_name=feed_name
    )


def _read_typed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.table: feed.read(spark, data_dir) for feed in TYPED_FEEDS}


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw user behavior lines into a typed table."""
    return _load_feed(spark, data_dir, "behavior")


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw ad click lines into a typed table."""
    return _load_feed(spark, data_dir, "ad_clicks")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw login lines into a typed table."""
    return _load_feed(spark, data_dir, "logins")


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw order event lines into a typed table."""
    return _load_feed(spark, data_dir, "orders")


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw receipt lines into a typed table."""
    return _load_feed(spark, data_dir, "receipts")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web server access log into a typed table of requests."""
    return ingest.load_access_log(
        ACCESS_LOG.read(spark, data_dir), scratch_path(spark, "requests")
    )


def ingest_market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid marketing events written by the streaming ingestion job."""
    return replay(spark, data_dir, jobs.ingest_market_events, MARKET_EVENTS).result(
        "events"
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw lines and return them with their rejection reasons."""
    raw_lines = DELIVERED_LINES.read(spark, data_dir)
    return ingest.quarantine_lines(raw_lines, scratch_path(spark, "quarantine"))


def feed_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file-level validation result for each input file."""
    return ingest.gate_files(
        DELIVERED_LINES.read(spark, data_dir), scratch_path(spark, "gate")
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty and space-padded values per column. Fails on a schema mismatch."""
    return quality.feed_quality_profile(_read_typed_tables(spark, data_dir))


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event-time lag of out-of-order records in each feed."""
    return quality.feed_disorder_profile(_read_typed_tables(spark, data_dir))


def event_clock_guard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing events that lack a timestamp, are dated ahead of their feed, or are late."""
    rejected = replay(spark, data_dir, guard.guard_clock, MARKET_EVENTS).result(
        *REASONS
    )
    renames = {"median": "median_ms", "watermark": "watermark_ms"}
    return rejected.select("seq", "reason", "epoch_ms", *renames).withColumnsRenamed(
        renames
    )
