"""Queries on the web server access log."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import sketches, urls
from shoppulse.plans.replay import replay
from shoppulse.session import materialize
from shoppulse.sources.access_log import scan_access_log
from shoppulse.sources.feeds import ACCESS_LOG
from shoppulse.streaming import urls as jobs


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_access_log(ACCESS_LOG.read(spark, data_dir))


def _accepted_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    # Computing watermarks takes several passes, so materialize to parse the log only once.
    requests_df = materialize(_requests(spark, data_dir).drop("ip", "user_id"))
    return urls.accepted_spans(urls.with_watermark(requests_df))


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed GET requests."""
    return urls.filter_get_requests(_requests(spark, data_dir))


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GETs per URL in ten-minute windows sliding every five seconds, including late data."""
    return urls.url_view_counts(_requests(spark, data_dir))


def counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late counts per URL and window, with one minute of allowed lateness."""
    return urls.counts_with_lateness(_accepted_spans(spark, data_dir))


def url_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming job's per-URL counts."""
    return replay(spark, data_dir, jobs.url_counts, ACCESS_LOG).result("counts")


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five URLs per ten-minute window, with one minute of allowed lateness."""
    return urls.hot_urls(_accepted_spans(spark, data_dir))


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming job's URL rankings."""
    return replay(spark, data_dir, jobs.hot_urls, ACCESS_LOG).result("rankings")


def hot_urls_live_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL ranking changelog: one revision at window close and one per late update."""
    return replay(spark, data_dir, jobs.hot_url_revisions, ACCESS_LOG).result(
        "revisions"
    )


def hot_url_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL ranking positions that were changed by late requests."""
    return urls.hot_url_corrections(_accepted_spans(spark, data_dir))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GET requests that exceeded the allowed lateness for all of their windows."""
    return replay(spark, data_dir, jobs.late_requests, ACCESS_LOG).result("late")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages per hour, excluding static assets and stripping query strings."""
    return urls.hot_pages(_requests(spark, data_dir))


def heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that account for at least one percent of a day's requests."""
    return sketches.heavy_hitter_urls(_requests(spark, data_dir))
