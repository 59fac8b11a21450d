"""Queries for marketing channels and ad clicks."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import ads, marketing
from shoppulse.plans.replay import replay
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, MARKET_EVENTS
from shoppulse.streaming import ledger
from shoppulse.streaming import marketing as jobs


def filter_not_uninstall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing events, excluding uninstalls."""
    return marketing.filter_not_uninstall(MARKET_EVENTS.read(spark, data_dir))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per channel and behavior by arrival time (1-hour window, 5-second slide)."""
    return marketing.channel_behavior_counts(MARKET_EVENTS.read(spark, data_dir))


def channel_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per channel and behavior written by the streaming job."""
    return replay(spark, data_dir, jobs.channel_behavior, MARKET_EVENTS).result(
        "counts"
    )


def channel_behavior_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per channel and behavior by device-reported event time."""
    return marketing.channel_behavior_counts(
        MARKET_EVENTS.read(spark, data_dir), "epoch_ms"
    )


def channel_behavior_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per channel and behavior by processing time."""
    return replay(
        spark, data_dir, jobs.channel_behavior_wall_clock, MARKET_EVENTS
    ).result("counts")


def live_window_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per channel and window, with the window's closing event."""
    job = replay(spark, data_dir, ledger.window_ledger, MARKET_EVENTS)
    return job.result("windows").drop("day_start")


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices at each funnel stage by first-click channel."""
    return marketing.channel_funnel(MARKET_EVENTS.read(spark, data_dir))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the device's last click in the preceding 24 hours."""
    return marketing.install_attribution(MARKET_EVENTS.read(spark, data_dir))


def cap_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable ad clicks: the first 99 per user, ad and day."""
    return ads.cap_ad_clicks(AD_CLICKS.read(spark, data_dir))


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user, ad and day with at least 100 clicks."""
    return ads.ad_blacklist(AD_CLICKS.read(spark, data_dir))


def province_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per province (1-hour window, 5-second slide)."""
    return ads.province_ad_clicks(AD_CLICKS.read(spark, data_dir))


def province_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable click counts per province written by the streaming job."""
    return replay(spark, data_dir, jobs.province_ad_clicks, AD_CLICKS).result("counts")


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads by billable clicks per province and day."""
    return ads.top_ads_by_province(AD_CLICKS.read(spark, data_dir))


def ad_fraud_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily billable and dropped click counts by city, by province and in total."""
    return ads.ad_fraud_geo_rollup(AD_CLICKS.read(spark, data_dir))


def ad_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases made within one hour after a billable click, per ad."""
    return ads.ad_click_conversions(
        AD_CLICKS.read(spark, data_dir), BEHAVIOR.read(spark, data_dir)
    )


def install_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly survival curve for each channel's installs."""
    curves = marketing.install_survival(MARKET_EVENTS.read(spark, data_dir))
    return curves.withColumnRenamed("age", "age_h")
