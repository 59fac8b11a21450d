"""Queries that detect attacks on user accounts."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import logins, risk
from shoppulse.plans.replay import replay
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS
from shoppulse.streaming import logins as jobs


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-second windows in which a user made at least two login attempts and all failed."""
    return logins.login_fail_bursts(LOGINS.read(spark, data_dir)).drop("first_seq")


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login failure bursts written by the streaming job."""
    job = replay(spark, data_dir, jobs.login_fail_bursts, LOGINS)
    return job.result("alerts").drop("first_seq")


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive failures in arrival order if the second is at most two seconds later."""
    return logins.login_fail_pairs(
        LOGINS.read(spark, data_dir), order=logins.ARRIVAL_ORDER
    )


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival-order login failure pairs written by the streaming job."""
    return replay(spark, data_dir, jobs.login_fail_pairs, LOGINS).result("alerts")


def login_fail_pairs_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive login failures at most two seconds apart in event-time order."""
    return logins.login_fail_pairs(LOGINS.read(spark, data_dir))


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive login failures that span less than five seconds."""
    return logins.login_fail_pattern(LOGINS.read(spark, data_dir))


def login_fail_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive login failures written by the streaming job."""
    return replay(spark, data_dir, jobs.login_fail_pattern, LOGINS).result("alerts")


def login_fail_pattern_of_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's alerts for three consecutive failures in under five seconds."""
    return replay(spark, data_dir, jobs.login_fail_pattern, LOGINS, times=3).result(
        "alerts"
    )


def login_pattern_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive login failures detected with a three-second watermark delay."""
    return replay(spark, data_dir, jobs.login_pattern_on_time, LOGINS).result("alerts")


def login_fail_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sequence of rapid login failures, regardless of its length."""
    return logins.login_fail_incidents(LOGINS.read(spark, data_dir))


def login_spraying_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on five or more accounts in a one-hour tumbling window."""
    return replay(spark, data_dir, jobs.login_spraying_addresses, LOGINS).result(
        "alerts"
    )


def login_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from a new IP that immediately follow consecutive failures."""
    return logins.login_takeover_suspects(LOGINS.read(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group targeted accounts into attack campaigns by shared malicious IPs."""
    return logins.login_attack_rings(LOGINS.read(spark, data_dir))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts within three hops of a user on the ad blacklist, via shared login IPs."""
    return risk.blacklist_proximity(
        AD_CLICKS.read(spark, data_dir), LOGINS.read(spark, data_dir)
    )


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per suspicious user with alert and activity counts."""
    feeds = (feed.read(spark, data_dir) for feed in (LOGINS, AD_CLICKS, BEHAVIOR))
    return risk.user_risk_profile(*feeds)
