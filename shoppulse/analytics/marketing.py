"""App marketing channel performance. In this feed, `user_id` identifies a device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import is_non_empty, null_safe_equals, all_not_null
from shoppulse.functions.time import DAY, HOUR, floor_div
from shoppulse.operators.funnels import funnel
from shoppulse.operators.joins import as_of_join, lookup_join
from shoppulse.operators.survival import survival_curve
from shoppulse.operators.windows import Sliding, sliding_counts

# Device lifecycle stages, in order.
CLICK, DOWNLOAD, INSTALL, UNINSTALL = BEHAVIORS = (
    "CLICK",
    "DOWNLOAD",
    "INSTALL",
    "UNINSTALL",
)

CHANNEL_WINDOWS = Sliding(size_s=HOUR, slide_s=5)
CHANNEL_KEYS = ("channel", "behavior")
# 10000-01-01 00:00:00 UTC
FIRST_INVALID_MS = 253_402_300_800_000


def filter_not_uninstall(events: DataFrame) -> DataFrame:
    """Drop rows whose behavior is exactly 'UNINSTALL'. Rows with a null behavior are kept."""
    return events.filter(~null_safe_equals("behavior", UNINSTALL))


def validate_market_events(events: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation check, or null for valid events."""
    is_known_behavior = all_not_null("behavior") & F.col("behavior").isin(*BEHAVIORS)
    is_valid_time = all_not_null("epoch_ms") & F.col("epoch_ms").between(
        0, FIRST_INVALID_MS - 1
    )
    reason = (
        F.when(~all_not_null("user_id"), "missing_user_id")
        .when(~is_non_empty("channel"), "missing_channel")
        .when(~is_known_behavior, "unknown_behavior")
        .when(~is_valid_time, "bad_time")
    )
    return events.withColumn("reason", reason)


def channel_behavior_counts(
    events: DataFrame,
    time_ms_col: str = "received_ms",
    windows: Sliding = CHANNEL_WINDOWS,
) -> DataFrame:
    """Count events per channel, behavior and window over `time_ms_col`, excluding uninstalls."""
    filtered_events = filter_not_uninstall(events).withColumn(
        "epoch_s", floor_div(time_ms_col, 1000)
    )
    return sliding_counts(
        filtered_events, CHANNEL_KEYS, "epoch_s", windows.size_s, windows.slide_s
    )


def _filter_by_behavior(events: DataFrame, behavior: str) -> DataFrame:
    return events.filter(
        all_not_null("user_id", "epoch_ms") & (F.col("behavior") == behavior)
    )


def channel_funnel(events: DataFrame) -> DataFrame:
    """Count devices at each funnel step per channel, using first-click attribution."""
    first_clicks = (
        _filter_by_behavior(events, CLICK)
        .groupBy("user_id")
        .agg(F.min(F.struct("epoch_ms", "seq", "channel")).alias("click"))
        .select("user_id", "click.epoch_ms", "click.channel")
    )
    steps = {
        "clicked": first_clicks,
        "downloaded": _filter_by_behavior(events, DOWNLOAD),
        "installed": _filter_by_behavior(events, INSTALL),
        "uninstalled": _filter_by_behavior(events, UNINSTALL),
    }
    counts = funnel(steps, ["user_id"], "epoch_ms", by="channel")
    return counts.withColumn("install_rate", F.col("installed") / F.col("clicked"))


def install_attribution(events: DataFrame, within_s: int = DAY) -> DataFrame:
    """Attribute each install to the device's last click in the preceding `within_s`, if any."""
    installs = _filter_by_behavior(events, INSTALL).select("seq", "user_id", "epoch_ms")
    clicks = _filter_by_behavior(events, CLICK).select(
        "seq", "user_id", "epoch_ms", "channel"
    )
    return as_of_join(
        installs, clicks, "user_id", "epoch_ms", within_s * 1000, "click"
    ).select(
        F.col("seq").alias("install_seq"),
        "user_id",
        F.col("epoch_ms").alias("install_ms"),
        F.col("click.seq").alias("click_seq"),
        "click.channel",
        (F.col("epoch_ms") - F.col("click.epoch_ms")).alias("lag_ms"),
    )


def install_survival(events: DataFrame, step_s: int = HOUR) -> DataFrame:
    """Compute per-channel survival curves of devices' first installs, with `age` in `step_s` units.

    An install ends at the device's next uninstall. Installs still active at the feed's last event
    are right-censored. Events whose event time is after their arrival time are excluded.
    """
    valid_events = events.filter(
        all_not_null("user_id") & (F.col("epoch_ms") <= F.col("received_ms"))
    )
    observation_end_ms = valid_events.agg(F.max("epoch_ms")).first()[0]
    first_install = F.min(
        F.struct(F.col("epoch_ms").alias("start_ms"), "seq", "channel")
    ).alias("first")
    installs = (
        _filter_by_behavior(valid_events, INSTALL)
        .groupBy("user_id")
        .agg(first_install)
        .select("user_id", "first.*")
    )
    uninstalls = _filter_by_behavior(valid_events, UNINSTALL).select(
        "user_id", "epoch_ms"
    )
    first_uninstalls = (
        lookup_join(uninstalls, installs, ["user_id"])
        .filter("epoch_ms >= start_ms")
        .groupBy("user_id")
        .agg(F.min("epoch_ms").alias("end_ms"))
    )
    duration_ms = F.coalesce("end_ms", F.lit(observation_end_ms)) - F.col("start_ms")
    lifetimes = installs.join(first_uninstalls, "user_id", "left")
    age = floor_div(duration_ms, 1000 * step_s)
    return survival_curve(lifetimes, ["channel"], age, all_not_null("end_ms"))
