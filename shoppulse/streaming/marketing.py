"""Streaming jobs for app promotion events and ad clicks."""

from pyspark.sql import functions as F

from shoppulse.analytics.ads import (
    AD_WINDOWS,
    CLICK_KEY,
    DAILY_CLICK_CAP,
    ClickCapConfig,
    rank_clicks_up_to_cap,
)
from shoppulse.analytics.marketing import (
    CHANNEL_KEYS,
    CHANNEL_WINDOWS,
    validate_market_events,
    filter_not_uninstall,
)
from shoppulse.functions.time import DAY, day_start, floor_div
from shoppulse.operators.windows import Sliding
from shoppulse.sources.feeds import AD_CLICKS, MARKET_EVENTS
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.memory import KeyedMaxState
from shoppulse.streaming.ordered import process_in_event_time_order
from shoppulse.streaming.windowed import (
    process_event_time_windows,
    process_wall_clock_windows,
)


def ingest_market_events(job: StreamJob, events: Source) -> None:
    """Append valid promotion events to `events` with millisecond times; quarantine the rest."""
    flagged_df = validate_market_events(job.read(MARKET_EVENTS, events))
    job.set_aside(MARKET_EVENTS, flagged_df.filter("reason IS NOT NULL"))
    valid_df = flagged_df.filter("reason IS NULL").select(
        "seq",
        "user_id",
        "behavior",
        "channel",
        F.timestamp_millis("epoch_ms").alias("ts"),
        (F.col("received_ms") - F.col("epoch_ms")).alias("delay_ms"),
    )
    job.append("events", valid_df)


def _make_channel_counts_step(windows: Sliding) -> Step:
    return lambda batch: batch.append(
        "counts", windows.totals(batch.rows, CHANNEL_KEYS)
    )


def channel_behavior(
    job: StreamJob, events: Source, *, windows: Sliding = CHANNEL_WINDOWS
) -> None:
    """Count promotion events per channel and behavior in sliding windows of recorded arrival time.

    Excludes uninstalls. Writes a window's rows to `counts` once, when the window closes.
    """
    filtered_df = filter_not_uninstall(job.read(MARKET_EVENTS, events))
    timestamped_df = filtered_df.withColumn("epoch_s", floor_div("received_ms", 1000))
    process_event_time_windows(
        job, timestamped_df, CHANNEL_KEYS, windows, _make_channel_counts_step(windows)
    )


def channel_behavior_wall_clock(
    job: StreamJob, events: Source, *, windows: Sliding = CHANNEL_WINDOWS
) -> None:
    """Count promotion events like `channel_behavior`, but by processing time.

    Events need no timestamp, and windows close on time even while the feed is idle.
    """
    filtered_df = filter_not_uninstall(job.read(MARKET_EVENTS, events))
    process_wall_clock_windows(
        job, filtered_df, CHANNEL_KEYS, windows, _make_channel_counts_step(windows)
    )


def province_ad_clicks(
    job: StreamJob,
    clicks: Source,
    *,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
    windows: Sliding = AD_WINDOWS
) -> None:
    """Count billable ad clicks per province and sliding window, and warn about click flooding.

    Writes a window's rows to `counts` when it closes, and one row per user, ad and day to
    `blacklist` at the first dropped click.
    """
    keys = ["user_id", "ad_id", "midnight"]
    click_count_state = KeyedMaxState(
        job, keys, "tally long", expiry=F.col("midnight") + DAY
    )

    def count_clicks(batch: Batch) -> None:
        ranked_df = rank_clicks_up_to_cap(batch.rows, cap)
        running_counts = batch.cache(
            ranked_df.join(batch.recalled, keys, "left").withColumn(
                "tally", F.col("rank") + F.coalesce("tally", F.lit(0))
            )
        )
        warnings = running_counts.filter(F.col("tally") == cap.first_dropped)
        batch.append(
            "blacklist",
            warnings.select(*CLICK_KEY, "seq", F.col("epoch_s").alias("ts")),
        )

        billable_df = running_counts.filter(F.col("tally") < cap.first_dropped)
        spans = windows.spans(billable_df, ["province"], "epoch_s", cnt=F.count("*"))
        batch.append(
            "counts", windows.totals(batch.closed_spans(spans, windows), ["province"])
        )
        click_count_state.write(
            batch, running_counts.groupBy(*keys).agg(F.max("tally").alias("tally"))
        )

    valid_df = job.read(AD_CLICKS, clicks, needed=["user_id", "ad_id", "epoch_s"])
    clicks_with_day = valid_df.drop("city").withColumn(
        "midnight", day_start("epoch_s", cap.zone)
    )
    process_in_event_time_order(
        job, [clicks_with_day], count_clicks, memory=click_count_state
    )
