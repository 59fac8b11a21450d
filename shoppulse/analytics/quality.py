"""Feed monitoring: data quality profiles, out-of-order events and idle feed detection."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import floor_div
from shoppulse.operators.arrival import with_running_max_time
from shoppulse.operators.timeline import Timeline, first_after

CANDIDATE_WATERMARK_DELAYS_S = (0, 1, 2, 3, 60)
IDLE_TIMEOUT_S = 300
SILENT, RESUMED = "silent", "resumed"


def feed_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, distinct, empty and space-padded values in each column of each table."""
    profiles = (
        df.agg(
            F.array(
                *(
                    _column_profile(name, dtype)
                    for name, dtype in df.dtypes
                    if name != "seq"
                )
            ).alias("columns")
        ).select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _column_profile(name: str, dtype: str) -> Column:
    value = F.col(name)
    empty_cnt = padded_cnt = F.lit(None).cast("long")
    if dtype == "string":
        empty_cnt = F.count_if(value == "")
        padded_cnt = F.count_if(value.startswith(" ") | value.endswith(" "))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_cnt"),
        F.count_if(value.isNull()).alias("null_cnt"),
        F.count_distinct(value).alias("distinct_cnt"),
        empty_cnt.alias("empty_cnt"),
        padded_cnt.alias("padded_cnt"),
    )


def feed_disorder_profile(
    tables: Mapping[str, DataFrame],
    delays_s: Sequence[int] = CANDIDATE_WATERMARK_DELAYS_S,
) -> DataFrame:
    """Count the rows of each table that would be dropped as late under each watermark delay.

    A row's lag is how far its event time is behind the maximum event time of earlier arrivals.
    """
    events = reduce(DataFrame.union, (_event_times(*table) for table in tables.items()))
    lag = F.greatest(F.col("time_reached") - F.col("time_ms"), F.lit(0))
    late_counts = (
        F.struct(
            F.lit(delay_s).cast("long").alias("wait_s"),
            F.count_if(lag > delay_s * 1000).alias("beyond_cnt"),
        )
        for delay_s in delays_s
    )
    return (
        with_running_max_time(events, "time_ms", keys=["table_name"])
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_cnt"),
            F.max(lag).alias("max_lag_ms"),
            F.array(*late_counts).alias("waits"),
        )
        .select("table_name", "row_cnt", "max_lag_ms", F.inline("waits"))
        .select("table_name", "wait_s", "row_cnt", "beyond_cnt", "max_lag_ms")
    )


def _event_times(table_name: str, df: DataFrame) -> DataFrame:
    time_ms = F.col("epoch_ms") if "epoch_ms" in df.columns else F.col("epoch_s") * 1000
    events = df.select(
        F.lit(table_name).alias("table_name"), "seq", time_ms.alias("time_ms")
    )
    return events.filter(all_not_null("time_ms"))


def detect_idle_feeds(
    events: DataFrame, through: int, silence_s: int = IDLE_TIMEOUT_S
) -> DataFrame:
    """Generate idle alerts from `(feed, epoch_s)` events, up to and including the time `through`.

    A feed becomes 'silent' `silence_s + 1` seconds after an event if no other has occurred by then,
    and is 'resumed' at its next event. A feed with no events produces no alerts.
    Returns `(feed, kind, ts, last_heard_ts)`.
    """
    # An idle gap cannot fit inside a `silence_s` bucket, so only the first and last event of each
    # bucket matter.
    buckets = events.groupBy("feed", floor_div("epoch_s", silence_s)).agg(
        F.min("epoch_s").alias("epoch_s"), F.max("epoch_s").alias("last_heard_ts")
    )
    timeline = Timeline.of(buckets, ["feed"], ["epoch_s"])
    gaps = timeline.scan(next_ts=first_after(F.col("epoch_s"))).rows
    idle_ts = F.col("last_heard_ts") + silence_s + 1
    resumed_ts = F.col("next_ts")
    alerts = F.explode(F.create_map(F.lit(SILENT), idle_ts, F.lit(RESUMED), resumed_ts))
    idle_periods = gaps.filter(resumed_ts.isNull() | (resumed_ts > idle_ts))
    alert_rows = idle_periods.select(
        "feed", alerts.alias("kind", "ts"), "last_heard_ts"
    )
    return alert_rows.filter(F.col("ts") <= through)
