"""Watermark control and end-of-input signaling for streams.

Spark closes a window when the watermark passes it. Jobs define the watermark on a separate stream
of timestamps (*ticks*), so that unvalidated events cannot advance it. When a bounded input ends,
the final ticks are two markers later than any event. The end marker can pass through stateful
operators to signal end of input to a sink; the later flush marker causes it to be emitted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import window_end

EVENT_TIME = "event_time"

# Supported event-time range in epoch seconds. Spark's watermark starts at zero, so it would drop
# anything earlier. Out-of-range events keep their original time but are emitted at the nearest bound.
MIN_EVENT_TIME_S = 1
MAX_EVENT_TIME_S = 4 * 10**12

# The end marker is later than every window. The flush marker is later still, but fits a timestamp.
END_MARKER_S = MAX_EVENT_TIME_S + 10**11
_FLUSH_MARKER_S = 2 * END_MARKER_S
MARKER_LINES = f"{END_MARKER_S}\n{_FLUSH_MARKER_S}\n"


def parse_ticks(lines_df: DataFrame) -> DataFrame:
    """Parse lines of epoch seconds, such as `MARKER_LINES`, into a stream of event times."""
    seconds = F.greatest(F.col("value").cast("long"), F.lit(0))
    return lines_df.select(F.timestamp_seconds(seconds).alias(EVENT_TIME))


def heartbeat(spark: SparkSession) -> DataFrame:
    """Return a stream of one row per trigger, so a query runs micro-batches even without input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


def clamp_event_time(time_col: Column | str) -> Column:
    """Clamp `time_col` to the supported event-time range."""
    return F.least(
        F.greatest(time_col, F.lit(MIN_EVENT_TIME_S)), F.lit(MAX_EVENT_TIME_S)
    )


def with_tick_watermark(
    ticks_df: DataFrame, df: DataFrame, time_col: Column | str
) -> DataFrame:
    """Add `time_col` to `df` as an `EVENT_TIME` column whose watermark is the maximum tick.

    Apply filters first: Catalyst would push a later filter down, where it would drop the ticks.
    """
    # An event-time filter is not pushed below the watermark, so ticks advance it before being dropped.
    watermark_df = ticks_df.withWatermark(EVENT_TIME, "0 seconds").filter(
        F.unix_seconds(EVENT_TIME) < 0
    )
    timestamped_df = df.withColumn(
        EVENT_TIME, F.timestamp_seconds(clamp_event_time(time_col))
    )
    return watermark_df.unionByName(timestamped_df, allowMissingColumns=True)


def with_processing_time(
    df: DataFrame, markers_df: DataFrame, pane_s: int
) -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints for retries, to each row.

    These rows are never late. Even without events, each micro-batch has two ticks that work like
    the end markers: one advances the watermark, and the other falls in the last pane this closes.
    """
    now = F.unix_seconds(F.current_timestamp())
    ticks_df = heartbeat(df.sparkSession).select(
        F.explode(
            F.array(F.timestamp_seconds(now), F.timestamp_seconds(now - pane_s - 1))
        )
    )
    timestamped_df = df.withColumns(
        {"epoch_s": now, EVENT_TIME: F.timestamp_seconds(now)}
    )
    # Spark counts a row exactly on the watermark as late, hence the extra second.
    return timestamped_df.unionByName(markers_df.union(ticks_df), True).withWatermark(
        EVENT_TIME, "1 second"
    )


def tumbling(size_s: int, time_col: str = "epoch_s") -> list[Column]:
    """Return tumbling window grouping columns: `window` for closing, `window_end` as the label."""
    return [F.window(EVENT_TIME, f"{size_s} seconds"), window_end(time_col, size_s)]
