"""Streaming job that audits a feed's windows: which event closed each, and which arrived late.

A window is closed by the first event to arrive with a timestamp at or after its end plus a delay.
This depends only on arrival order, so a replay produces the same ledger as the live run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, day_start, floor_div
from shoppulse.operators.arrival import with_running_max_time
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, first_after
from shoppulse.operators.windows import Sliding
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.feeds import MARKET_EVENTS
from shoppulse.streaming.carry import Batch
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.ordered import process_in_arrival_order

LEDGER_WINDOWS = Sliding(size_s=HOUR, slide_s=7)
LEDGER_KEY = ("channel", "window_start", "window_end")


def window_ledger(
    job: StreamJob,
    events: Source,
    *,
    windows: Sliding = LEDGER_WINDOWS,
    delay_s: int = 3,
) -> None:
    """Record the closing event and the on-time and late event counts per channel and window.

    A window is written to `windows` when it closes, and its `late_cnt` is updated there. `closings`
    holds each event that closed a window, and `late` holds events that arrived after all their
    windows had closed. Events with no timestamp, or one later than their arrival, are quarantined.
    """
    ledger = KeyedTable(job.output / "windows", [*LEDGER_KEY, "day_start"], "day_start")
    time = F.col("epoch_s")
    watermark = F.col("time_reached") - delay_s
    prev_closed_end = windows.last_closed(watermark)
    closed_end = windows.last_closed(time - delay_s)

    def update_ledger(batch: Batch) -> None:
        invalid_df = batch.rows.filter(all_not_null("reason"))
        batch.append(f"quarantine/{MARKET_EVENTS.table}", invalid_df.drop("epoch_s"))
        valid_df = batch.rows.filter(~all_not_null("reason"))
        arrivals = batch.cache(
            with_running_max_time(valid_df, "epoch_s", since=batch.since)
        )
        first_end = windows.first_end(time)
        last_end = windows.last_end(time)
        batch.append(
            "late",
            arrivals.filter(last_end <= prev_closed_end).select(*MARKET_EVENTS.columns),
        )
        closing_events = arrivals.filter(closed_end > prev_closed_end)
        batch.append(
            "closings", closing_events.select("seq", closed_end.alias("window_end"))
        )

        on_time_spans = _spans(
            arrivals, F.greatest(first_end, windows.first_end(watermark)), last_end
        )
        late_spans = _spans(arrivals, first_end, F.least(last_end, prev_closed_end))
        closed_spans = batch.closed_spans(on_time_spans, windows, lag_s=delay_s + 1)
        spans = late_spans.withColumn("late_cnt", F.col("n")).union(
            closed_spans.select("*", F.lit(0))
        )
        totals = batch.cache(windows.totals(spans, ["channel"], ["n", "late_cnt"]))
        closings = AppendTable(job.output / "closings").read()
        increments = _with_closed_seq(totals, closings).select(
            "channel",
            (F.col("window_end") - windows.size_s).alias("window_start"),
            "window_end",
            "closed_seq",
            (F.col("n") - F.col("late_cnt")).alias("cnt"),
            "late_cnt",
            day_start("window_end").alias("day_start"),
        )
        ledger.add(increments, batch.id, closed_seq=F.min("closed_seq"))

    is_future = F.col("epoch_ms") > F.col("received_ms")
    reason = F.when(~all_not_null("epoch_ms"), "missing_epoch_ms").when(
        is_future, "dated_after_arrival"
    )
    timestamped_df = job.read(MARKET_EVENTS, events).withColumns(
        {
            "reason": reason,
            "epoch_s": F.when(reason.isNull(), floor_div("epoch_ms", 1000)),
        }
    )
    process_in_arrival_order(job, timestamped_df, update_ledger)


def _spans(arrivals: DataFrame, first_end: Column, last_end: Column) -> DataFrame:
    spans = arrivals.select(
        "channel", first_end.alias("first_end"), last_end.alias("last_end")
    )
    non_empty_spans = spans.filter("first_end <= last_end")
    return non_empty_spans.groupBy(*spans.columns).agg(F.count("*").alias("n"))


def _with_closed_seq(totals: DataFrame, closings: DataFrame) -> DataFrame:
    """Add `closed_seq`: the `seq` of the first closing at or after each row's `window_end`."""
    min_window_end = totals.agg(F.min("window_end")).first()[0]
    recent_df = closings.filter(F.col("window_end") >= F.lit(min_window_end))
    union_df = (
        totals.select("window_end")
        .distinct()
        .unionByName(recent_df, allowMissingColumns=True)
    )
    timeline = Timeline.of(
        union_df.withColumn("closes", all_not_null("seq")), [], ["window_end", "closes"]
    )
    lookup_df = timeline.scan(closed_seq=first_after(F.col("seq"))).rows.filter(
        "NOT closes"
    )
    return lookup_join(
        totals, lookup_df.select("window_end", "closed_seq"), ["window_end"]
    )
