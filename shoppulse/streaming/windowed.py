"""Event-time window aggregations using Spark's built-in state store and watermark.

Events flow directly from the source into the aggregation, and on-time events are never stored.
Jobs with a maximum delay add two things. First, the watermark tracks the feed's frontier rather
than its maximum event time. Second, because Spark silently drops late events, a passthrough branch
bypasses the aggregation so that the few events excluded by the watermark can be written out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import window_end
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.operators.windows import Sliding
from shoppulse.session import cached
from shoppulse.sinks.tables import AppendTable
from shoppulse.streaming import clock
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.frontier import summarize
from shoppulse.streaming.job import STEP_QUERY, StreamJob

Aggregate = Callable[[DataFrame], DataFrame]
"""A function that aggregates events by a `clock.EVENT_TIME` window and any other grouping keys."""


@dataclass(frozen=True)
class AggregateResults:
    """The output of an aggregation for one micro-batch."""

    batch_id: int
    rows: DataFrame
    count: int
    watermark: int


def aggregate_by_event_time(
    job: StreamJob,
    events: DataFrame,
    aggregate: Aggregate,
    get_window_end: Callable[[Column], Column],
    write: Callable[[AggregateResults], None],
    output_mode: str = "append",
    shift_s: int = 0,
) -> None:
    """Run `aggregate` with `epoch_s + shift_s` as the event time and pass its output to `write`.

    `get_window_end` maps a timestamp to the end of its window. Events whose window has closed go to
    `too_late`, and events timestamped ahead of the cluster's clock go to `too_early`.
    """
    event_time = F.col("epoch_s") + shift_s
    is_early = job.is_too_early(F.col("epoch_s"), F.unix_seconds(F.current_timestamp()))
    ticks = job.end_markers() if job.max_delay_s is None else job.ticks()
    watermarked = clock.with_tick_watermark(ticks, events.filter(~is_early), event_time)
    results = aggregate(watermarked).drop("window", "session_window")
    passthrough = events.select(
        F.struct(*events.columns).alias("_event"),
        F.when(~is_early, get_window_end(clock.clamp_event_time(event_time))).alias(
            "_closes_at"
        ),
    )

    def write_results(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            write(
                AggregateResults(
                    batch_id, rows, rows.count(), job.batch_times(batch_id).watermark
                )
            )

    def write_results_and_rejects(combined: DataFrame, batch_id: int) -> None:
        times = job.batch_times(batch_id)
        observation = Observation()
        is_result = ~all_not_null("_event")
        has_window_end = all_not_null("_closes_at")
        reject_conditions = {
            job.too_late: F.col("_closes_at") <= times.late_through,
            job.too_early: ~is_result & ~has_window_end,
        }
        summary = summarize(F.when(has_window_end, F.col("_event.epoch_s"))).alias(
            "summary"
        )
        conditions = [is_result, *reject_conditions.values()]
        output_df = combined.observe(observation, summary).filter(
            F.array_contains(F.array(*conditions), True)
        )
        with cached(output_df):
            result_count, *reject_counts = output_df.agg(
                *map(F.count_if, conditions)
            ).first()
            for (table, condition), count in zip(
                reject_conditions.items(), reject_counts
            ):
                job.add_if_any(
                    table,
                    output_df.filter(condition).select("_event.*"),
                    count,
                    batch_id,
                )
            rows = output_df.filter(is_result).select(results.columns)
            write(AggregateResults(batch_id, rows, result_count, times.watermark))
        (before,), (after,) = job.frontiers.advance(
            batch_id, [observation.get["summary"]], times.now
        )
        if after.time > before.time and job.max_delay_s is not None:
            job.tick(after.time - job.max_delay_s, batch_id)

    if job.can_meet_late_events:
        combined = results.unionByName(passthrough, allowMissingColumns=True)
        job.for_each_batch(STEP_QUERY, combined, write_results_and_rejects, output_mode)
    else:
        # A restart after end of input does see late events, and needs the same checkpointed sources.
        checkpoint_compatible = results.unionByName(
            events.select().filter("false"), allowMissingColumns=True
        )
        job.for_each_batch(
            STEP_QUERY, checkpoint_compatible, write_results, output_mode
        )


def tumbling_end(size_s: int) -> Callable[[Column], Column]:
    """Return a function that maps a timestamp to the end of its tumbling window."""
    return lambda ts: window_end(ts, size_s)


def make_append_writer(
    job: StreamJob, output_name: str
) -> Callable[[AggregateResults], None]:
    """Return a writer that appends each row to `output_name` once, when its window closes."""
    job.refuse_if_never_due()
    table = AppendTable(job.output / output_name)
    return lambda results: job.add_if_any(
        table, results.rows, results.count, results.batch_id
    )


def append_tumbling(
    job: StreamJob,
    output_name: str,
    events: DataFrame,
    size_s: int,
    aggregate: Aggregate,
) -> None:
    """Append the results of an aggregation by `clock.tumbling(size_s)` as their windows close."""
    aggregate_by_event_time(
        job,
        events,
        aggregate,
        tumbling_end(size_s),
        make_append_writer(job, output_name),
    )


def process_event_time_windows(
    job: StreamJob, events: DataFrame, keys: Sequence[str], windows: Sliding, step: Step
) -> None:
    """Call `step` with spans of `cnt` per key, clipped to the newly closed windows.

    Spark's state holds one count per key and open pane, not per key and overlapping window. A
    closed pane's count is retained until the last window containing it has also closed.
    """
    job.refuse_if_never_due()

    def process_closed_panes(panes: AggregateResults) -> None:
        closed_at = panes.watermark - panes.watermark % windows.pane_s
        if closed_at > clock.MIN_EVENT_TIME_S:
            _close_windows(job, panes.rows, panes.batch_id, closed_at, windows, step)

    def count_by_pane(df: DataFrame) -> DataFrame:
        return _count_panes(df, keys, windows)

    aggregate_by_event_time(
        job, events, count_by_pane, tumbling_end(windows.pane_s), process_closed_panes
    )


def process_wall_clock_windows(
    job: StreamJob, events: DataFrame, keys: Sequence[str], windows: Sliding, step: Step
) -> None:
    """Like `process_event_time_windows`, but assign events to windows by processing time."""

    def process_closed_panes(panes: DataFrame, batch_id: int) -> None:
        with cached(panes):
            closed_at = panes.agg(F.max(F.unix_seconds("window.end"))).first()[0]
            if closed_at is not None:
                non_empty_panes = panes.filter(all_not_null("window_end")).drop(
                    "window"
                )
                _close_windows(job, non_empty_panes, batch_id, closed_at, windows, step)

    timestamped = clock.with_processing_time(events, job.end_markers(), windows.pane_s)
    job.for_each_batch(
        STEP_QUERY, _count_panes(timestamped, keys, windows), process_closed_panes
    )


def _count_panes(df: DataFrame, keys: Sequence[str], windows: Sliding) -> DataFrame:
    return df.groupBy(*keys, *clock.tumbling(windows.pane_s)).agg(
        F.count("*").alias("cnt")
    )


def _close_windows(
    job: StreamJob,
    panes: DataFrame,
    batch_id: int,
    closed_at: int,
    windows: Sliding,
    step: Step,
) -> None:
    def process_closed_spans(batch: Batch) -> None:
        step(replace(batch, rows=batch.closed_spans(batch.rows, windows)))

    until = MAX_TIME if closed_at > clock.END_MARKER_S else closed_at - 1
    with job.handovers.turn(batch_id) as transaction:
        if until > transaction.before.time:
            transaction.advance(process_closed_spans, windows.from_panes(panes), until)
