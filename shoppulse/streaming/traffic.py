"""Streaming jobs for page views, unique visitors and sessions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import traffic
from shoppulse.analytics.journeys import SESSION_GAP_S, merge_partial_sessions
from shoppulse.functions.fields import null_safe_equals
from shoppulse.functions.hashing import POSITION_BITS, bitmap_position
from shoppulse.functions.time import HOUR, local_day, window_end
from shoppulse.operators.joins import lookup_join
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.feeds import BEHAVIOR
from shoppulse.streaming import clock
from shoppulse.streaming.carry import Batch
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.memory import KeyedMaxState
from shoppulse.streaming.ordered import process_in_arrival_order
from shoppulse.streaming.windowed import (
    AggregateResults,
    append_tumbling,
    make_append_writer,
    aggregate_by_event_time,
    tumbling_end,
)


def _read_page_views(job: StreamJob, behavior: Source) -> DataFrame:
    return traffic.filter_page_views(job.read(BEHAVIOR, behavior, needed=["epoch_s"]))


def _read_visitor_events(job: StreamJob, behavior: Source) -> DataFrame:
    return job.read(BEHAVIOR, behavior, needed=["user_id", "epoch_s"])


def page_views(job: StreamJob, behavior: Source, *, size_s: int = HOUR) -> None:
    """Count page views per tumbling window.

    Writes a window's total to `counts` once, when the window closes.
    """

    def count_views(views: DataFrame) -> DataFrame:
        return views.groupBy(*clock.tumbling(size_s)).agg(F.count("*").alias("cnt"))

    append_tumbling(job, "counts", _read_page_views(job, behavior), size_s, count_views)


def page_views_sharded(
    job: StreamJob, behavior: Source, *, size_s: int = HOUR, shards: int = 4
) -> None:
    """Count page views per tumbling window as evenly sharded partial counts plus their total.

    Writes a window's row to `counts` once, when the window closes.
    """

    def count_views(views: DataFrame) -> DataFrame:
        return (
            views.groupBy(*clock.tumbling(size_s), traffic.assign_view_shard(shards))
            .agg(F.count("*").alias("cnt"))
            .groupBy("window", "window_end")
            .agg(*traffic.shard_totals(shards))
        )

    append_tumbling(job, "counts", _read_page_views(job, behavior), size_s, count_views)


def page_views_on_time(job: StreamJob, behavior: Source, *, size_s: int = HOUR) -> None:
    """Count page views assuming ascending event time, and count the late views this excludes.

    A view is late if any earlier arrival has a timestamp at or after the view's window end.
    `counts` holds the current `cnt` and `late_cnt` per window.
    """

    def update_counts(batch: Batch) -> None:
        increments = traffic.page_views_on_time(
            batch.rows, size_s, batch.since, reuse=batch.cache
        )
        KeyedTable(job.output / "counts", ["window_end"]).add(increments, batch.id)

    events = job.read(BEHAVIOR, behavior, needed=["epoch_s"])
    process_in_arrival_order(
        job, events.select("seq", "behavior", "epoch_s"), update_counts
    )


def unique_visitors(job: StreamJob, behavior: Source, *, size_s: int = HOUR) -> None:
    """Compute the exact distinct visitor count per tumbling window.

    Writes a window's count to `counts` once, when it closes. State is partitioned by visitor.
    """

    def count_visitors(events: DataFrame) -> DataFrame:
        visitors = events.groupBy(*clock.tumbling(size_s), "user_id").count()
        return visitors.groupBy("window", "window_end").agg(F.count("*").alias("cnt"))

    append_tumbling(
        job, "counts", _read_visitor_events(job, behavior), size_s, count_visitors
    )


def unique_visitors_approx(
    job: StreamJob, behavior: Source, *, size_s: int = HOUR
) -> None:
    """Estimate distinct visitors using one fixed-size HyperLogLog sketch per tumbling window.

    Writes a window's exact `event_cnt` and estimated `visitors` to `counts` when it closes.
    """

    def estimate_visitors(events: DataFrame) -> DataFrame:
        return events.groupBy(*clock.tumbling(size_s)).agg(
            F.count("*").alias("event_cnt"),
            F.hll_sketch_estimate(traffic.audience_sketch()).alias("visitors"),
        )

    append_tumbling(
        job, "counts", _read_visitor_events(job, behavior), size_s, estimate_visitors
    )


def unique_visitors_bitmap(
    job: StreamJob, behavior: Source, *, size_s: int = HOUR, bits: int = POSITION_BITS
) -> None:
    """Maintain a live visitor count per window, hashing each visitor to one of 2^bits positions.

    `counts` holds the current count per window and is updated by every micro-batch.
    """
    counts = KeyedTable(job.output / "counts", ["window_end"])

    # A position is new if all its events arrived in one micro-batch, which must be the current one.
    # `dropDuplicates` would do the same, but it shuffles every event of a hot visitor to one task.
    def find_new_positions(events: DataFrame) -> DataFrame:
        timestamped = events.withColumn("batch_time", F.current_timestamp())
        positions = timestamped.groupBy(
            *clock.tumbling(size_s), bitmap_position("user_id", bits)
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            positions.agg(is_new.alias("is_new")).filter("is_new").select("window_end")
        )

    def update_counts(results: AggregateResults) -> None:
        counts.add(
            results.rows.groupBy("window_end").agg(F.count("*").alias("cnt")),
            results.batch_id,
        )

    events = _read_visitor_events(job, behavior)
    aggregate_by_event_time(
        job, events, find_new_positions, tumbling_end(size_s), update_counts, "update"
    )


def _expiry_time(time_col: str, keep_s: int | None) -> Column | None:
    return None if keep_s is None else F.col(time_col) + keep_s


def unique_visitors_running(
    job: StreamJob,
    behavior: Source,
    *,
    size_s: int = HOUR,
    bits: int = POSITION_BITS,
    keep_s: int | None = None,
) -> None:
    """For each incoming event, write its window's running bitmap count to `readings`.

    Files must arrive in `seq` order. A late event still updates its own window. With `keep_s`, a
    bitmap is evicted that long after its window ends, and later events for it go to `too_late`.
    """
    bitmap = KeyedMaxState(
        job, ["window_end", "position"], "seq long", _expiry_time("window_end", keep_s)
    )

    def write_running_counts(batch: Batch) -> None:
        events = batch.rows.select("seq", *bitmap.keys)
        seen = batch.recalled.drop("seq")
        new_positions = batch.cache(
            traffic.deduplicate_visitor_positions(events).join(
                seen, seen.columns, "left_anti"
            )
        )
        increments = new_positions.groupBy("window_end").agg(
            F.count("*").alias("start")
        )
        previous_totals = batch.carried("totals", like=increments)
        batch_counts = traffic.running_counts(events, new_positions)
        joined = lookup_join(batch_counts, previous_totals, ["window_end"], "left")
        running_total = F.col("cnt") + F.coalesce("start", F.lit(0))
        batch.append(
            "readings", joined.select("seq", "window_end", running_total.alias("cnt"))
        )
        totals = (
            previous_totals.union(increments)
            .groupBy("window_end")
            .agg(F.sum("start").alias("start"))
        )
        batch.carry("totals", totals)
        bitmap.write(batch, new_positions.select(*seen.columns, "seq"))

    key_cols = window_end("epoch_s", size_s), bitmap_position("user_id", bits)
    keyed_events = _read_visitor_events(job, behavior).select(
        "seq", "user_id", "epoch_s", *key_cols
    )
    process_in_arrival_order(job, keyed_events, write_running_counts, memory=bitmap)


def visit_sessions(
    job: StreamJob, behavior: Source, *, gap_s: int = SESSION_GAP_S
) -> None:
    """Sessionize each user's events, ending a session after more than `gap_s` of inactivity.

    Writes a session to `visits` once, when no event within the allowed delay can extend it. A later
    event starts a new session, or goes to `too_late` if that session would also have closed.

    Without a maximum delay, sessions stay open until the input ends, and one micro-batch may hold
    the whole feed. Session windows would make each task buffer and sort every event it reads.
    Instead, events are pre-aggregated per user into panes too short to contain two sessions, and
    the panes are merged when they close.
    """
    events = _read_visitor_events(job, behavior)
    write = make_append_writer(job, "visits")

    def aggregate_by_user(window_cols: list[Column], df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", *window_cols).agg(
            F.min("epoch_s").alias("start_ts"),
            F.max("epoch_s").alias("end_ts"),
            F.count("*").alias("event_cnt"),
            F.count_if(null_safe_equals("behavior", traffic.PAGE_VIEW)).alias("views"),
            F.count_if(null_safe_equals("behavior", traffic.PURCHASE)).alias("buys"),
        )

    def write_merged_sessions(results: AggregateResults) -> None:
        write(replace(results, rows=merge_partial_sessions(results.rows, gap_s)))

    if job.max_delay_s is None:
        pane_s = gap_s + 1
        # Distinguish panes outside the supported time range, without overflow at the minimum time.
        pane_start = F.try_subtract("epoch_s", F.pmod("epoch_s", F.lit(pane_s))).alias(
            "pane_start"
        )
        aggregate_panes = partial(
            aggregate_by_user,
            [F.window(clock.EVENT_TIME, f"{pane_s} seconds"), pane_start],
        )
        aggregate_by_event_time(
            job, events, aggregate_panes, tumbling_end(pane_s), write_merged_sessions
        )
    else:
        aggregate_sessions = partial(
            aggregate_by_user, [F.session_window(clock.EVENT_TIME, f"{gap_s} seconds")]
        )
        # Keep a session open for one extra second, since an event exactly at its end extends it.
        aggregate_by_event_time(
            job, events, aggregate_sessions, lambda ts: ts + gap_s, write, shift_s=1
        )


def dedup_behavior(
    job: StreamJob, behavior: Source, *, keep_s: int | None = None
) -> None:
    """Deduplicate redelivered behavior events, no matter how late the duplicates arrive.

    Appends each event's first occurrence to `events` immediately. Files must arrive in `seq` order.
    With `keep_s`, an event is evicted from state once the feed's event time is that far past it,
    and any later duplicates go to `too_late`.
    """
    output_table = AppendTable(job.output / "events", partition_by="day")
    dedup_state = KeyedMaxState(
        job, BEHAVIOR.fields, "seq long", _expiry_time("epoch_s", keep_s)
    )

    def deduplicate_batch(batch: Batch) -> None:
        deduplicated = batch.rows.groupBy(*BEHAVIOR.fields).agg(
            F.min("seq").alias("seq")
        )
        new_events = lookup_join(
            deduplicated, batch.recalled.drop("seq"), BEHAVIOR.fields, "left_anti"
        )
        dedup_state.write(batch, new_events)
        output_table.commit(
            new_events.select(*BEHAVIOR.columns, local_day("epoch_s")), batch.id
        )

    events = job.read(BEHAVIOR, behavior, needed=["epoch_s"])
    process_in_arrival_order(job, events, deduplicate_batch, memory=dedup_state)
