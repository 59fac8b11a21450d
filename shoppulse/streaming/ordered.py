"""Apply batch rules incrementally to micro-batches delivered in a known order.

Streaming DataFrames do not support window functions. Order-dependent rules (consecutive failures,
sequences, deadlines, matching, caps) are therefore implemented once, as DataFrame functions that
split hot keys. A streaming job applies them in a *step* under `foreachBatch`, which adds the few
rows carried over from the previous batch, runs the rule, writes finalized results and carries over
pending rows. Unlike in a keyed state function, rows are never collected per key, and none pass
through Python.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.operators.joins import lookup_join
from shoppulse.session import cached
from shoppulse.sinks.tables import AppendTable
from shoppulse.streaming import clock
from shoppulse.streaming.carry import Batch, Handover, Step
from shoppulse.streaming.frontier import summarize, get_global_event_time
from shoppulse.streaming.job import STEP_QUERY, StreamJob
from shoppulse.streaming.memory import STORED_VALUE, KeyedMaxState


def process_in_event_time_order(
    job: StreamJob,
    streams: Sequence[DataFrame],
    step: Step,
    memory: KeyedMaxState | None = None,
    cache: bool = False,
    idle_s: int | None = None,
) -> None:
    """Call `step` with batches containing exactly the events with `since < epoch_s <= until`.

    The watermark trails the slowest stream's event time by the job's maximum delay. A stream that
    has been idle for `idle_s` seconds no longer holds it back. Newer events are buffered in
    write-once Parquet files, which is much cheaper per event than the state store. Events behind
    the watermark go to the `too_late` output, and those too far ahead of the cluster clock go to
    `too_early`. Set `cache` if the step reads its rows many times.
    """
    job.refuse_if_never_due()
    if idle_s is not None and (idle_s < 1 or job.max_delay_s is None or memory):
        raise ValueError(
            "an idle time is positive, and needs a maximum delay and no memory"
        )
    time = F.col("epoch_s")
    can_skip_stats = job.ends_with_first_batch() and not job.can_meet_late_events

    def process_batch(
        batch_state: Handover, batch_df: DataFrame, batch_id: int
    ) -> None:
        since = batch_state.before.time
        now = job.batch_times(batch_id).now
        is_early = job.is_too_early(time, now)
        is_late = (time <= since) & ~is_early
        feed_ids = range(0 if job.max_delay_s is None else len(streams))
        feed_times = (
            F.when((F.col("_stream") == i) & ~is_early, time) for i in feed_ids
        )
        if can_skip_stats and batch_id == 0:
            # No event can be late, early or buffered, so skip the scan that checks for them.
            has_ended = True
            late_count = 0
            early_count = 0
            max_time = None
            summaries = []
        else:
            has_ended, late_count, early_count, max_time, *summaries = batch_df.agg(
                F.bool_or(_is_end_marker()),
                F.count_if(is_late),
                F.count_if(is_early),
                F.max(F.when(~is_early, time)),
                *map(summarize, feed_times),
            ).first()
        until = MAX_TIME if has_ended else since
        if summaries:
            progress = job.frontiers.advance(batch_id, summaries, now)[1]
            until = max(
                until,
                get_global_event_time(progress, now, idle_s) - job.max_delay_s - 1,
            )

        events = batch_df.select(*streams[0].columns)
        if job.can_meet_late_events:
            job.add_if_any(job.too_late, events.filter(is_late), late_count, batch_id)
            job.add_if_any(
                job.too_early, events.filter(is_early), early_count, batch_id
            )
        if since == MAX_TIME:
            return
        events = events.filter(~is_early)
        if max_time is not None and max_time > until:
            batch_state.hold(events.filter(time > until), released_by=max_time)
        pending_df = batch_state.with_held(events)
        ready_df = pending_df.filter(time.between(since + 1, until))
        if memory and (until > since or STORED_VALUE in batch_df.columns):
            buffered_keys = pending_df.filter(time > until).select(*memory.keys)
            batch_state.advance(
                _with_state_lookup(step, memory.recalled(batch_df), buffered_keys),
                ready_df,
                until,
            )
            if memory.expiry is not None and since < until != MAX_TIME:
                job.tick(until, batch_id)
        elif until > since:
            batch_state.advance(step, ready_df, until)

    tagged_streams = (
        df.withColumn("_stream", F.lit(i)) for i, df in enumerate(streams)
    )
    stream_df = job.with_end(reduce(DataFrame.unionByName, tagged_streams), time)
    if idle_s is not None:
        stream_df = stream_df.unionByName(clock.heartbeat(job.spark).select(), True)
    # Without a maximum delay the step runs only once, so there is no earlier state to look up.
    _register_batch_handler(
        job,
        stream_df,
        process_batch,
        None if job.max_delay_s is None else memory,
        cache,
    )


def _is_end_marker() -> Column:
    return ~all_not_null("seq") & (F.col("_time") == MAX_TIME)


def _with_state_lookup(
    step: Step, lookup_df: DataFrame, buffered_keys: DataFrame
) -> Step:
    """Wrap `step` with keyed state. Lookups run on arrival, so keep results for buffered events."""
    keys = buffered_keys.columns
    max_value = F.max(F.struct(*lookup_df.drop(*keys).columns)).alias("_value")

    def run_with_state(batch: Batch) -> None:
        merged_df = batch.resume("recalled", lookup_df).groupBy(*keys).agg(max_value)
        state_df = merged_df.select(*keys, "_value.*")
        batch.carry(
            "recalled",
            lookup_join(state_df, buffered_keys.distinct(), keys, "left_semi"),
        )
        step(replace(batch, recalled=state_df))

    return run_with_state


def process_in_arrival_order(
    job: StreamJob,
    df: DataFrame,
    step: Step,
    time: Column | str = "epoch_s",
    memory: KeyedMaxState | None = None,
    cache: bool = False,
) -> None:
    """Call `step` with rows as soon as they arrive; `until` is the maximum `time` seen so far.

    Row order within a micro-batch does not matter. Rows whose `seq` does not exceed the maximum of
    earlier micro-batches go to the `out_of_order` output. If `memory` has an expiry, the feed's
    event time drives eviction, and rows that need an expired value go to `too_late`. Set `cache` if
    the rows are expensive to compute, such as parsed lines.
    """

    def process_batch(
        batch_state: Handover, batch_df: DataFrame, batch_id: int
    ) -> None:
        events = batch_df.filter(all_not_null("seq")).select(*df.columns)
        if batch_state.before.time == MAX_TIME:
            job.too_late.commit(events, batch_id)
            return
        prev_seq = batch_state.before.last_seq
        is_out_of_order = (F.col("seq") <= F.lit(prev_seq)).eqNullSafe(True)
        max_time, max_seq, out_of_order_count = batch_df.agg(
            F.greatest(
                F.max(F.when(~is_out_of_order, F.col("_time"))),
                F.lit(batch_state.before.time),
            ),
            F.greatest(F.max("seq"), F.lit(prev_seq)),
            F.count_if(is_out_of_order),
        ).first()
        batch_state.note(last_seq=max_seq)
        if out_of_order_count:
            rejected_df = events.filter(is_out_of_order).withColumn(
                "reason", F.lit(f"came_after_seq_{prev_seq}")
            )
            AppendTable(job.output / "out_of_order").commit(rejected_df, batch_id)
            events = events.filter(~is_out_of_order)
        if (
            max_seq != prev_seq
            and STORED_VALUE in batch_df.columns
            and memory.expiry is not None
        ):
            events = _expire_state(job, events, time, memory.expiry, batch_id)
        if max_seq != prev_seq or max_time == MAX_TIME:
            state_df = memory and memory.recalled(batch_df)
            batch_state.advance(
                lambda batch: step(replace(batch, recalled=state_df)), events, max_time
            )

    _register_batch_handler(job, job.with_end(df, time), process_batch, memory, cache)


def _expire_state(
    job: StreamJob, events: DataFrame, time: Column | str, expiry: Column, batch_id: int
) -> DataFrame:
    """Advance the state watermark and return the events whose state has not yet expired."""
    summaries = events.agg(summarize(time)).first()
    now = job.batch_times(batch_id).now
    (prev_progress,), (progress,) = job.frontiers.advance(batch_id, summaries, now)
    if progress.time > prev_progress.time:
        job.tick(progress.time, batch_id)
    expired_df = events.filter(expiry <= prev_progress.time)
    job.add_if_any(job.too_late, expired_df, expired_df.count(), batch_id)
    return events.filter(expiry > prev_progress.time)


def _register_batch_handler(
    job: StreamJob,
    stream_df: DataFrame,
    process_batch: Callable[[Handover, DataFrame, int], None],
    memory: KeyedMaxState | None,
    cache: bool,
) -> None:
    is_stateful = memory is not None and not job.is_single_batch()
    if is_stateful:
        state_df = memory.answers(stream_df.filter(all_not_null("seq")))
        stream_df = stream_df.unionByName(state_df, allowMissingColumns=True)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        cache_context = cached(batch_df) if cache or is_stateful else nullcontext()
        with cache_context, job.handovers.turn(batch_id) as batch_state:
            process_batch(batch_state, batch_df, batch_id)

    job.for_each_batch(
        STEP_QUERY, stream_df, handle_batch, "update" if is_stateful else "append"
    )
