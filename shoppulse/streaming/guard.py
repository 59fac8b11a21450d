"""Streaming job that stops invalid timestamps from advancing event time and accounts for every row."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import null_safe_equals, all_not_null
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.operators.clock_guard import REASONS, TOO_EARLY, ClockGuard
from shoppulse.sinks.datasets import route_outputs
from shoppulse.sinks.tables import KeyedTable
from shoppulse.sources.feeds import MARKET_EVENTS, Feed
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.ordered import process_in_arrival_order

ADMITTED = "admitted"


def guard_clock(
    job: StreamJob,
    events: Source,
    *,
    feed: Feed = MARKET_EVENTS,
    guard: ClockGuard = ClockGuard()
) -> None:
    """Quarantine events from any feed that lack a timestamp, are future-dated, or arrive too late.

    They go to `no_time`, `too_early` and `too_late`. Accepted events are only counted: `tally` holds
    the running `cnt` per `verdict`. Files must arrive in `seq` order.
    """
    run_with_clock_guard(job, job.read(feed, events), guard)


def run_with_clock_guard(
    job: StreamJob, events: DataFrame, guard: ClockGuard, step: Step | None = None
) -> None:
    """Write the outputs of `guard_clock` and call `step` with the accepted rows.

    Only the last few timestamped rows are deferred to a later micro-batch, until enough lookahead
    rows have arrived.
    """

    def validate_batch(batch: Batch) -> None:
        timestamped_df = batch.resume(
            "unwitnessed", batch.rows.filter(all_not_null(guard.time))
        )
        lookahead_df = batch.cache(guard.look_ahead(timestamped_df))
        is_ready = (F.col("witnesses") == guard.following) | F.lit(
            batch.until == MAX_TIME
        )
        batch.carry(
            "unwitnessed", lookahead_df.filter(~is_ready).select(events.columns)
        )

        times_df = timestamped_df.select(guard.time)
        max_time_df = batch.carried("clock", like=times_df)
        validated_df = guard.judge(
            lookahead_df.filter(is_ready), max_time_df.agg(F.max(guard.time)).first()[0]
        )
        validated_df = batch.cache(validated_df.unionByName(guard.untimed(batch.rows)))
        trusted_times_df = (
            validated_df.filter(~null_safe_equals("reason", TOO_EARLY))
            .select(guard.time)
            .union(max_time_df)
        )
        batch.carry("clock", trusted_times_df.agg(F.max(guard.time).alias(guard.time)))

        for reason, rejected_df in route_outputs(
            validated_df, REASONS, by="reason"
        ).items():
            batch.append(reason, rejected_df)
        by_verdict = validated_df.groupBy(
            F.coalesce("reason", F.lit(ADMITTED)).alias("verdict")
        )
        counts_table = KeyedTable(job.output / "tally", ["verdict"])
        counts_table.add(by_verdict.agg(F.count("*").alias("cnt")), batch.id)
        if step:
            step(
                replace(
                    batch,
                    rows=validated_df.filter(~all_not_null("reason")).select(
                        events.columns
                    ),
                )
            )

    process_in_arrival_order(job, events, validate_batch, time=F.lit(0))
