"""Streaming jobs that match a sequence of events per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.journeys import PURCHASE_WITHIN_S, build_purchase_pattern
from shoppulse.operators.sequences import MATCHED, TIMEOUT, Pattern
from shoppulse.session import storing
from shoppulse.sources.feeds import BEHAVIOR, Feed
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.ordered import process_in_event_time_order


def make_pattern_step(
    pattern: Pattern, write: Callable[[Batch, DataFrame], None]
) -> Step:
    """Build a step that matches marked events and passes each finalized match attempt to `write`.

    Only the events that belong to open partial matches are kept in state.
    """

    def match_batch(batch: Batch) -> None:
        with storing() as store:
            attempts = batch.cache(
                pattern.follow(batch.resume("attempts", batch.rows), store)
            )
            is_open = (F.col("status") == TIMEOUT) & (
                F.col("deadline") > batch.until + 1
            )
            write(batch, attempts.filter(~is_open))
            batch.carry("attempts", pattern.retrace(attempts.filter(is_open)))

    return match_batch


def match_sequences(
    job: StreamJob,
    events: Source,
    *,
    feed: Feed,
    pattern: Pattern,
    idle_s: int | None = None
) -> None:
    """Match a pattern in any feed. This is the streaming equivalent of `Pattern.match`.

    Writes each match attempt once, to `matched` or, if it expires or the input ends, to `timeout`.
    """
    step = make_pattern_step(
        pattern, lambda batch, attempts: batch.route(attempts, (MATCHED, TIMEOUT))
    )
    marked_events = pattern.mark(
        job.read(feed, events, needed=[*pattern.keys, pattern.time])
    )
    process_in_event_time_order(job, [marked_events], step, idle_s=idle_s)


def purchase_paths(
    job: StreamJob,
    behavior: Source,
    *,
    within_s: int = PURCHASE_WITHIN_S,
    idle_s: int | None = None
) -> None:
    """Match item views followed immediately by a cart or favourite event, and then by a purchase.

    Writes each view to `matched` or `timeout`, unless the user's next event breaks the pattern.
    """
    match_sequences(
        job,
        behavior,
        feed=BEHAVIOR,
        pattern=build_purchase_pattern(within_s),
        idle_s=idle_s,
    )
