"""Flag future-dated and late events using a per-row watermark.

A single future timestamp corrupts a watermark based on the maximum event time. To prevent this, an
event advances the watermark only if its timestamp is consistent with those that arrive after it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import floor_div
from shoppulse.operators.timeline import Timeline, count_before, max_before
from shoppulse.session import Materializer, materialize

NO_TIME, TOO_EARLY, TOO_LATE = REASONS = ("no_time", "too_early", "too_late")
# Minimum block size for the lookahead window. Each block overlaps the start of the next.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class ClockGuard:
    """Event-time validator. `lead` and `delay` use the same unit as the integer column `time`."""

    time: str = "epoch_ms"
    following: int = 9
    """Number of subsequent events whose median time each event is compared with."""
    lead: int = 3000
    """Events more than this far ahead of the median are flagged as too early."""
    delay: int = 3000
    """Events at least this far behind the maximum accepted event time are flagged as too late."""

    def __post_init__(self) -> None:
        if self.following < 1 or min(self.lead, self.delay) < 0:
            raise ValueError(f"{self} describes no guard")

    def check(self, events: DataFrame, reuse: Materializer = materialize) -> DataFrame:
        """Add `median`, `watermark` and `reason` to a complete feed. Valid rows have a null reason."""
        validated = self.judge(
            reuse(self.look_ahead(events.filter(all_not_null(self.time))))
        )
        return validated.unionByName(self.untimed(events))

    def untimed(self, events: DataFrame) -> DataFrame:
        """Return the rows with a null event time, in the output schema of `check`."""
        null_cols = dict.fromkeys(["median", "watermark"], F.lit(None).cast("long"))
        return events.filter(~all_not_null(self.time)).withColumns(
            null_cols | {"reason": F.lit(NO_TIME)}
        )

    def look_ahead(self, timestamped_df: DataFrame) -> DataFrame:
        """Add the upper `median` event time and row count (`witnesses`) of the lookahead window."""
        indexed = (
            Timeline.of(timestamped_df, [], ["seq"])
            .scan(_place=count_before(F.lit(True)))
            .rows
        )
        row_index = F.col("_place")
        block_size = max(BLOCK_ROWS, self.following)
        primary_block = floor_div(row_index, block_size)
        blocks = F.explode(
            F.sequence(floor_div(row_index - self.following, block_size), primary_block)
        )
        lookahead_window = (
            Window.partitionBy("_block")
            .orderBy(row_index)
            .rowsBetween(1, self.following)
        )
        sorted_times = F.sort_array(
            F.collect_list(F.col(self.time).cast("long")).over(lookahead_window)
        )
        count = F.size("_times")
        return (
            indexed.withColumn("_block", blocks)
            .withColumn("_times", sorted_times)
            .filter(F.col("_block") == primary_block)
            .withColumns(
                {"median": F.get("_times", F.shiftright(count, 1)), "witnesses": count}
            )
            .drop("_place", "_block", "_times")
        )

    def judge(
        self, lookahead_df: DataFrame, initial_max_time: int | None = None
    ) -> DataFrame:
        """Add `watermark` and `reason` to `look_ahead` output, resuming from `initial_max_time`."""
        event_time = F.col(self.time).cast("long")
        is_early = (event_time > F.try_add("median", F.lit(self.lead))).eqNullSafe(True)
        timeline = Timeline.of(lookahead_df, [], ["seq"])
        df = timeline.scan(_clock=max_before(F.when(~is_early, event_time))).rows
        watermark = F.try_subtract(
            F.greatest("_clock", F.lit(initial_max_time)), F.lit(self.delay)
        )
        reason = F.when(is_early, TOO_EARLY).when(event_time <= watermark, TOO_LATE)
        validated = df.withColumns({"watermark": watermark, "reason": reason})
        return validated.drop("_clock", "witnesses")
