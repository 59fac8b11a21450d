"""Match event sequences per key using caller-defined conditions.

Every event that matches the first step starts a match *attempt*; attempts may share later events.
Rather than tracking each attempt separately, steps are evaluated in reverse, and each row takes the
rest of the sequence from the row that would be its next step. This needs one sorted pass per step,
regardless of how many attempts overlap, and `Timeline` splits hot keys to handle skew.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import epoch_seconds
from shoppulse.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
)
from shoppulse.session import Materializer, materialize

MATCHED = "matched"
TIMEOUT = "timeout"
EVENT_ORDER = ("epoch_s", "seq")

# With hot keys, each pass doubles the query plan size, so materialize after this many passes.
_PASSES_PER_PLAN = 3


@dataclass(frozen=True, eq=False)
class PatternStep:
    """A single step of a pattern. A null condition is treated as false."""

    name: str
    condition: Column
    must_be_next: bool = False
    """Require strict contiguity: an intervening event discards the attempt, and is not skipped."""

    @property
    def columns(self) -> tuple[str, str]:
        """Output column names for the `seq` and time of the event matched by this step."""
        return f"{self.name}_seq", f"{self.name}_ts"


@dataclass(frozen=True)
class Pattern:
    """A sequence of steps that a key's events must match in less than `within_s` seconds.

    Events are ordered by `time` (epoch seconds or timestamps), then by `seq`. Events with a null
    key or time are ignored.
    """

    keys: Sequence[str]
    steps: Sequence[PatternStep]
    within_s: int
    time: str = "epoch_s"

    def __post_init__(self) -> None:
        if self.within_s < 1 or not 0 < len(self.steps) == len(
            {step.name for step in self.steps}
        ):
            raise ValueError(
                "a pattern needs a positive time limit and steps with different names"
            )

    def match(self, events: DataFrame) -> DataFrame:
        """Match the pattern against a batch DataFrame, returning one row per non-discarded attempt.

        The output has the keys, `deadline`, each step's `columns` (null if not matched before the
        deadline) and `status`: 'matched' if all steps matched, otherwise 'timeout'.
        """
        return self.follow(self.mark(events))

    def mark(self, events: DataFrame) -> DataFrame:
        """Project batch or streaming events to keys, order and `meets` (matching step indices)."""
        candidates = events.filter(all_not_null(*self.keys, self.time))
        if not any(step.must_be_next for step in self.steps[1:]):
            candidates = candidates.filter(
                reduce(operator.or_, (step.condition for step in self.steps))
            )
        matched_steps = F.array(
            *(F.when(step.condition, index) for index, step in enumerate(self.steps))
        )
        event_time = epoch_seconds(events, self.time).alias("epoch_s")
        return candidates.select(
            *self.keys, "seq", event_time, matched_steps.alias("meets")
        )

    def follow(
        self, marked: DataFrame, materializer: Materializer = materialize
    ) -> DataFrame:
        """Return the same result as `match` for events already processed by `mark`."""
        timeline = Timeline.of(marked, self.keys, EVENT_ORDER)
        lookahead = {"broken_at": F.lit(None).cast("long")}
        for num_passes, (index, step) in enumerate(
            reversed(list(enumerate(self.steps))[1:])
        ):
            if (
                num_passes
                and num_passes % _PASSES_PER_PLAN == 0
                and timeline.is_hot is not None
            ):
                timeline = replace(timeline, frame=materializer(timeline.frame))
            fields = dict(zip(step.columns, map(F.col, ("seq", "epoch_s")))) | lookahead
            candidate = F.when(F.array_contains("meets", index), _struct(fields))
            if step.must_be_next:
                null_fields = dict.fromkeys(fields, F.lit(None))
                candidate = candidate.otherwise(
                    _struct(null_fields | {"broken_at": F.col("epoch_s")})
                )
            timeline = timeline.scan(_ahead=first_after(candidate))
            lookahead = {name: F.col("_ahead")[name] for name in fields}

        deadline = F.col("epoch_s") + self.within_s
        step_cols = dict(zip(self.steps[0].columns, map(F.col, ("seq", "epoch_s"))))
        for seq, ts in (step.columns for step in self.steps[1:]):
            step_cols |= {
                name: F.when(lookahead[ts] < deadline, lookahead[name])
                for name in (seq, ts)
            }
        is_discarded = (lookahead["broken_at"] < deadline).eqNullSafe(True)
        is_complete = step_cols[self.steps[-1].columns[0]].isNotNull()
        return timeline.rows.filter(
            F.array_contains("meets", 0) & ~is_discarded
        ).select(
            *self.keys,
            deadline.alias("deadline"),
            *(value.alias(name) for name, value in step_cols.items()),
            F.when(is_complete, MATCHED).otherwise(TIMEOUT).alias("status"),
        )

    def retrace(self, attempts: DataFrame) -> DataFrame:
        """Rebuild the minimal marked events from which `follow` yields exactly these attempts."""
        steps = (
            _struct({"seq": F.col(seq), "epoch_s": F.col(ts), "step": F.lit(index)})
            for index, (seq, ts) in enumerate(step.columns for step in self.steps)
        )
        matched = attempts.select(*self.keys, F.inline(F.array(*steps))).filter(
            all_not_null("seq")
        )
        events = matched.groupBy(*self.keys, "seq", "epoch_s")
        return events.agg(F.collect_set("step").alias("meets"))


def match_repeats(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    times: int,
    within_s: int,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Find all runs of `times` consecutive events per key matching `condition` in under `within_s`.

    Returns the keys and `(first_seq, last_seq, first_ts, last_ts)`. Finds the same matches as a
    `Pattern` of identical, strictly contiguous steps, but in a single pass regardless of `times`.
    """
    if times < 2:
        raise ValueError(f"a repeat needs at least two events, got {times}")
    marked = events.filter(all_not_null(*keys, "epoch_s")).select(
        *dict.fromkeys([*keys, *EVENT_ORDER, *order]),
        condition.eqNullSafe(True).alias("_met"),
    )
    is_match = F.col("_met")
    timeline = Timeline.of(marked, keys, order)
    event = F.struct("seq", "epoch_s", is_match)
    if times == 2:
        run_ends = timeline.scan(_first=last_before(event)).rows.filter(
            is_match & F.col("_first._met")
        )
    else:
        numbered = timeline.scan(
            _run=count_before(~is_match), _no=count_before(is_match)
        ).rows.filter(is_match)
        end_index = (F.col("_no") + (times - 1)).alias("_no")
        run_starts = numbered.select(*keys, "_run", end_index, event.alias("_first"))
        run_ends = numbered.join(run_starts, [*keys, "_run", "_no"])
    return run_ends.filter(
        F.col("epoch_s") - F.col("_first.epoch_s") < within_s
    ).select(
        *keys,
        F.col("_first.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("_first.epoch_s").alias("first_ts"),
        F.col("epoch_s").alias("last_ts"),
    )


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
