"""Counts and rankings over tumbling and sliding time windows.

Windows are half-open, start at multiples of the slide, and are identified by `window_end` in
epoch seconds.

With a one-hour window that slides by five seconds, `F.window` would copy each row 720 times
before aggregating. This module operates on *spans* instead: rows that apply to every window from
`first_end` through `last_end`. Events are counted per slide, each count becomes a span, a running
sum merges the spans into *runs* of windows with equal totals, and only the final step expands a
run into one row per window. Shuffle size does not grow with the window overlap.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import epoch_seconds, floor_to, window_end
from shoppulse.operators.ranking import top_n
from shoppulse.session import shuffle_partitions

# Above this many windows per event, a second pass to prune top-N candidates is worth its cost.
LONG_OVERLAP = 16
# Nearly every span crosses a block boundary, but few cross a segment boundary at this size.
BLOCKS_PER_SEGMENT = 24
# Column added by `gather` that holds the end time of each span's segment.
SEGMENT_COLUMN = "_stretch"


@dataclass(frozen=True)
class Sliding:
    """Windows of `size_s` seconds, one starting every `slide_s` seconds."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError(
                f"the slide must be positive and at most the size, got {self}"
            )

    @property
    def pane_s(self) -> int:
        """The largest tumbling *pane* size aligned with all window bounds; usually the slide."""
        return math.gcd(self.size_s, self.slide_s)

    @property
    def _block_s(self) -> int:
        return math.ceil(self.size_s / self.slide_s) * self.slide_s

    @property
    def _is_costly_to_expand(self) -> bool:
        return self.size_s // self.slide_s > LONG_OVERLAP

    @property
    def _stretch_s(self) -> int:
        # Tumbling spans never cross blocks, and top-N pruning needs runs partitioned by block.
        if self.size_s == self.slide_s or self._is_costly_to_expand:
            return self._block_s
        return BLOCKS_PER_SEGMENT * self._block_s

    def _end_at_or_before(self, time: Column | str, step: int) -> Column:
        offset = self.size_s % self.slide_s
        if not offset:
            return floor_to(time, step)
        return (
            floor_to((F.col(time) if isinstance(time, str) else time) - offset, step)
            + offset
        )

    def last_closed(self, time: Column | str) -> Column:
        """Return the end of the latest window that has closed as of `time`."""
        return self._end_at_or_before(time, self.slide_s)

    def first_end(self, time: Column | str) -> Column:
        """Return the end of the earliest window containing `time`."""
        return (self.last_closed(time) + self.slide_s).alias("first_end")

    def last_end(self, time: Column | str) -> Column:
        """Return the end of the latest window containing `time`."""
        return (floor_to(time, self.slide_s) + self.size_s).alias("last_end")

    def from_panes(self, panes: DataFrame) -> DataFrame:
        """Convert pane totals, keyed by `window_end`, into spans of the enclosing windows."""
        pane_time = F.col("window_end") - 1
        return panes.select(
            "*", self.first_end(pane_time), self.last_end(pane_time)
        ).drop("window_end")

    def spans(
        self, df: DataFrame, keys: Sequence[str], time_col: str, **measures: Column
    ) -> DataFrame:
        """Aggregate additive `measures` per key and pane, and return them as spans."""
        panes = df.filter(F.col(time_col).isNotNull()).groupBy(
            *keys, window_end(time_col, self.pane_s)
        )
        return self.from_panes(
            panes.agg(*(value.alias(name) for name, value in measures.items()))
        )

    def distinct_spans(
        self, df: DataFrame, keys: Sequence[str], time_col: str, distinct_col: str
    ) -> DataFrame:
        """Build spans whose `cnt` sums to the exact distinct count of `distinct_col` per window.

        Each value's span is truncated where its next one starts, so no window counts it twice.
        """
        deduped = df.groupBy(*keys, distinct_col, self.first_end(time_col)).agg(
            F.max(time_col).alias("_latest")
        )
        next_first_end = F.lead("first_end").over(
            Window.partitionBy(*keys, distinct_col).orderBy("first_end")
        )
        # If the slide divides the size, any time in the slide works, so `_latest` is not shuffled.
        latest = "_latest" if self.size_s % self.slide_s else F.col("first_end") - 1
        last_end = F.least(next_first_end - self.slide_s, self.last_end(latest))
        return (
            deduped.withColumn("last_end", last_end)
            .groupBy(*keys, "first_end", "last_end")
            .agg(F.count("*").alias("cnt"))
        )

    def gather(
        self, spans: DataFrame, keys: Sequence[str], reach_s: int = 0
    ) -> DataFrame:
        """Repartition unclipped spans by key and `SEGMENT_COLUMN` for aggregation in `runs`.

        Derived spans that keep this column can be up to `reach_s` later without another shuffle.
        """
        return _repartition_by(
            self._per_period(spans, SEGMENT_COLUMN, self._stretch_s, reach_s),
            *keys,
            SEGMENT_COLUMN,
        )

    def runs(
        self, spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
    ) -> DataFrame:
        """Sum each key's overlapping spans into disjoint runs whose first measure is positive.

        Each run stays within a `block` of one window length. `gather` is applied if needed, and the
        running sum restarts in each segment. The number of rows sorted together is therefore
        bounded by the window overlap, regardless of key skew or the time range of the data.
        """
        partitioned = (
            spans if SEGMENT_COLUMN in spans.columns else self.gather(spans, keys)
        )
        boundaries = F.array(
            _boundary_event(F.col("first_end"), 1),
            _boundary_event(F.col("last_end") + self.slide_s, -1),
        )
        changes = (
            self._inside_period(partitioned, SEGMENT_COLUMN, self._stretch_s)
            .select(*keys, SEGMENT_COLUMN, *measures, F.inline(boundaries))
            .filter(F.col("_at") < F.col(SEGMENT_COLUMN))
        )
        segment_window = Window.partitionBy(*keys, SEGMENT_COLUMN).orderBy("_at")
        running_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_change = F.coalesce(
            F.lead("_at").over(segment_window), F.col(SEGMENT_COLUMN)
        )
        sums = (
            F.sum(F.col(name) * F.col("_sign")).over(running_window).alias(name)
            for name in measures
        )
        last_end = (next_change - self.slide_s).alias("last_end")
        runs = (
            changes.select(*keys, SEGMENT_COLUMN, "_at", last_end, *sums)
            .withColumnsRenamed({SEGMENT_COLUMN: "block", "_at": "first_end"})
            .filter(
                (F.col("first_end") <= F.col("last_end")) & (F.col(measures[0]) > 0)
            )
        )
        if self._stretch_s == self._block_s:
            return runs
        per_block = self._per_period(runs, "block", self._block_s)
        return self._inside_period(per_block, "block", self._block_s)

    def _per_period(
        self, spans: DataFrame, period_col: str, length_s: int, reach_s: int = 0
    ) -> DataFrame:
        """Explode spans into one row per overlapping period, with its end time in `period_col`."""
        first = F.col("first_end")
        last = F.col("last_end") + reach_s
        ends = (
            self._end_at_or_before(end, length_s) + length_s for end in (first, last)
        )
        periods = F.when(first <= last, F.sequence(*ends, F.lit(length_s)))
        return spans.withColumn(period_col, F.explode(periods))

    def _inside_period(
        self, spans: DataFrame, period_col: str, length_s: int
    ) -> DataFrame:
        """Clip each span to the period of `length_s` seconds ending at `period_col`."""
        return _clip_spans(
            spans, F.col(period_col) - length_s, F.col(period_col) - self.slide_s
        )

    def clip(self, spans: DataFrame, after: int, through: int) -> DataFrame:
        """Clip `spans` to the windows ending in `(after, through]`."""
        first = self.first_end(F.lit(after).cast("long"))
        return _clip_spans(spans, first, self.last_closed(F.lit(through).cast("long")))

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per window."""
        ends = F.sequence("first_end", "last_end", F.lit(self.slide_s))
        return spans.withColumn("window_end", F.explode(ends)).drop(
            "first_end", "last_end"
        )

    def totals(
        self, spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
    ) -> DataFrame:
        """Sum `measures` per key and window."""
        return self.expand(self.runs(spans, keys, measures)).select(
            *keys, "window_end", *measures
        )

    def rank(
        self,
        runs: DataFrame,
        key: str,
        n: int,
        by: str = "cnt",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top `n` keys per window and `within` group, ranked by `by` descending.

        Ties are broken by ascending key. A run outranked by `n` others over exactly the same
        windows cannot make the top `n`, so it is pruned before the shuffle and expansion. The
        remaining rows per block are then independent of key cardinality.
        """
        order = [F.desc(by), key]
        block_cols = [*within, "block"]
        if self._is_costly_to_expand:
            runs = runs.withColumn("_low", self._low_in_block([*within, key], by))
        candidates = top_n(runs, [*within, "first_end", "last_end"], order, n).drop(
            "rank"
        )
        candidates = _repartition_by(candidates, *block_cols)
        if self._is_costly_to_expand:
            candidates = _prune_top_n_candidates(candidates, block_cols, key, by, n)
        return top_n(
            self.expand(candidates), ["window_end", *block_cols], order, n
        ).drop("block")

    def _low_in_block(self, keys: Sequence[str], by: str) -> Column:
        """Return a key's minimum `by` over its block's windows, or null if absent from any."""
        key_window = Window.partitionBy(*keys, "block")
        covered_s = F.sum(F.col("last_end") - F.col("first_end") + self.slide_s).over(
            key_window
        )
        return F.when(covered_s == self._block_s, F.min(by).over(key_window))


def _prune_top_n_candidates(
    runs: DataFrame, block_cols: list[str], key: str, by: str, n: int
) -> DataFrame:
    """Drop runs that rank below the per-block lower bounds (`_low`) of at least `n` keys."""

    def sort_key(value_col: str) -> Column:
        return F.struct((-F.col(value_col)).alias("shortfall"), key)

    block_window = Window.partitionBy(*block_cols)
    is_nth_bound = F.dense_rank().over(block_window.orderBy(F.desc("_low"), key)) == n
    return (
        runs.withColumn(
            "_bar", F.when(is_nth_bound & F.col("_low").isNotNull(), sort_key("_low"))
        )
        .withColumn("_bar", F.max("_bar").over(block_window))
        .filter(F.col("_bar").isNull() | (sort_key(by) <= F.col("_bar")))
        .drop("_low", "_bar")
    )


def _clip_spans(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    bounds = {
        "first_end": F.greatest("first_end", first),
        "last_end": F.least("last_end", last),
    }
    return spans.withColumns(bounds).filter(F.col("first_end") <= F.col("last_end"))


def _boundary_event(time: Column, sign: int) -> Column:
    return F.struct(time.alias("_at"), F.lit(sign).alias("_sign"))


def _repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    # Pin the partition count; AQE would otherwise coalesce based on sizes before row expansion.
    return df.repartition(shuffle_partitions(df.sparkSession), *columns)


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    slide_s: int,
    max_delay_s: int | None = None,
) -> DataFrame:
    """Count the rows of a batch or streaming DataFrame per key and sliding window.

    `time_col` holds epoch seconds or timestamps; rows where it is null are skipped. Streams are
    counted per pane, and only closed panes are rolled up into windows. Spark runs this in append
    mode and needs a lateness threshold: either a watermark on `time_col` or `max_delay_s`.
    """
    windows = Sliding(size_s, slide_s)
    if not df.isStreaming:
        events = df.select(*keys, epoch_seconds(df, time_col).alias("_time"))
        return windows.totals(
            windows.spans(events, keys, "_time", cnt=F.count("*")), keys
        )

    has_watermark = "spark.watermarkDelayMs" in df.schema[time_col].metadata
    if not has_watermark:
        df = df.select(
            *keys, F.timestamp_seconds(epoch_seconds(df, time_col)).alias("_time")
        )
        time_col = "_time"
        if max_delay_s is not None:
            df = df.withWatermark(time_col, f"{max_delay_s} seconds")
        elif slide_s < size_s:
            raise ValueError(
                "overlapping windows of a stream need a watermark or max_delay_s"
            )
    pane = F.window(time_col, f"{windows.pane_s} seconds")
    counts = df.groupBy(*keys, pane).agg(F.count("*").alias("cnt"))
    if slide_s < size_s:
        sliding_window = F.window("window", f"{size_s} seconds", f"{slide_s} seconds")
        counts = counts.groupBy(*keys, sliding_window).agg(F.sum("cnt").alias("cnt"))
    return counts.select(*keys, F.unix_seconds("window.end").alias("window_end"), "cnt")


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, size_s: int
) -> DataFrame:
    """Count batch or streaming rows per key and tumbling window. Supports any output mode."""
    if df.isStreaming:
        return sliding_counts(df, keys, time_col, size_s, size_s)
    return (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, window_end(epoch_seconds(df, time_col), size_s))
        .agg(F.count("*").alias("cnt"))
    )
