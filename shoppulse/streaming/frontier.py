"""Per-feed event-time progress tracking that tolerates timestamp outliers and idle feeds.

A single future timestamp would corrupt progress based on the maximum event time. Instead, progress
starts from a time that many events in a micro-batch have reached, and advances through the higher
quantiles only while each is close to the previous one. A few outliers therefore cannot push it
ahead, while a real jump in the feed's event time takes effect immediately.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from shoppulse.operators.arrival import MIN_TIME
from shoppulse.sinks.folders import Folder

QUANTILES = [percent / 100 for percent in range(50, 101)]
# A time is confirmed once both this count and this percentage of a batch's events reach it,
# or once half of the batch does.
WITNESSES, WITNESS_PERCENT = 10, 10
# A batch with fewer events than this cannot confirm a time beyond the previous batch's candidate.
QUORUM = 3


def summarize(time: Column) -> Column:
    """Aggregate a micro-batch's event times into a fixed-size struct of count and upper quantiles."""
    upper_quantiles = F.percentile_approx(time, QUANTILES)
    return F.struct(F.count(time).alias("size"), upper_quantiles.alias("upper"))


@dataclass(frozen=True)
class Frontier:
    """One feed's event-time progress."""

    heard_at: int
    """The processing time at which the last event arrived; initially the job's start time."""
    time: int = MIN_TIME
    claimed: int | None = None
    """The candidate event time from the last non-empty micro-batch."""

    def after(self, summary: Row, now: int, max_lead_s: int) -> Self:
        """Return the progress after a micro-batch. It never decreases or advances past `now`."""
        if not summary.size:
            return self
        tail_percent = min(max(100 * WITNESSES // summary.size, WITNESS_PERCENT), 50)
        candidate_time = summary.upper[-1 - tail_percent]
        is_confirmed = summary.size >= QUORUM or self.claimed is None
        time = max(
            self.time,
            candidate_time if is_confirmed else min(candidate_time, self.claimed),
        )
        for quantile in summary.upper:
            if time < quantile <= time + max_lead_s:
                time = quantile
        return type(self)(now, max(self.time, min(time, now)), candidate_time)


def get_global_event_time(
    feed_progress: Sequence[Frontier], now: int, idle_s: int | None = None
) -> int:
    """Return the minimum event time across feeds active in the last `idle_s` seconds.

    If all feeds are idle, event time advances with processing time from where they stopped.
    """
    active_times = [
        feed.time
        for feed in feed_progress
        if idle_s is None or now - feed.heard_at < idle_s
    ]
    if active_times:
        return min(active_times)
    started_feeds = [feed for feed in feed_progress if feed.time != MIN_TIME]
    return max(
        (feed.time + now - feed.heard_at for feed in started_feeds), default=MIN_TIME
    )


class FeedProgressStore:
    """Persists feed progress per micro-batch. A retry reuses what the first attempt saved."""

    def __init__(self, folder: Folder, max_lead_s: int) -> None:
        self._folder = folder
        self._max_lead_s = max_lead_s
        self._noted_in_this_run: list[str] = []

    def advance(
        self, batch_id: int, summaries: Sequence[Row], now: int
    ) -> tuple[list[Frontier], list[Frontier]]:
        """Apply each feed's micro-batch summary and return the progress before and after."""
        saved_files = self._folder.names()
        file_name = str(batch_id)
        earlier_ids = [
            saved_id for saved_id in map(int, saved_files) if saved_id < batch_id
        ]
        before = (
            self._read(max(earlier_ids))
            if earlier_ids
            else [Frontier(now)] * len(summaries)
        )
        if file_name not in saved_files:
            pairs = zip(before, summaries, strict=True)
            after = [
                astuple(feed.after(summary, now, self._max_lead_s))
                for feed, summary in pairs
            ]
            self._folder.write_note(file_name, json.dumps(after))
            self._noted_in_this_run.append(file_name)
        while len(self._noted_in_this_run) > 2:
            (self._folder / self._noted_in_this_run.pop(0)).discard()
        return before, self._read(batch_id)

    def _read(self, batch_id: int) -> list[Frontier]:
        return [
            Frontier(*fields)
            for fields in json.loads(self._folder.read_note(str(batch_id)))
        ]
