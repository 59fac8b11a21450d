"""Streaming job for hot items."""

from shoppulse.analytics.items import ITEM_WINDOWS, filter_item_views, rank_items
from shoppulse.operators.windows import Sliding
from shoppulse.sources.feeds import BEHAVIOR
from shoppulse.streaming.carry import Batch
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.windowed import process_event_time_windows


def hot_items(
    job: StreamJob, behavior: Source, *, n: int = 5, windows: Sliding = ITEM_WINDOWS
) -> None:
    """Rank the most viewed items in each sliding window.

    Writes a window's ranking to `rankings` once, when the window closes.
    """

    def write_rankings(batch: Batch) -> None:
        batch.append("rankings", rank_items(batch.rows, n, windows))

    views_df = filter_item_views(
        job.read(BEHAVIOR, behavior, needed=["item_id", "epoch_s"])
    )
    process_event_time_windows(job, views_df, ["item_id"], windows, write_rankings)
