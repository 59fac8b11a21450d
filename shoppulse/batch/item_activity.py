"""Incrementally update an hourly item activity table from deliveries of behavior events.

A delivery is a contiguous `seq` range, committed with its upper bound as the batch ID. The latest
batch ID is therefore the feed's high-water mark. The table is partitioned by `day_start`, the first
epoch second of the day, and a merge reads only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, day_start, window_end
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import KeyedTable

COUNTED_BEHAVIORS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
ACTIVITY_KEY = ("day_start", "window_end", "item_id")


def item_activity(behavior: DataFrame) -> DataFrame:
    """Aggregate behavior counts and the highest `seq` (`last_seq`) per hour and item."""
    event_type = F.col("behavior")
    counts = (
        F.count_if(event_type == value).alias(name)
        for name, value in COUNTED_BEHAVIORS.items()
    )
    return (
        behavior.filter(
            all_not_null("item_id", "epoch_s")
            & event_type.isin(*COUNTED_BEHAVIORS.values())
        )
        .groupBy(window_end("epoch_s", HOUR), "item_id")
        .agg(*counts, F.max("seq").alias("last_seq"))
    )


def _filter_unapplied_events(behavior: DataFrame, folder: Folder) -> DataFrame:
    batch_ids = folder.batch_ids()
    return behavior.filter(F.col("seq") > batch_ids[-1]) if batch_ids else behavior


def merge_delivery(behavior: DataFrame, target: str, through_seq: int) -> None:
    """Atomically merge unapplied events up to and including `through_seq`."""
    folder = Folder(behavior.sparkSession, target)
    if any(batch_id >= through_seq for batch_id in folder.batch_ids()):
        return
    delivery = _filter_unapplied_events(behavior, folder).filter(
        F.col("seq") <= through_seq
    )
    increments = item_activity(delivery).withColumn(
        "day_start", day_start(F.col("window_end") - 1)
    )
    table = KeyedTable(folder, ACTIVITY_KEY, partition_by="day_start")
    table.add(increments, through_seq, last_seq=F.max("last_seq"))


def merge_item_activity(
    behavior: DataFrame, target: str, *, deliveries: int = 3
) -> DataFrame:
    """Merge new events into the hourly item activity table, and return the table.

    The backlog is applied in `deliveries` batches, so a failure loses at most one batch of work.
    """
    folder = Folder(behavior.sparkSession, target)
    min_seq, max_seq = (
        _filter_unapplied_events(behavior, folder)
        .agg(F.min("seq"), F.max("seq"))
        .first()
    )
    if min_seq is not None:
        for step in range(1, deliveries + 1):
            merge_delivery(
                behavior, target, min_seq + (max_seq - min_seq) * step // deliveries
            )
    if not folder.batch_ids():
        return item_activity(behavior)
    return KeyedTable(folder, ACTIVITY_KEY).read().drop("day_start")
