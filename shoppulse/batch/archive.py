"""Archive payments and receipts, and track the transactions that remain unmatched each day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.analytics.payments import open_transactions
from shoppulse.functions.fields import is_non_empty, all_not_null
from shoppulse.functions.time import SHOP_ZONE, local_day
from shoppulse.operators.joins import lookup_join
from shoppulse.session import cached
from shoppulse.sinks.buckets import BucketedTable
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import TOMBSTONE_COLUMN, KeyedTable
from shoppulse.sources.feeds import ORDERS, RECEIPTS, Feed

BUCKETS = 16
_ZONE_METADATA_FILE = "_zone"


class TransactionArchive:
    """An archive of one feed's transaction events, partitioned by `day` and bucketed by `tx_id`.

    For each delivery and day, rows after a transaction's first go to a separate `is_repeat`
    partition. Matching skips that partition, so a hot `tx_id` does not skew the buckets it reads.
    The bucket count and time zone are fixed when the archive is first opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        feed: Feed,
        buckets: int = BUCKETS,
        zone: str = SHOP_ZONE,
    ) -> None:
        root = Folder(spark, archive)
        self._feed = feed
        self._day = local_day("epoch_s", zone)
        root.write_note(_ZONE_METADATA_FILE, zone)
        if root.read_note(_ZONE_METADATA_FILE) != zone:
            raise ValueError(
                f"{archive} has the days of {root.read_note(_ZONE_METADATA_FILE)}, not {zone}"
            )
        schema = StructType.fromDDL(f"{feed.schema}, day date, is_repeat boolean")
        self._table = BucketedTable(
            root / feed.table, schema, schema.names[-2:], "tx_id", buckets
        )

    def add(self, events: DataFrame) -> int | None:
        """Append new events and return the earliest valid input day, in days since the epoch."""
        valid_events = self._feed.conform(events).filter(
            all_not_null("epoch_s") & is_non_empty("tx_id")
        )
        dated_events = valid_events.select("*", self._day)
        epoch_day = F.unix_date("day")
        days = dated_events.agg(F.collect_set(epoch_day)).first()[0]
        existing = self.read().filter(epoch_day.isin(days))
        with cached(
            dated_events.join(existing, ["seq", "tx_id", "epoch_s"], "left_anti")
        ) as new_events:
            sort_key = F.struct("epoch_s", "seq")
            join_keys = ["day", "tx_id"]
            first_events = new_events.groupBy(join_keys).agg(
                F.min(sort_key).alias("first")
            )
            is_repeat = sort_key != F.col("first")
            self._table.append(
                lookup_join(new_events, first_events, join_keys).withColumn(
                    "is_repeat", is_repeat
                )
            )
        return min(days, default=None)

    def read(self) -> DataFrame:
        """Return all archived rows with the feed's columns and `day`."""
        return self._table.read().drop("is_repeat")

    def leading_rows(self) -> DataFrame:
        """Return the earliest row that each delivery added per transaction and day."""
        return self._table.read().filter(~F.col("is_repeat")).drop("is_repeat")


def track_open_transactions(
    orders: DataFrame,
    receipts: DataFrame,
    archive: str,
    target: str,
    *,
    buckets: int = BUCKETS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Archive a delivery of payments and receipts, and write each day's unmatched transactions.

    Results are recomputed from the archive starting at the delivery's earliest day; earlier days
    are unchanged. The job is idempotent, and a rerun completes a failed run. `buckets` limits the
    parallelism of the matching step, so choose it for the archive's expected size.
    """
    spark = orders.sparkSession
    archives = [
        TransactionArchive(spark, archive, feed, buckets, zone)
        for feed in (ORDERS, RECEIPTS)
    ]
    first_days = [
        feed_archive.add(events)
        for feed_archive, events in zip(archives, (orders, receipts))
    ]
    start_day = min((day for day in first_days if day is not None), default=None)

    payment_rows, receipt_rows = (
        feed_archive.leading_rows() for feed_archive in archives
    )
    all_days = payment_rows.select("day").union(receipt_rows.select("day"))
    with cached(
        all_days.filter(F.unix_date("day") >= F.lit(start_day)).distinct()
    ) as days:
        # Tombstones clear stale rows from days that no longer have any open transactions.
        tombstones = days.withColumn(TOMBSTONE_COLUMN, F.lit(True))
        open_rows = open_transactions(payment_rows, receipt_rows, days).withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )
        table = KeyedTable(Folder(spark, target), ["day"], partition_by="day")
        changes = open_rows.unionByName(tombstones, allowMissingColumns=True)
        table.upsert(changes.hint("rebalance", "day"))
    return table.read()
