"""Per-key step state in Spark's state store, so a batch's cost scales with its own size.

A streaming aggregation emits a key's state only after merging in the new rows, but a step needs the
value from before the merge. Events therefore only *look up* their key, using a null value. The step
feeds its updated values back to the same query, which reads them in the next micro-batch. A regular
`max` aggregation in update mode stores them, and partially aggregates the lookups for a hot key
before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.arrival import MAX_TIME
from shoppulse.streaming import clock
from shoppulse.streaming.carry import Batch
from shoppulse.streaming.job import StreamJob

STORED_VALUE = "_recalled"


@dataclass(frozen=True, eq=False)
class KeyedMaxState:
    """The maximum value per key written by a job's earlier micro-batches."""

    job: StreamJob
    keys: Sequence[str]
    """The event columns that form the state key."""
    values: str
    """DDL schema of the value, with the most significant column first."""
    expiry: Column | None = None
    """Optional event time at which Spark evicts a value. The same expression is evaluated on events
    and state entries, and an event only looks up values whose expiry matches its own."""
    also_ask_s: Sequence[int] = ()
    """Additional offsets from an event's expiry to look up. A key may then have several values."""

    def write(self, batch: Batch, updates: DataFrame) -> None:
        """Write state updates that take effect in the next micro-batch, unless this is the last."""
        # Even an empty file would trigger another micro-batch.
        if batch.until != MAX_TIME and not batch.cache(updates).isEmpty():
            self.job.memory_changes.send_rows(updates, batch.id)

    def answers(self, events: DataFrame) -> DataFrame:
        """Return a stream with the value of each requested or updated key in `STORED_VALUE`."""
        entries = self._requests(events)
        updates = self.job.memory_changes.rows(entries.schema)
        updates = updates.withColumn(
            "_value", F.struct(*entries.drop(*self.keys).columns)
        )
        group_cols = list(self.keys)
        if self.expiry is None:
            union_df = updates.unionByName(
                events.select(*self.keys), allowMissingColumns=True
            )
        else:
            expiries = F.explode(
                F.array(*(self.expiry + offset for offset in (0, *self.also_ask_s)))
            )
            lookups = events.select(*self.keys, expiries.alias("_expiry"))
            union_df = updates.withColumn("_expiry", self.expiry).unionByName(
                lookups, True
            )
            union_df = clock.with_tick_watermark(self.job.ticks(), union_df, "_expiry")
            group_cols.append(clock.EVENT_TIME)
        state_df = (
            union_df.groupBy(group_cols)
            .agg(F.max("_value").alias("_value"))
            .filter("_value IS NOT NULL")
        )
        return state_df.select(F.struct(*self.keys, "_value.*").alias(STORED_VALUE))

    def recalled(self, batch_df: DataFrame) -> DataFrame:
        """Extract the stored keys and values from a micro-batch; empty if it has no `answers`."""
        if STORED_VALUE not in batch_df.columns:
            return self._requests(batch_df).limit(0)
        return batch_df.filter(F.col(STORED_VALUE).isNotNull()).select(
            f"{STORED_VALUE}.*"
        )

    def _requests(self, events: DataFrame) -> DataFrame:
        null_value = F.lit(None).cast(f"struct<{self.values}>")
        return events.select(*self.keys, F.inline(F.array(null_value)))
