"""Classify visitors as new or returning using a persisted Bloom filter instead of full history.

The filter is a distributed table, so no single machine holds all of it. Each row is a block of
eight 64-bit words. A visitor sets one bit in each word of one block, so a lookup is a single join
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). When a filter reaches
capacity, a larger one is added (Almeida et al., "Scalable Bloom Filters", 2007). At capacity, a
filter uses 16 bits per visitor and has a false positive rate of about 0.1%.
"""

import json
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import visitor_events
from shoppulse.functions.time import SHOP_ZONE, local_day
from shoppulse.session import materialize
from shoppulse.sinks.folders import Folder

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
VISITORS_PER_BLOCK = 32
GROWTH_FACTOR = 4

_BLOCK_KEY = ("filter_blocks", "block")
_FILTER_METADATA_FILE = "_filters.json"


@dataclass
class _FilterMetadata:
    """Filter sizes in blocks, oldest first, and the remaining capacity of the newest filter."""

    sizes: list[int] = field(default_factory=list)
    room: int = 0

    def make_room(self, visitor_count: int) -> None:
        if visitor_count > self.room:
            min_blocks = 2 * visitor_count // VISITORS_PER_BLOCK + 1
            self.sizes.append(
                max([min_blocks, *(GROWTH_FACTOR * size for size in self.sizes)])
            )
            self.room = self.sizes[-1] * VISITORS_PER_BLOCK


def mark_returning_visitors(
    behavior: DataFrame, target: str, *, zone: str = SHOP_ZONE
) -> DataFrame:
    """Flag each day's visitors as new or returning, and update the Bloom filter at `target`.

    The filter records the day on which each bit was first set, so any day can be reprocessed or
    receive late events, and an outlier date does not affect other days. Returns `(day, user_id,
    event_cnt, seen_before)`.
    """
    spark = behavior.sparkSession
    visits = materialize(
        visitor_events(behavior)
        .groupBy(local_day("epoch_s", zone), "user_id")
        .agg(F.count("*").alias("event_cnt"))
    )
    state_folder = Folder(spark, target)
    metadata = _FilterMetadata()
    stored_bits = []
    unseen_visits = visits
    if state_folder.batch_ids():
        latest_batch = state_folder.newest_batch()
        metadata = _FilterMetadata(
            **json.loads(latest_batch.read_note(_FILTER_METADATA_FILE))
        )
        stored_bits = [spark.read.parquet(latest_batch.path)]
        unseen_visits = materialize(
            _filter_unseen_visits(visits, stored_bits[0], metadata.sizes)
        )
    new_visitor_count = unseen_visits.agg(F.count_distinct("user_id")).first()[0]
    if not new_visitor_count and not stored_bits:
        return visits.withColumn("seen_before", F.lit(False))
    metadata.make_room(new_visitor_count)

    probes = _build_probes(visits, metadata.sizes)
    daily_blocks = materialize(
        _blocks_by_day(
            probes, _build_probes(unseen_visits, metadata.sizes[-1:]), *stored_bits
        )
    )
    flagged_visits = materialize(_check_membership(probes, daily_blocks))
    if new_visitor_count:
        metadata.room -= min(
            new_visitor_count, flagged_visits.filter("NOT seen_before").count()
        )
        with state_folder.new_batch() as batch:
            _first_set_bits(daily_blocks).write.parquet(
                batch.path, mode="append", compression="zstd"
            )
            batch.write_note(_FILTER_METADATA_FILE, json.dumps(asdict(metadata)))
    return flagged_visits


def _filter_unseen_visits(
    visits: DataFrame, stored_bits: DataFrame, filter_sizes: list[int]
) -> DataFrame:
    """Return visits whose visitor is not in the stored filter as of the end of the visit day."""
    probes = _build_probes(visits.withColumn("day", F.date_add("day", 1)), filter_sizes)
    unseen_visits = _check_membership(
        probes, _blocks_by_day(probes, stored_bits)
    ).filter("NOT seen_before")
    return unseen_visits.withColumn("day", F.date_sub("day", 1))


def _build_probes(visits: DataFrame, filter_sizes: list[int]) -> DataFrame:
    """Return one row per visit and filter, with its block index and a single-bit mask per word."""
    bit_masks = {
        word: F.expr(
            f"shiftleft(1L, CAST(pmod(xxhash64('{word}', user_id), 64) AS INT))"
        )
        for word in WORD_COLUMNS
    }
    return (
        visits.withColumn(
            "filter_blocks", F.explode(F.lit(filter_sizes).cast("array<long>"))
        )
        .withColumn("block", F.pmod(F.xxhash64("user_id"), "filter_blocks"))
        .withColumns(bit_masks)
    )


def _blocks_by_day(probes: DataFrame, *set_bits: DataFrame) -> DataFrame:
    """Aggregate bits by day for each probed or set block, with earlier days' bits in `before`."""
    zeroed_probes = probes.withColumns(
        dict.fromkeys(WORD_COLUMNS, F.lit(0).cast("long"))
    )
    inputs = (
        df.select(*_BLOCK_KEY, "day", *WORD_COLUMNS)
        for df in (zeroed_probes, *set_bits)
    )
    bits = reduce(DataFrame.union, inputs)
    prior_days_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bits = (
        F.coalesce(F.bit_or(word).over(prior_days_window), F.lit(0)).alias(word)
        for word in WORD_COLUMNS
    )
    daily_blocks = bits.groupBy(*_BLOCK_KEY, "day").agg(
        *(F.bit_or(word).alias(word) for word in WORD_COLUMNS)
    )
    return daily_blocks.withColumn("before", F.struct(*prior_bits))


def _check_membership(probes: DataFrame, daily_blocks: DataFrame) -> DataFrame:
    has_all_bits = F.least(
        *(F.col(word).bitwiseAND(F.col("before")[word]) != 0 for word in WORD_COLUMNS)
    )
    return (
        probes.join(daily_blocks.drop(*WORD_COLUMNS), [*_BLOCK_KEY, "day"])
        .groupBy("day", "user_id", "event_cnt")
        .agg(F.bool_or(has_all_bits).alias("seen_before"))
    )


def _first_set_bits(daily_blocks: DataFrame) -> DataFrame:
    """Return the filter state to persist, keeping each bit only on the day it was first set."""
    new_bits = (F.expr(f"{word} & ~before.{word}").alias(word) for word in WORD_COLUMNS)
    daily_deltas = daily_blocks.select(*_BLOCK_KEY, "day", *new_bits)
    return daily_deltas.filter(F.greatest(*(F.col(word) != 0 for word in WORD_COLUMNS)))
