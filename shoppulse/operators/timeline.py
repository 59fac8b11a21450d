"""Skew-tolerant window functions over each key's preceding and following rows.

A plain `Window.partitionBy(key)` sorts all rows of a key in one task. A `Timeline` first detects
hot keys and range-partitions each into evenly sized *splits*. Window functions then run per split,
and a small table of per-split aggregates carries results across split boundaries. Split points
only affect how work is distributed: every row is processed, and results do not depend on them.
Without hot keys, the plan is a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from shoppulse.operators.quantiles import quantile_sketch
from shoppulse.session import shuffle_partitions

# A key is hot once it has half a shuffle partition's worth of rows. Splits are smaller than that,
# so the load stays balanced even when several hash to the same partition.
SPLITS_PER_PARTITION = 8
HOT_KEY_MIN_SPLITS = 4
MIN_PIECE_ROWS = 1024
SAMPLES_PER_SPLIT = 16
# Bounds the sample size, split point list and broadcast aggregates, regardless of input size.
MAX_SPLITS = 8192

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class Scan:
    """An associative aggregation of `value` over the rows before or after the current row."""

    value: Column
    running: Callable[[Column, WindowSpec], Column]
    """Aggregates the preceding or following values for each row of an ordered window."""
    total: Callable[[Column, Column], Column]
    """Aggregates an entire split, given each row's value and sort key."""
    merge: Callable[[Column, Column], Column]
    """Merges the partial aggregates of the current split and other splits; either may be null."""


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null `value` in preceding rows, or null if there is none."""
    return Scan(
        value,
        running=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        total=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null `value` in following rows, or null if there is none."""

    # Use `lead(values) IGNORE NULLS`; an unbounded following frame would be recomputed per row.
    def next_value(values: Column, window: WindowSpec) -> Column:
        return F.call_function("lead", values, F.lit(1), F.lit(None), F.lit(True)).over(
            window
        )

    return Scan(
        value,
        running=next_value,
        total=lambda values, sort_key: F.min_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum `value` in preceding rows, or null if there is none."""
    return Scan(
        value,
        running=lambda values, window: F.max(values).over(_preceding_rows(window)),
        total=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum `value` in preceding rows, or null if there is none."""
    return Scan(
        value,
        running=lambda values, window: F.min(values).over(_preceding_rows(window)),
        total=lambda values, _: F.min(values),
        merge=F.least,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of `value` over preceding rows, or zero if there are none."""
    return Scan(
        value,
        running=lambda values, window: F.sum(values).over(_preceding_rows(window)),
        total=lambda values, _: F.sum(values),
        merge=lambda left, right: F.coalesce(left, F.lit(0))
        + F.coalesce(right, F.lit(0)),
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the preceding rows matching `condition`."""
    return sum_before(condition.cast("long"))


@dataclass(frozen=True)
class Timeline:
    """Rows totally ordered within each key, with hot keys range-partitioned into splits."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> Timeline:
        """Order `df` per key by the non-null `order` columns, or globally if `keys` is empty.

        Choosing split points takes one pass over the key and order columns. If `df` is expensive
        to compute, pass a cheaper DataFrame with a similar distribution as `spread_like`.
        """
        timeline = cls(df, tuple(keys), tuple(order))
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        sort_key = F.struct(key_hash.alias("_key"), *order)
        sort_keys_df = (df if spread_like is None else spread_like).select(
            sort_key.alias("place")
        )
        split_points = _choose_split_points(sort_keys_df)
        if not split_points:
            return timeline
        is_hot = key_hash.isin(*{point["_key"] for point in split_points})
        # Use the exact type of the split points to avoid casting the sort key on every comparison.
        sort_key_type = sort_keys_df.schema["place"].dataType.toNullable()
        keyed_df = df.withColumns(
            {"_place": sort_key.cast(sort_key_type), _SPLIT_COLUMN: F.when(is_hot, 0)}
        )
        return replace(
            timeline,
            frame=_assign_splits(keyed_df, split_points, sort_key_type),
            is_hot=is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added by `scan`."""
        return self.frame.drop(_SPLIT_COLUMN)

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per scan. Chained calls share a shuffle and can use earlier results."""
        partition_cols = (
            self.keys if self.is_hot is None else (_SPLIT_COLUMN, *self.keys)
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.frame.withColumns(
            {name: scan.running(scan.value, window) for name, scan in scans.items()}
        )
        carry = dict.fromkeys(scans, F.lit(None))
        if self.is_hot is not None:
            carry_df = F.broadcast(self._beyond_each_piece(scans))
            df = df.join(carry_df, F.struct(*partition_cols) == F.col("_of"), "left")
            carry = {name: F.col("_beyond")[name] for name in scans}
        merged = {
            name: scan.merge(F.col(name), carry[name]) for name, scan in scans.items()
        }
        return replace(self, frame=df.withColumns(merged).drop("_of", "_beyond"))

    def _beyond_each_piece(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per hot-key split with each scan's carry from the key's other splits."""
        split_cols = (_SPLIT_COLUMN, *self.keys)
        sort_key = F.struct(*self.order)
        totals = (
            self.frame.filter(self.is_hot)
            .groupBy(*split_cols)
            .agg(
                *(
                    scan.total(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SPLIT_COLUMN)
        carry = (
            scan.running(F.col(name), window).alias(name)
            for name, scan in scans.items()
        )
        return totals.select(
            F.struct(*split_cols).alias("_of"), F.struct(*carry).alias("_beyond")
        )


def _choose_split_points(sort_keys_df: DataFrame) -> list[dict]:
    """Return the approximate sort key quantiles that fall within hot keys, in ascending order."""
    num_splits = min(
        shuffle_partitions(sort_keys_df.sparkSession) * SPLITS_PER_PARTITION, MAX_SPLITS
    )
    stride = min(SAMPLES_PER_SPLIT, MIN_PIECE_ROWS)
    sketch = quantile_sketch(
        sort_keys_df, F.col("place"), num_splits * stride, stride / MIN_PIECE_ROWS
    )

    def is_split_point(quantile: Column, index: Column) -> Column:
        distance = stride * HOT_KEY_MIN_SPLITS
        offset_keys = (
            F.get("quantiles", index + offset)["_key"]
            for offset in (-distance, distance)
        )
        return (index % stride == 0) & quantile["_key"].isin(*offset_keys)

    return json.loads(
        sketch.select(F.to_json(F.filter("quantiles", is_split_point))).first()[0]
    )


def _assign_splits(
    df: DataFrame, split_points: list[dict], sort_key_type: DataType
) -> DataFrame:
    """Set each hot-key row's split ID (initially 0) to the number of split points <= its sort key.

    Uses a binary search with one projection per bit so that it runs as generated code. Each
    projection embeds only the split points it can test, keeping the plan sent to each task small.
    """
    for bit in reversed(range(len(split_points).bit_length())):
        pivots_json = json.dumps(split_points[(1 << bit) - 1 :: 2 << bit])
        pivot = F.get(
            F.from_json(F.lit(pivots_json), ArrayType(sort_key_type)), _SPLIT_COLUMN
        )
        bit_value = F.when(pivot <= F.col("_place"), 1).otherwise(0)
        df = df.withColumn(_SPLIT_COLUMN, 2 * F.col(_SPLIT_COLUMN) + bit_value)
    return df.drop("_place")
