"""Lookup, interval and as-of joins that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import floor_div
from shoppulse.operators.timeline import Timeline, last_before

# Time bucket width for interval joins, as a multiple of the interval length. Wider buckets
# replicate fewer rows into a second bucket; narrower ones compare fewer out-of-range pairs.
BUCKET_SPANS = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a table with one row per key. Null keys match each other.

    Adaptive query execution broadcasts `lookup` if it is small at runtime, and otherwise splits
    skewed partitions. It only splits them when the join's shuffles are not shared with an upstream
    or downstream aggregation. Null-safe equality ensures this, because Spark then partitions by
    expressions derived from the keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    times: tuple[str, str],
    before_s: int,
    after_s: int,
    how: str = "inner",
) -> DataFrame:
    """Join on `key` where the right time is within inclusive bounds around the left time.

    Time buckets are part of the join key. They distribute a key that recurs all day across many
    tasks and limit comparisons to nearby rows. A left row is exploded into up to two buckets, so a
    left outer join can also return an unmatched copy from one of them.
    """
    if min(before_s, after_s) < 0:
        raise ValueError(
            f"time bounds cannot be negative, got {before_s} and {after_s}"
        )
    left_time, right_time = map(F.col, times)
    lower_bound = left_time - before_s
    upper_bound = left_time + after_s
    bucket_width = BUCKET_SPANS * (before_s + after_s + 1)
    buckets = F.sequence(
        floor_div(lower_bound, bucket_width), floor_div(upper_bound, bucket_width)
    )
    left_bucketed = left.withColumn("_bucket", F.explode(buckets))
    right_bucketed = right.withColumnRenamed(key, "_right_key").withColumn(
        "_right_bucket", floor_div(right_time, bucket_width)
    )
    condition = (
        (F.col(key) == F.col("_right_key"))
        & (F.col("_bucket") == F.col("_right_bucket"))
        & right_time.between(lower_bound, upper_bound)
    )
    return left_bucketed.join(right_bucketed, condition, how).drop(
        "_bucket", "_right_key", "_right_bucket"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tolerance: int,
    output_col: str,
) -> DataFrame:
    """Match each left row to the latest right row with the same key, at most `tolerance` older.

    The match is a struct in `output_col`, or null if there is none. Equal timestamps match, and ties
    are broken by the highest `seq`. Both sides are unioned and scanned in time order, which avoids
    generating candidate pairs.
    """
    candidates = right.select(
        key,
        time_col,
        "seq",
        F.lit(0).alias("_side"),
        F.struct(*right.columns).alias("_offer"),
    )
    merged = left.withColumn("_side", F.lit(1)).unionByName(
        candidates, allowMissingColumns=True
    )
    timeline = Timeline.of(merged, [key], [time_col, "_side", "seq"])
    matched = timeline.scan(_match=last_before(F.col("_offer"))).rows.filter(
        F.col("_side") == 1
    )
    within_tolerance = F.col(time_col) - F.col("_match")[time_col] <= tolerance
    return matched.select(
        *left.columns, F.when(within_tolerance, F.col("_match")).alias(output_col)
    )
