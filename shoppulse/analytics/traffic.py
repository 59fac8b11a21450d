"""Page views and unique visitors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import null_safe_equals, all_not_null
from shoppulse.functions.hashing import POSITION_BITS, bitmap_position
from shoppulse.functions.time import (
    HOUR,
    MINUTE,
    SHOP_ZONE,
    day_start,
    floor_to,
    window_end,
)
from shoppulse.operators.arrival import MIN_TIME
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, count_before, min_before
from shoppulse.operators.windows import Sliding, tumbling_counts
from shoppulse.session import Materializer, materialize

PAGE_VIEW = "pv"
PURCHASE = "buy"
VISITOR_WINDOWS = Sliding(size_s=HOUR, slide_s=5 * MINUTE)
BITMAP_SIZES = (8, 16, 24, 29)
# HyperLogLog sketches of 2^14 registers: at most 16 KB, with a standard error of 0.8%.
AUDIENCE_PRECISION = 14


def filter_page_views(behavior: DataFrame) -> DataFrame:
    """Return rows whose behavior is exactly 'pv'."""
    return behavior.filter(F.col("behavior") == PAGE_VIEW)


def visitor_events(behavior: DataFrame) -> DataFrame:
    """Return events with a non-null user ID and event time, regardless of behavior."""
    return behavior.filter(all_not_null("user_id", "epoch_s"))


def page_views(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Count page views per tumbling window: `(window_end, cnt)`."""
    return tumbling_counts(filter_page_views(behavior), [], "epoch_s", size_s)


def page_views_on_time(
    behavior: DataFrame,
    size_s: int = HOUR,
    initial_watermark: int = MIN_TIME,
    reuse: Materializer = materialize,
) -> DataFrame:
    """Count the views that arrived before (`cnt`) and after (`late_cnt`) each window closed.

    A window closes on the first arrival, of any behavior, with an event time at or after its end.
    Windows ending at or before `initial_watermark` are already closed. Finding the closing event
    per window avoids sorting all events.
    """
    events = behavior.filter(all_not_null("epoch_s"))
    first_arrivals = events.groupBy(window_end("epoch_s", size_s)).agg(
        F.min("seq").alias("opened_by")
    )
    first_arrivals = reuse(first_arrivals.withColumn("age", -F.col("window_end")))
    newest_first = Timeline.of(first_arrivals, [], ["age"])
    closing_arrivals = newest_first.scan(closed_by=min_before(F.col("opened_by"))).rows
    views = filter_page_views(events).select("seq", window_end("epoch_s", size_s))
    late_cnt = F.count_if(
        (F.col("window_end") <= initial_watermark) | (F.col("closed_by") < F.col("seq"))
    )
    return (
        lookup_join(views, closing_arrivals, ["window_end"])
        .groupBy("window_end")
        .agg((F.count("*") - late_cnt).alias("cnt"), late_cnt.alias("late_cnt"))
    )


def assign_view_shard(num_shards: int) -> Column:
    """Assign rows evenly to `num_shards` shards. Hashing `seq` keeps task retries deterministic."""
    return F.pmod(F.xxhash64("seq"), F.lit(num_shards)).alias("shard")


def shard_totals(num_shards: int) -> list[Column]:
    """Return aggregates that pivot `(shard, cnt)` rows into `pv_0`, `pv_1`, ... and a total `cnt`."""
    shard_counts = (
        F.sum(F.when(F.col("shard") == shard, F.col("cnt")).otherwise(0)).alias(
            f"pv_{shard}"
        )
        for shard in range(num_shards)
    )
    return [*shard_counts, F.sum("cnt").alias("cnt")]


def page_views_salted(
    behavior: DataFrame, size_s: int = HOUR, num_shards: int = 4
) -> DataFrame:
    """Count page views per window as `num_shards` salted partial counts and their total."""
    views = filter_page_views(behavior).withColumn(
        "shard", assign_view_shard(num_shards)
    )
    partial_counts = tumbling_counts(views, ["shard"], "epoch_s", size_s)
    return partial_counts.groupBy("window_end").agg(*shard_totals(num_shards))


def audience_sketch() -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of a group's distinct users."""
    return F.hll_sketch_agg("user_id", AUDIENCE_PRECISION)


def unique_visitors(
    behavior: DataFrame, size_s: int = HOUR, approx: bool = False
) -> DataFrame:
    """Count distinct users per window: `(window_end, cnt)`.

    With `approx`, the count is estimated by shuffling sketches instead of user IDs.
    """
    count = (
        F.hll_sketch_estimate(audience_sketch())
        if approx
        else F.count_distinct("user_id")
    )
    return (
        visitor_events(behavior)
        .groupBy(window_end("epoch_s", size_s))
        .agg(count.alias("cnt"))
    )


def visitor_positions(behavior: DataFrame, size_s: int, bits: int) -> DataFrame:
    """Map each visitor event to its window and bitmap position: `(seq, window_end, position)`."""
    return visitor_events(behavior).select(
        "seq", window_end("epoch_s", size_s), bitmap_position("user_id", bits)
    )


def unique_visitors_bitmap(
    behavior: DataFrame, size_s: int = HOUR, bits: int = POSITION_BITS
) -> DataFrame:
    """Count the set bits in each window's visitor bitmap. Users whose hashes collide count once.

    The bitmap is sparse: only its non-zero 64-bit words are stored, distributed across the cluster.
    """
    bit_mask = F.expr("shiftleft(1L, CAST(position % 64 AS INT))")
    return (
        visitor_positions(behavior, size_s, bits)
        .groupBy("window_end", F.shiftright("position", 6))
        .agg(F.bit_or(bit_mask).alias("word"))
        .groupBy("window_end")
        .agg(F.sum(F.bit_count("word")).alias("cnt"))
    )


def unique_visitors_running(
    behavior: DataFrame, size_s: int = HOUR, bits: int = POSITION_BITS
) -> DataFrame:
    """Return the running bitmap visitor count after each arrival: `(seq, window_end, cnt)`."""
    events = visitor_positions(behavior, size_s, bits)
    return running_counts(events, deduplicate_visitor_positions(events))


def deduplicate_visitor_positions(events: DataFrame) -> DataFrame:
    """Keep the first arrival per window and bitmap position from `visitor_positions`."""
    return events.groupBy("window_end", "position").agg(F.min("seq").alias("seq"))


def running_counts(events: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """For each event, count the `first_arrivals` in its window up to and including its `seq`."""
    event_rows = events.select("window_end", "seq", F.lit(True).alias("is_reading"))
    increments = first_arrivals.select(
        "window_end", "seq", F.lit(False).alias("is_reading")
    )
    timeline = Timeline.of(
        event_rows.union(increments),
        ["window_end"],
        ["seq", "is_reading"],
        spread_like=event_rows,
    )
    counts = timeline.scan(cnt=count_before(~F.col("is_reading"))).rows
    return counts.filter("is_reading").select("seq", "window_end", "cnt")


def bitmap_undercount(
    behavior: DataFrame, size_s: int = HOUR, bit_widths: Sequence[int] = BITMAP_SIZES
) -> DataFrame:
    """Count the visitors lost to hash collisions for each window and position bit width."""
    visitors = (
        visitor_events(behavior)
        .select(window_end("epoch_s", size_s), "user_id")
        .distinct()
    )
    truncated_positions = (
        F.struct(
            F.lit(bits).cast("long").alias("bits"),
            (F.col("widest") % 2**bits).alias("position"),
        )
        for bits in bit_widths
    )
    return (
        visitors.withColumn("widest", bitmap_position("user_id", max(bit_widths)))
        .select("window_end", F.inline(F.array(*truncated_positions)))
        .groupBy("window_end", "bits")
        .agg(
            F.count("*").alias("visitors"),
            F.count_distinct("position").alias("positions"),
        )
        .withColumn("lost", F.col("visitors") - F.col("positions"))
    )


def sliding_unique_visitors(
    behavior: DataFrame, windows: Sliding = VISITOR_WINDOWS
) -> DataFrame:
    """Return the exact distinct user count per sliding window: `(window_end, cnt)`."""
    spans = windows.distinct_spans(visitor_events(behavior), [], "epoch_s", "user_id")
    return windows.totals(spans, [])


def traffic_rollup(behavior: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Aggregate views, visitors and buyers at three grains: 'hour', 'day' and 'all'."""
    user_hours = (
        behavior.filter(all_not_null("epoch_s"))
        .groupBy(
            day_start("epoch_s", zone).alias("day"),
            floor_to("epoch_s", HOUR).alias("hour"),
            "user_id",
        )
        .agg(
            F.count_if(null_safe_equals("behavior", PAGE_VIEW)).alias("views"),
            F.bool_or(null_safe_equals("behavior", PURCHASE)).alias("bought"),
        )
    )
    user_periods = user_hours.groupingSets(
        [["user_id", "hour"], ["user_id", "day"], ["user_id"]], "user_id", "day", "hour"
    ).agg(F.sum("views").alias("views"), F.bool_or("bought").alias("bought"))
    grain = (
        F.when(all_not_null("hour"), "hour")
        .when(all_not_null("day"), "day")
        .otherwise("all")
    )
    return (
        user_periods.groupBy(
            grain.alias("grain"), F.coalesce("hour", "day").alias("period_start")
        )
        .agg(
            F.sum("views").alias("views"),
            F.count("user_id").alias("visitors"),
            F.count_if(all_not_null("user_id") & F.col("bought")).alias("buyers"),
        )
        .withColumn("views_per_visitor", F.try_divide("views", "visitors"))
    )
