"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import audience_sketch, visitor_events
from shoppulse.analytics.urls import filter_get_requests
from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, SHOP_ZONE, local_day, window_end

# A frequent-items sketch with c counters undercounts by at most 3.5/c of all rows. This many
# counters per possible heavy hitter keep the error well under a quarter of the threshold.
COUNTERS_PER_HITTER = 20


def build_audience_sketches(behavior: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Build an `audience` sketch and an exact `event_cnt` for each category and hour."""
    return (
        visitor_events(behavior)
        .filter(all_not_null("category_id"))
        .groupBy("category_id", local_day("epoch_s", zone), window_end("epoch_s", HOUR))
        .agg(F.count("*").alias("event_cnt"), audience_sketch().alias("audience"))
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and day. Rows with a null `day` cover all days."""
    daily_keys = ["category_id", "day"]
    return sketches.groupingSets([daily_keys, ["category_id"]], *daily_keys).agg(
        F.sum("event_cnt").alias("event_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"),
    )


def heavy_hitter_urls(
    requests: DataFrame, min_share: float = 0.01, zone: str = SHOP_ZONE
) -> DataFrame:
    """Find URLs with at least `min_share` of a day's GET requests: `(day, url, cnt, day_cnt)`.

    `cnt` is an estimate. To avoid false negatives, URLs slightly below `min_share` may be
    included, but none below half of it.
    """
    max_hitters = math.ceil(1 / min_share)
    frequent_urls = F.expr(
        f"approx_top_k(url, {2 * max_hitters}, {COUNTERS_PER_HITTER * max_hitters})"
    )
    return (
        filter_get_requests(requests)
        .groupBy(local_day("ts", zone))
        .agg(F.count("*").alias("day_cnt"), frequent_urls.alias("frequent"))
        .select("day", F.inline("frequent").alias("url", "cnt"), "day_cnt")
        .filter(F.col("cnt") >= 0.75 * min_share * F.col("day_cnt"))
    )
