"""Ad click analytics and detection of non-billable click floods.

Clicks are ranked per user, ad and day, by event time and then arrival order. Click number `limit`
blacklists the user for that ad and day: that click and all later ones are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import PURCHASE, visitor_events
from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, SHOP_ZONE, local_day
from shoppulse.operators.joins import as_of_join
from shoppulse.operators.ranking import top_n
from shoppulse.operators.windows import Sliding, sliding_counts
from shoppulse.session import materialize

AD_WINDOWS = Sliding(size_s=HOUR, slide_s=5)
CLICK_KEY = ("user_id", "ad_id", "day")


@dataclass(frozen=True)
class ClickCapConfig:
    """Daily click cap: the rank of the first dropped click and the time zone of the daily reset."""

    limit: int = 100
    zone: str = SHOP_ZONE

    @property
    def first_dropped(self) -> int:
        """Rank of the first dropped click. The first click is always kept, even if `limit` is 1."""
        return max(self.limit, 2)


DAILY_CLICK_CAP = ClickCapConfig()


def filter_valid_clicks(clicks: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Keep clicks with a non-null user, ad and timestamp, and add a `day` column."""
    valid_clicks = clicks.filter(all_not_null("user_id", "ad_id", "epoch_s"))
    return valid_clicks.withColumn("day", local_day("epoch_s", zone))


def rank_clicks_up_to_cap(clicks: DataFrame, cap: ClickCapConfig) -> DataFrame:
    """Return clicks up to and including the first dropped one, with a `rank` column.

    The remaining clicks of a flood are discarded map-side, before the shuffle.
    """
    return top_n(
        filter_valid_clicks(clicks, cap.zone),
        CLICK_KEY,
        ["epoch_s", "seq"],
        cap.first_dropped,
    )


def _filter_billable_clicks(clicks: DataFrame, cap: ClickCapConfig) -> DataFrame:
    return (
        rank_clicks_up_to_cap(clicks, cap)
        .filter(F.col("rank") < cap.first_dropped)
        .drop("rank")
    )


def detect_click_floods(
    clicks: DataFrame, cap: ClickCapConfig = DAILY_CLICK_CAP
) -> DataFrame:
    """Return each (user, ad, day) that reaches the limit, with its `click_cnt`."""
    daily_counts = (
        filter_valid_clicks(clicks, cap.zone)
        .groupBy(*CLICK_KEY)
        .agg(F.count("*").alias("click_cnt"))
    )
    return daily_counts.filter(F.col("click_cnt") >= cap.first_dropped)


def cap_ad_clicks(
    clicks: DataFrame, cap: ClickCapConfig = DAILY_CLICK_CAP
) -> DataFrame:
    """Return billable clicks as `(seq, user_id, ad_id, province, city, ts)`."""
    return _filter_billable_clicks(clicks, cap).select(
        "seq", "user_id", "ad_id", "province", "city", F.col("epoch_s").alias("ts")
    )


def ad_blacklist(clicks: DataFrame, cap: ClickCapConfig = DAILY_CLICK_CAP) -> DataFrame:
    """Return one alert per click flood, at its first dropped click, with the dropped count."""
    first_dropped = rank_clicks_up_to_cap(clicks, cap).filter(
        F.col("rank") == cap.first_dropped
    )
    return first_dropped.join(detect_click_floods(clicks, cap), list(CLICK_KEY)).select(
        *CLICK_KEY,
        "seq",
        F.col("epoch_s").alias("ts"),
        (F.col("click_cnt") - (cap.first_dropped - 1)).alias("dropped_cnt"),
    )


def province_ad_clicks(
    clicks: DataFrame,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
    windows: Sliding = AD_WINDOWS,
) -> DataFrame:
    """Count billable clicks per province and window: `(province, window_end, cnt)`."""
    billable_clicks = _filter_billable_clicks(clicks, cap)
    return sliding_counts(
        billable_clicks, ["province"], "epoch_s", windows.size_s, windows.slide_s
    )


def top_ads_by_province(
    clicks: DataFrame, n: int = 5, cap: ClickCapConfig = DAILY_CLICK_CAP
) -> DataFrame:
    """Return the top `n` ads by billable clicks for each province and day."""
    counts = (
        _filter_billable_clicks(clicks, cap)
        .groupBy(*CLICK_KEY, "province")
        .count()
        .groupBy("day", "province", "ad_id")
        .agg(F.sum("count").alias("cnt"), F.count("*").alias("clickers"))
    )
    ranked = top_n(counts, ["day", "province"], [F.desc("cnt"), "ad_id"], n)
    return ranked.select("day", "province", "rank", "ad_id", "cnt", "clickers")


def ad_fraud_geo_rollup(
    clicks: DataFrame, cap: ClickCapConfig = DAILY_CLICK_CAP
) -> DataFrame:
    """Count kept and dropped clicks and blacklisted users at 'city', 'province' and 'day' grain.

    The dropped count is the total minus the kept count, which avoids fully sorting a click flood.
    """
    user_geo_keys = ["day", "province", "city", "user_id"]
    valid_clicks = filter_valid_clicks(clicks, cap.zone).select(
        *user_geo_keys, F.lit(False).alias("kept")
    )
    billable_clicks = _filter_billable_clicks(clicks, cap).select(
        *user_geo_keys, F.lit(True).alias("kept")
    )
    billable_cnt = F.count_if("kept")
    total_cnt = F.count_if(~F.col("kept"))
    grain = F.get(
        F.lit(["city", "province", "day"]), F.grouping("province") + F.grouping("city")
    )
    return (
        valid_clicks.union(billable_clicks)
        .groupBy(*user_geo_keys)
        .agg(billable_cnt.alias("kept"), (total_cnt - billable_cnt).alias("dropped"))
        .groupingSets(
            [["day", "province", "city"], ["day", "province"], ["day"]],
            "day",
            "province",
            "city",
        )
        .agg(
            grain.alias("grain"),
            F.sum("kept").alias("kept_cnt"),
            F.sum("dropped").alias("dropped_cnt"),
            F.count_distinct(F.when(F.col("dropped") > 0, F.col("user_id"))).alias(
                "flooders"
            ),
        )
        .withColumnRenamed("flooders", "blacklisted_users")
        .select(
            "grain",
            "day",
            "province",
            "city",
            "kept_cnt",
            "dropped_cnt",
            "blacklisted_users",
        )
    )


def ad_click_conversions(
    clicks: DataFrame,
    behavior: DataFrame,
    within_s: int = HOUR,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
) -> DataFrame:
    """Count billable clicks and purchases per ad, using last-click attribution."""
    billable_clicks = materialize(
        _filter_billable_clicks(clicks, cap).select(
            "seq", "user_id", "epoch_s", "ad_id"
        )
    )
    purchases = visitor_events(behavior).filter(F.col("behavior") == PURCHASE)
    attributed_purchases = as_of_join(
        purchases.select("seq", "user_id", "epoch_s"),
        billable_clicks,
        "user_id",
        "epoch_s",
        within_s,
        "click",
    )
    conversions = (
        attributed_purchases.filter(all_not_null("click"))
        .select("click.*")
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("purchase_cnt"),
            F.count_distinct("seq").alias("converted_cnt"),
        )
    )
    return (
        billable_clicks.groupBy("ad_id")
        .agg(F.count("*").alias("click_cnt"))
        .join(conversions, "ad_id", "left")
        .fillna(0, ["purchase_cnt", "converted_cnt"])
        .withColumn("conversion", F.col("converted_cnt") / F.col("click_cnt"))
    )
