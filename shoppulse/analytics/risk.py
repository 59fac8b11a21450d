"""Risk analytics that combine the login, ad click and behavior feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.ads import DAILY_CLICK_CAP, ClickCapConfig, detect_click_floods
from shoppulse.analytics.items import ITEM_WINDOWS, filter_item_views
from shoppulse.analytics.logins import (
    SUCCESS,
    filter_login_attempts,
    login_fail_pattern,
)
from shoppulse.analytics.traffic import PAGE_VIEW, PURCHASE, visitor_events
from shoppulse.functions.fields import is_non_empty, null_safe_equals, all_not_null
from shoppulse.functions.time import local_day
from shoppulse.operators.graphs import nearest_sources
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.windows import Sliding
from shoppulse.session import materialize


def _blacklisted_days(clicks: DataFrame, cap: ClickCapConfig) -> DataFrame:
    return detect_click_floods(clicks, cap).select("user_id", "day").distinct()


def hot_items_without_fraud(
    behavior: DataFrame,
    clicks: DataFrame,
    n: int = 5,
    windows: Sliding = ITEM_WINDOWS,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
) -> DataFrame:
    """Rank the top items, excluding views from users blacklisted for click flooding that day."""
    views = filter_item_views(behavior).withColumn(
        "day", local_day("epoch_s", cap.zone)
    )
    # Materialize the blacklist so Spark knows its size and, if small, avoids shuffling the views.
    blacklist = materialize(_blacklisted_days(clicks, cap)).withColumn(
        "blacklisted", F.lit(True)
    )
    spans = windows.spans(
        lookup_join(views, blacklist, ["user_id", "day"], "left"),
        ["item_id"],
        "epoch_s",
        cnt=F.count("*") - F.count("blacklisted"),
        removed_cnt=F.count("blacklisted"),
    )
    runs = windows.runs(spans, ["item_id"], ["cnt", "removed_cnt"])
    ranked = windows.rank(runs, "item_id", n)
    return ranked.select("window_end", "rank", "item_id", "cnt", "removed_cnt")


def user_risk_profile(
    logins: DataFrame,
    clicks: DataFrame,
    behavior: DataFrame,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
) -> DataFrame:
    """Return one row per user with a login alert or click flood, with activity counts per feed."""

    def count_by_user(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count("*").alias(alias))

    behavior_counts = (
        visitor_events(behavior)
        .groupBy("user_id")
        .agg(
            F.count_if(null_safe_equals("behavior", PAGE_VIEW)).alias("views"),
            F.count_if(null_safe_equals("behavior", PURCHASE)).alias("buys"),
        )
    )
    return (
        count_by_user(login_fail_pattern(logins), "login_alerts")
        .join(
            count_by_user(_blacklisted_days(clicks, cap), "blacklist_days"),
            "user_id",
            "full",
        )
        .join(
            count_by_user(
                filter_login_attempts(logins).filter("failed"), "login_fails"
            ),
            "user_id",
            "left",
        )
        .join(
            count_by_user(
                clicks.filter(all_not_null("user_id", "epoch_s")), "ad_clicks"
            ),
            "user_id",
            "left",
        )
        .join(behavior_counts, "user_id", "left")
        .fillna(0)
    )


def blacklist_proximity(
    clicks: DataFrame,
    logins: DataFrame,
    max_hops: int = 3,
    cap: ClickCapConfig = DAILY_CLICK_CAP,
) -> DataFrame:
    """Find users within `max_hops` of a blacklisted user, where a hop is a shared login IP."""
    blacklisted_users = (
        detect_click_floods(clicks, cap)
        .select(F.col("user_id").alias("node"))
        .distinct()
    )
    successful_logins = logins.filter(
        all_not_null("user_id")
        & is_non_empty("ip")
        & null_safe_equals("event_type", SUCCESS)
    )
    user_ip_edges = successful_logins.select(
        F.col("user_id").alias("node"), F.col("ip").alias("hub")
    )
    return nearest_sources(
        user_ip_edges, blacklisted_users, max_hops
    ).withColumnsRenamed({"node": "user_id", "source": "source_user_id"})
