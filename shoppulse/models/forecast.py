"""Forecast a day's hourly page views per category.

The forecast is the average total traffic for that hour of day times the category's traffic share.
Daily seasonality is pooled across categories to reduce noise. The share is a median, so it is
robust to spikes that last only a few hours. Both are estimated from the full history, weighted by
recency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import filter_page_views
from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import DAY, HOUR
from shoppulse.operators.windows import tumbling_counts
from shoppulse.session import materialize
from shoppulse.sinks.datasets import overwrite_table


def forecast_page_views(
    behavior: DataFrame, target: str, *, cutoff_s: int, fade_days: int = 14
) -> DataFrame:
    """Forecast the 24 hours after the cutoff for each category seen before it.

    An hour's weight decays to a quarter after `fade_days` and never reaches zero.
    Returns `(category_id, window_end, actual, day_before, forecast)` and writes it to
    `<target>/forecast`. Writes the total absolute errors of the forecast and the previous-day
    baseline to `<target>/quality`.
    """
    if cutoff_s % HOUR:
        raise ValueError(f"the cut-off must lie on a full hour, got {cutoff_s}")
    if fade_days < 1:
        raise ValueError(f"history fades over at least one day, got {fade_days}")
    views = filter_page_views(behavior).filter(all_not_null("category_id"))
    views = views.filter(F.col("epoch_s") < cutoff_s + DAY)
    hourly_counts = materialize(
        tumbling_counts(views, ["category_id"], "epoch_s", HOUR)
    )
    history = hourly_counts.filter(F.col("window_end") <= cutoff_s)
    weight = F.pow(1 + (cutoff_s - F.col("window_end")) / (fade_days * DAY), -2)
    hourly_totals = history.groupBy("window_end").agg(
        F.sum("cnt").alias("shop_cnt"), weight.alias("weight")
    )

    # Map each historical hour to the same hour of day in the forecast horizon.
    forecast_hour = cutoff_s + DAY - F.pmod(cutoff_s - F.col("window_end"), F.lit(DAY))
    weighted_mean = F.sum(F.col("weight") * F.col("shop_cnt")) / F.sum("weight")
    seasonality = hourly_totals.groupBy(forecast_hour.alias("window_end")).agg(
        weighted_mean.alias("usual")
    )
    horizon = F.sequence(
        F.lit(cutoff_s + HOUR).cast("long"), F.lit(cutoff_s + DAY), F.lit(HOUR)
    )
    previous_day = hourly_counts.withColumn("window_end", F.col("window_end") + DAY)
    join_keys = ["category_id", "window_end"]
    forecast = (
        history.select("category_id")
        .distinct()
        .join(_weighted_median_shares(history, hourly_totals), "category_id", "left")
        .withColumn("window_end", F.explode(horizon))
        .join(seasonality, "window_end", "left")
        .join(hourly_counts.withColumnRenamed("cnt", "actual"), join_keys, "left")
        .join(previous_day.withColumnRenamed("cnt", "day_before"), join_keys, "left")
        .select(
            *join_keys,
            "actual",
            "day_before",
            (F.col("share") * F.col("usual")).alias("forecast"),
        )
        .fillna(0)
    )
    forecast = overwrite_table(forecast, f"{target}/forecast")
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "day_before")
    )
    overwrite_table(forecast.agg(*errors), f"{target}/quality")
    return forecast


def _weighted_median_shares(
    hourly_counts: DataFrame, hourly_totals: DataFrame
) -> DataFrame:
    """Compute each category's median hourly traffic share, weighted by traffic and recency.

    The weighted median minimizes absolute error. Weights accumulate in descending share order, so
    hours in which a category had no views need no rows. Categories with a zero median are omitted.
    """
    share = F.col("cnt") / F.col("shop_cnt")
    share_desc_window = Window.partitionBy("category_id").orderBy(share.desc())
    weight_sum = F.sum(F.col("weight") * F.col("shop_cnt"))
    reaches_median = (
        2 * weight_sum.over(share_desc_window) >= hourly_totals.agg(weight_sum).scalar()
    )
    return (
        hourly_counts.join(hourly_totals, "window_end")
        .select("category_id", F.when(reaches_median, share).alias("share"))
        .groupBy("category_id")
        .agg(F.max("share").alias("share"))
    )
