"""Queries that train a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.models import (
    click_fraud,
    forecast,
    login_anomaly,
    propensity,
    recommendations,
    segments,
)
from shoppulse.session import scratch_path
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, CLICK_FRAUD_LABELS, LOGINS

# Default training data cutoff: 2024-03-06 00:00 in the shop's time zone.
CUTOFF_S = 1709654400


def click_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score between 0 and 1 for each user who clicked an ad."""
    clicks = AD_CLICKS.read(spark, data_dir)
    labels = CLICK_FRAUD_LABELS.read(spark, data_dir)
    return click_fraud.train_click_fraud(
        clicks, labels, scratch_path(spark, "click_fraud")
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff_s: int = CUTOFF_S
) -> DataFrame:
    """Predict each known visitor's purchase probability for the day after the cutoff."""
    behavior = BEHAVIOR.read(spark, data_dir)
    model_path = scratch_path(spark, "propensity")
    return propensity.train_purchase_propensity(behavior, model_path, cutoff_s=cutoff_s)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff_s: int = CUTOFF_S
) -> DataFrame:
    """Recommend five items per user, excluding items they had interacted with by the cutoff."""
    behavior = BEHAVIOR.read(spark, data_dir)
    model_path = scratch_path(spark, "recommendations")
    return recommendations.recommend_items(behavior, model_path, cutoff_s=cutoff_s)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visitor to one of four segments and return their behavior proportions."""
    behavior = BEHAVIOR.read(spark, data_dir)
    model_path = scratch_path(spark, "segments")
    return segments.segment_visitors(behavior, model_path)


def page_view_forecast(
    spark: SparkSession, data_dir: str, cutoff_s: int = CUTOFF_S
) -> DataFrame:
    """Forecast hourly page views per category for the day after the cutoff."""
    behavior = BEHAVIOR.read(spark, data_dir)
    model_path = scratch_path(spark, "forecast")
    return forecast.forecast_page_views(behavior, model_path, cutoff_s=cutoff_s)


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each login is for its account."""
    return login_anomaly.login_anomaly_scores(LOGINS.read(spark, data_dir))
