"""Predict which known visitors will make a purchase in the 24 hours starting at a cutoff.

Training uses a cutoff one day earlier, so no data at or after the cutoff leaks into the scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import PURCHASE, visitor_events
from shoppulse.functions.fields import null_safe_equals
from shoppulse.functions.time import DAY, HOUR
from shoppulse.models import classifier
from shoppulse.sinks.datasets import overwrite_table

RECENT_S = 12 * HOUR

# A pseudo-count of ten views shrinks rates towards zero, avoiding extremes for low-activity users.
FEATURES = (
    "ln(history_cnt)",
    "log1p(buys)",
    "log1p(carts)",
    "log1p(favs)",
    "log1p(recent_events)",
    "log1p(recent_carts)",
    "buys / (history_cnt + 10)",
    "carts / (history_cnt + 10)",
    "favs / (history_cnt + 10)",
    "least(idle_days, 1)",
)


def visitor_features(behavior: DataFrame, cutoff_s: int) -> DataFrame:
    """Return `(user_id, history_cnt, bought, features)` for each user seen before the cutoff."""
    age_s = cutoff_s - F.col("epoch_s")
    is_history = age_s > 0
    is_recent = age_s <= RECENT_S

    def count_before_cutoff(condition: Column) -> Column:
        return F.count_if(is_history & condition)

    return (
        visitor_events(behavior)
        .filter(F.col("epoch_s") < cutoff_s + DAY)
        .groupBy("user_id")
        .agg(
            F.count_if(is_history).alias("history_cnt"),
            count_before_cutoff(null_safe_equals("behavior", PURCHASE)).alias("buys"),
            count_before_cutoff(null_safe_equals("behavior", "cart")).alias("carts"),
            count_before_cutoff(null_safe_equals("behavior", "fav")).alias("favs"),
            count_before_cutoff(is_recent).alias("recent_events"),
            count_before_cutoff(is_recent & null_safe_equals("behavior", "cart")).alias(
                "recent_carts"
            ),
            (F.min(F.when(is_history, age_s)) / DAY).alias("idle_days"),
            F.bool_or(~is_history & null_safe_equals("behavior", PURCHASE)).alias(
                "bought"
            ),
        )
        .filter("history_cnt > 0")
        .select("user_id", "history_cnt", "bought", classifier.features(FEATURES))
    )


def train_purchase_propensity(
    behavior: DataFrame, target: str, *, cutoff_s: int
) -> DataFrame:
    """Train on the history before the cutoff and return `(user_id, history_cnt, bought, score)`.

    Writes `<target>/model` and `<target>/scores`, plus evaluation metrics for the day after the
    cutoff to `<target>/quality`.
    """
    examples = visitor_features(behavior, cutoff_s - DAY).withColumnRenamed(
        "bought", "label"
    )
    model = classifier.train(examples, len(FEATURES), f"{target}/model")
    scores = classifier.score(model, visitor_features(behavior, cutoff_s))
    scores = overwrite_table(scores, f"{target}/scores")
    overwrite_table(classifier.evaluate_auc(scores, "bought"), f"{target}/quality")
    return scores


def score_purchase_propensity(
    behavior: DataFrame, target: str, *, cutoff_s: int
) -> DataFrame:
    """Score visitors with the model saved under `target` and overwrite `<target>/scores`."""
    model = classifier.load(behavior.sparkSession, f"{target}/model")
    scores = classifier.score(model, visitor_features(behavior, cutoff_s))
    return overwrite_table(scores, f"{target}/scores")
