"""Score every user who clicks ads for fraud, including those below the daily cap.

The model is trained on per-user fraud labels. It uses only click behavior features, never IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.ads import filter_valid_clicks
from shoppulse.functions.time import HOUR, MINUTE, day_start
from shoppulse.models import classifier
from shoppulse.operators.timeline import Timeline, last_before
from shoppulse.sinks.datasets import overwrite_table

NIGHT_ENDS_S = 6 * HOUR
# Upper bounds on the gap between clicks. Rapid gaps suggest click flooding or a double click;
# steady gaps suggest periodic clicking.
RAPID_GAP_S = 5
STEADY_GAP_S = 10 * MINUTE

FEATURES = (
    "ln(clicks)",
    "ln(clicks / ads)",
    "ln(top_ad_clicks)",
    "night_clicks / clicks",
    "rapid_clicks / clicks",
    "steady_clicks / clicks",
    "log1p(steady_clicks)",
    "moves / clicks",
)


def clicker_features(clicks: DataFrame) -> DataFrame:
    """Return `(user_id, click_cnt, features)` for each user with valid clicks."""
    timeline = Timeline.of(filter_valid_clicks(clicks), ["user_id"], ["epoch_s", "seq"])
    gap_s = F.col("epoch_s") - F.col("previous.epoch_s")
    count_conditions = {
        "clicks": F.lit(True),
        "night_clicks": F.col("epoch_s") - day_start("epoch_s") < NIGHT_ENDS_S,
        "rapid_clicks": gap_s <= RAPID_GAP_S,
        "steady_clicks": gap_s.between(RAPID_GAP_S + 1, STEADY_GAP_S),
        "moves": F.col("province") != F.col("previous.province"),
    }
    return (
        timeline.scan(previous=last_before(F.struct("epoch_s", "province")))
        .rows.groupBy("user_id", "ad_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ads"),
            F.max("clicks").alias("top_ad_clicks"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .select(
            "user_id", F.col("clicks").alias("click_cnt"), classifier.features(FEATURES)
        )
    )


def train_click_fraud(clicks: DataFrame, verdicts: DataFrame, target: str) -> DataFrame:
    """Train on the labels outside the holdout set and return `(user_id, click_cnt, score)`.

    Writes `<target>/model` and `<target>/scores`, plus holdout metrics to `<target>/quality`.
    """
    user_features = overwrite_table(clicker_features(clicks), f"{target}/features")
    train_labels = verdicts.filter("NOT held_out").select(
        "user_id", F.col("is_fraud").alias("label")
    )
    model = classifier.train(
        user_features.join(train_labels, "user_id"), len(FEATURES), f"{target}/model"
    )
    scores = overwrite_table(classifier.score(model, user_features), f"{target}/scores")
    holdout_scores = scores.join(verdicts.filter("held_out"), "user_id")
    overwrite_table(
        classifier.evaluate_auc(holdout_scores, "is_fraud"), f"{target}/quality"
    )
    return scores


def score_click_fraud(clicks: DataFrame, target: str) -> DataFrame:
    """Score users with the model saved under `target` and overwrite `<target>/scores`."""
    model = classifier.load(clicks.sparkSession, f"{target}/model")
    return overwrite_table(
        classifier.score(model, clicker_features(clicks)), f"{target}/scores"
    )
