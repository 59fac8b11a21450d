"""Segment visitors by their shares of favourite, add-to-cart and purchase events."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import PAGE_VIEW
from shoppulse.functions.fields import all_not_null
from shoppulse.session import materialize
from shoppulse.sinks.datasets import overwrite_table

SHARES = {"fav_share": "fav", "cart_share": "cart", "buy_share": "buy"}
# k-means only finds a local optimum, so keep the best of several initializations.
NUM_INITS = 3
MAX_ITERATIONS = 50


def behavior_shares(behavior: DataFrame) -> DataFrame:
    """Return each user's favourite, cart and buy counts as shares of those events plus views."""
    event_type = F.col("behavior")
    total = F.count("*")
    shares = (
        (F.count_if(event_type == value) / total).alias(name)
        for name, value in SHARES.items()
    )
    valid_events = behavior.filter(
        all_not_null("user_id") & event_type.isin(PAGE_VIEW, *SHARES.values())
    )
    return valid_events.groupBy("user_id").agg(*shares)


def segment_visitors(
    behavior: DataFrame, target: str, *, segments: int = 4
) -> DataFrame:
    """Cluster users by their behavior shares and return each user's shares and `segment`.

    Writes assignments to `<target>/members`, and segment centroids and sizes to `<target>/centres`.
    """
    user_shares = materialize(behavior_shares(behavior))
    # Most feature vectors are duplicates, so fit on the distinct ones, weighted by user count.
    weighted_points = materialize(user_shares.groupBy(*SHARES).count())
    if weighted_points.count() < 2:
        predictions = user_shares.withColumn("prediction", F.lit(0))
    else:
        predictions = _fit(_with_features(weighted_points), segments).transform(
            _with_features(user_shares)
        )
    members = predictions.select(
        *user_shares.columns, F.col("prediction").cast("long").alias("segment")
    )
    members = overwrite_table(members, f"{target}/members")
    centroids = members.groupBy("segment").agg(
        *(F.avg(name).alias(name) for name in SHARES), F.count("*").alias("user_cnt")
    )
    overwrite_table(centroids, f"{target}/centres")
    return members


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*SHARES)))


def _fit(points: DataFrame, segments: int) -> KMeansModel:
    kmeans = KMeans(
        k=segments, weightCol="count", initSteps=segments, maxIter=MAX_ITERATIONS
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(NUM_INITS)]
    return min(models, key=lambda model: model.summary.trainingCost)
