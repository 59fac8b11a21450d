"""Recommend popular unseen items from each user's preferred categories.

A user's score for an item is proportional to P(category | user) * P(item | category). The first
factor is the user's category distribution, smoothed towards the global one; the second is the
item's share of its category's time-decayed popularity.

Scoring every user-item pair is unnecessary. Items are ranked by time-decayed popularity, both per
category and globally (the `shelf` column holds the ranking type). A user's top `n` items are always
among the first `n` unseen items in the global ranking or in that of a category they have visited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.ranking import top_n
from shoppulse.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
)
from shoppulse.session import materialize
from shoppulse.sinks.datasets import overwrite_table

# Half-life of an interaction's contribution to item popularity.
HALF_LIFE_S = 12 * HOUR
# Pseudo-count of the global category prior, in items per user.
GLOBAL_PRIOR_WEIGHT = 4

_RANKING_KEYS = ("shelf", "shelf_category")


def recommend_items(
    behavior: DataFrame, target: str, *, cutoff_s: int, n: int = 5
) -> DataFrame:
    """Recommend from the history before the cutoff and return `(user_id, rank, item_id, score)`.

    Writes `<target>/recommendations`. `<target>/quality` counts the recommendations that users later
    interacted with, alongside the same count for a baseline of the most popular unseen items.
    """
    events = behavior.filter(all_not_null("user_id", "item_id", "epoch_s"))
    interactions = materialize(
        _user_item_interactions(events.filter(F.col("epoch_s") < cutoff_s), cutoff_s)
    )
    rankings = materialize(
        _popularity_rankings(materialize(_item_popularity(interactions)))
    )
    candidates = materialize(_top_unseen_items(interactions, rankings, n))

    recommendations = overwrite_table(
        _top_scored_candidates(candidates, n), f"{target}/recommendations"
    )
    baseline = candidates.filter(F.col("shelf") == "popularity")
    holdout_events = events.filter(F.col("epoch_s") >= cutoff_s)
    overwrite_table(
        _count_hits(recommendations, baseline, holdout_events), f"{target}/quality"
    )
    return recommendations


def _user_item_interactions(history: DataFrame, cutoff_s: int) -> DataFrame:
    """Aggregate to one row per user-item pair. Integer weights keep their sums deterministic."""
    decay = F.pow(0.5, (cutoff_s - F.max("epoch_s")) / HALF_LIFE_S)
    return history.groupBy("user_id", "item_id").agg(
        F.min("category_id").alias("category_id"),
        (F.floor(1000 * decay) + 1).alias("weight"),
    )


def _item_popularity(interactions: DataFrame) -> DataFrame:
    """Return each item's most common category, `users` count and decayed popularity (`audience`)."""
    return (
        interactions.groupBy("item_id", "category_id")
        .agg(F.count("*").alias("users"), F.sum("weight").alias("audience"))
        .groupBy("item_id")
        .agg(
            F.max(F.struct("users", "category_id"))["category_id"].alias("category_id"),
            F.sum("users").alias("users"),
            F.sum("audience").alias("audience"),
        )
    )


def _popularity_rankings(item_stats: DataFrame) -> DataFrame:
    """Return each item's 1-based rank (`place`) in each ranking, with its popularity shares."""
    total_popularity = item_stats.agg(F.sum("audience")).first()[0]
    category_totals = item_stats.groupBy("category_id").agg(
        F.sum("audience").alias("category_audience")
    )
    null_category = F.lit(None).cast("long")
    ranking_structs = [
        F.struct(
            F.lit(ranking_type).alias("shelf"),
            category.alias("shelf_category"),
            sort_key.alias("key"),
        )
        for ranking_type, category, sort_key in (
            ("category", F.col("category_id"), -F.col("audience")),
            ("shop", null_category, -F.col("audience")),
            ("popularity", null_category, -F.col("users")),
        )
    ]
    ranking_entries = item_stats.select("*", F.inline(F.array(*ranking_structs)))
    timeline = Timeline.of(ranking_entries, _RANKING_KEYS, ["key", "item_id"])
    ranked = timeline.scan(ahead=count_before(F.lit(True))).rows
    return lookup_join(ranked, category_totals, ["category_id"]).select(
        *_RANKING_KEYS,
        (F.col("ahead") + 1).alias("place"),
        "item_id",
        (F.col("audience") / F.col("category_audience")).alias("category_share"),
        (F.col("audience") / F.lit(total_popularity)).alias("shop_share"),
    )


def _top_unseen_items(
    interactions: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return a user's top `n` unseen items from each ranking that contains an item they have seen.

    Unseen items are found in the gaps between seen ranks, which avoids collecting a user's history
    into an array. `met` is the number of items the user has seen in that ranking.
    """
    group_keys = ["user_id", *_RANKING_KEYS]
    item_ranks = rankings.groupBy("item_id").agg(
        F.collect_list(F.struct(*_RANKING_KEYS, "place")).alias("spot")
    )
    seen_ranks = materialize(
        lookup_join(interactions, item_ranks, ["item_id"]).select(
            "user_id", F.inline("spot")
        )
    )
    sentinel_rows = seen_ranks.groupBy(*group_keys).agg(
        F.lit(0).alias("place"), F.count("*").alias("size")
    )
    gap_boundaries = seen_ranks.unionByName(sentinel_rows, allowMissingColumns=True)
    timeline = Timeline.of(
        gap_boundaries, group_keys, ["place"], spread_like=seen_ranks
    ).scan(
        top_size=last_before(F.col("size")),
        met_so_far=count_before(F.lit(True)),
        next_met=first_after(F.col("place")),
    )
    max_candidate_rank = F.least(F.col("next_met") - 1, F.col("met_so_far") + n)
    candidate_ranks = timeline.rows.filter(max_candidate_rank > F.col("place")).select(
        *group_keys,
        F.coalesce("size", "top_size").alias("met"),
        F.explode(F.sequence(F.col("place") + 1, max_candidate_rank)).alias("place"),
    )
    return lookup_join(candidate_ranks, rankings, [*_RANKING_KEYS, "place"])


def _top_scored_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Score candidates and return the top `n` per user.

    An item found only in the global ranking is from a category the user has not visited.
    """
    seen_in_category = F.when(F.col("shelf") == "category", F.col("met")).otherwise(0)
    affinity = seen_in_category * F.col("category_share") + GLOBAL_PRIOR_WEIGHT * F.col(
        "shop_share"
    )
    scored = (
        candidates.filter(F.col("shelf") != "popularity")
        .groupBy("user_id", "item_id")
        .agg(F.max(affinity).alias("score"))
    )
    ranked = top_n(scored, ["user_id"], [F.desc("score"), "item_id"], n)
    return ranked.select("user_id", "rank", "item_id", "score")


def _count_hits(
    recommendations: DataFrame, baseline: DataFrame, holdout_events: DataFrame
) -> DataFrame:
    join_keys = ["user_id", "item_id"]
    predictions = recommendations.select(
        *join_keys, F.lit(True).alias("is_model")
    ).union(baseline.select(*join_keys, F.lit(False)))
    return predictions.join(
        holdout_events.select(*join_keys).distinct(), join_keys, "left_semi"
    ).agg(
        F.count_if("is_model").alias("hits"),
        F.count_if(~F.col("is_model")).alias("baseline_hits"),
    )
