"""Score each login attempt by how anomalous it is for its account.

An account's baseline is learned from its successful logins using three features: time of day, IP
address and pace. A feature's surprisal is -log2 of its estimated probability, in bits, and the
score is the sum of the three. Accounts with little history are smoothed towards a global prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.logins import EVENT_ORDER, SUCCESS, filter_login_attempts
from shoppulse.functions.fields import null_safe_equals
from shoppulse.functions.time import DAY, HOUR, SHOP_ZONE, day_start, floor_div
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, last_before
from shoppulse.session import materialize

LOGIN_FEATURES = ("hour", "address", "pace")
DAY_PART_S = 3 * HOUR
# Gaps between attempts are capped at this value, which is also used for an account's first attempt.
MAX_PACE_GAP_S = HOUR
PACE_BASE = 4.0
# Features with a fixed number of values, counted in one column per value.
FEATURE_CARDINALITIES = {
    "hour": DAY // DAY_PART_S,
    "pace": int(math.log(MAX_PACE_GAP_S + 1, PACE_BASE)) + 1,
}
# Pseudo-count of the global prior, in logins per account.
GLOBAL_PRIOR_WEIGHT = 3


def login_anomaly_scores(logins: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Return per-feature surprisal and the total `score` for each login with a user and timestamp.

    Each login is excluded from its own baseline (leave-one-out), so an attacker's successful login
    does not lower its own score.
    """
    features_df = materialize(_with_login_features(logins, zone))
    success_flag = F.col("own")
    count_exprs = {"total": F.sum(success_flag)} | {
        f"{feature}_{value}": F.sum(
            F.when(F.col(feature) == value, success_flag).otherwise(0)
        )
        for feature, cardinality in FEATURE_CARDINALITIES.items()
        for value in range(cardinality)
    }
    user_ip_keys = ["user_id", "address"]
    user_ip_counts = materialize(
        features_df.groupBy(*user_ip_keys).agg(
            *(v.alias(k) for k, v in count_exprs.items())
        )
    )
    summed_counts = F.struct(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs)
    )
    global_counts = F.struct(
        *(
            F.lit(v).alias(k)
            for k, v in user_ip_counts.agg(summed_counts).first()[0].asDict().items()
        )
    )
    account_counts = user_ip_counts.groupBy("user_id").agg(
        summed_counts.alias("account")
    )
    ip_counts = user_ip_counts.groupBy("address").agg(
        F.sum("total").alias("from_address")
    )
    baselines = user_ip_counts.select(
        *user_ip_keys, F.col("total").alias("account_from_address")
    )
    baselines = lookup_join(
        lookup_join(baselines, ip_counts, ["address"]), account_counts, ["user_id"]
    )

    def get_value_count(counts: Column, feature: str) -> Column:
        counts_by_value = F.array(
            *(
                counts[f"{feature}_{value}"]
                for value in range(FEATURE_CARDINALITIES[feature])
            )
        )
        return F.get(counts_by_value, F.col(feature).cast("int"))

    def compute_surprisal(feature: str) -> Column:
        global_count = F.col("from_address")
        account_count = F.col("account_from_address")
        if feature in FEATURE_CARDINALITIES:
            global_count, account_count = (
                get_value_count(counts, feature)
                for counts in (global_counts, F.col("account"))
            )
        prior = (global_count - success_flag + 1) / (
            global_counts["total"] - success_flag + 1
        )
        smoothed_count = account_count - success_flag + GLOBAL_PRIOR_WEIGHT * prior
        return F.log2(
            (F.col("account.total") - success_flag + GLOBAL_PRIOR_WEIGHT)
            / smoothed_count
        )

    login_cols = ["seq", "user_id", "ip", "event_type", F.col("epoch_s").alias("ts")]
    surprisal_cols = (
        compute_surprisal(feature).alias(f"{feature}_bits")
        for feature in LOGIN_FEATURES
    )
    scored = lookup_join(features_df, baselines, user_ip_keys).select(
        *login_cols, *surprisal_cols
    )
    return scored.withColumn(
        "score", sum(F.col(f"{feature}_bits") for feature in LOGIN_FEATURES)
    )


def _with_login_features(logins: DataFrame, zone: str) -> DataFrame:
    """Add login features. `pace` is the log-bucketed time since the account's previous attempt."""
    gap_s = F.least(F.col("epoch_s") - F.col("previous_s"), F.lit(MAX_PACE_GAP_S))
    timeline = Timeline.of(filter_login_attempts(logins), ["user_id"], EVENT_ORDER)
    return timeline.scan(previous_s=last_before(F.col("epoch_s"))).rows.withColumns(
        {
            "hour": floor_div(
                F.col("epoch_s") - day_start("epoch_s", zone), DAY_PART_S
            ),
            "address": F.coalesce("ip", F.lit("")),
            "pace": F.floor(F.log(PACE_BASE, gap_s + 1)),
            "own": null_safe_equals("event_type", SUCCESS).cast("long"),
        }
    )
