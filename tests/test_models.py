"""Tests for the ML models: quality on held-out data and absence of data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.models import (
    classifier,
    click_fraud,
    forecast,
    propensity,
    recommendations,
    segments,
)
from shoppulse.models.login_anomaly import login_anomaly_scores
from shoppulse.plans.learned import CUTOFF_S
from shoppulse.sinks.tables import read_output
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, CLICK_FRAUD_LABELS, LOGINS
from tests.awkward import make_tables
from tests.support import make_events_df, frame, rows_moved, rows_of

HOUR = 3600
DAY = 86400


@pytest.fixture(scope="module")
def sample(spark, sample_tables):
    return lambda feed: feed.read(spark, str(sample_tables / "sf0.01"))


def pairwise_auc(scored: list[tuple[float, bool]]) -> float:
    positives = np.array([score for score, label in scored if label])
    negatives = np.array([score for score, label in scored if not label])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_quality_report(spark, target):
    return read_output(spark, f"{target}/quality").first()


def collect_scores_by_user(result) -> dict[int, float]:
    return dict(rows_of(result.select("user_id", "score")))


def test_auc_gives_ties_half_credit(spark, tiny_pieces):
    rng = random.Random(1)
    scored = [(rng.randrange(60) / 60, rng.random() < 0.3) for _ in range(200)]
    df = spark.createDataFrame(scored, "score double, label boolean")
    assert classifier.evaluate_auc(df, "label").first().auc == pytest.approx(
        pairwise_auc(scored)
    )
    assert classifier.evaluate_auc(df.filter("label"), "label").first().auc is None


def test_click_fraud_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    clicks = sample(AD_CLICKS)
    labels = sample(CLICK_FRAUD_LABELS)
    scores = collect_scores_by_user(
        click_fraud.train_click_fraud(clicks, labels, f"{tmp_path}/a")
    )
    held_out = rows_of(labels.filter("held_out"))
    auc = pairwise_auc(
        [(scores[user], is_fraud) for user, is_fraud, _ in held_out if user in scores]
    )
    assert auc >= 0.9 and read_quality_report(
        spark, f"{tmp_path}/a"
    ).auc == pytest.approx(auc)
    assert (
        collect_scores_by_user(click_fraud.score_click_fraud(clicks, f"{tmp_path}/a"))
        == scores
    )

    flipped_labels = labels.withColumn(
        "is_fraud", F.col("is_fraud") != F.col("held_out")
    )
    retrained = click_fraud.train_click_fraud(clicks, flipped_labels, f"{tmp_path}/b")
    assert collect_scores_by_user(retrained) == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize("verdicts", [[], [(7, True, False), (404, False, False)]])
def test_click_fraud_scores_all_users_when_label_classes_are_missing(
    spark, tmp_path, verdicts
):
    rows = make_tables()[AD_CLICKS]
    click_counts = Counter(
        user for _, user, ad, _, _, time in rows if None not in (user, ad, time)
    )
    tables = frame(spark, AD_CLICKS, rows), frame(spark, CLICK_FRAUD_LABELS, verdicts)
    scored = rows_of(click_fraud.train_click_fraud(*tables, str(tmp_path)))
    assert {user: count for user, count, _ in scored} == click_counts
    assert all(0 <= score <= 1 for *_, score in scored)


def test_propensity_predicts_buyers_using_only_pre_cutoff_data(spark, sample, tmp_path):
    def train(behavior, model_name):
        return propensity.train_purchase_propensity(
            behavior, f"{tmp_path}/{model_name}", cutoff_s=CUTOFF_S
        )

    result = train(sample(BEHAVIOR), "a")
    scores = collect_scores_by_user(result)
    auc = pairwise_auc(rows_of(result.select("score", "bought")))
    assert auc >= 0.7 and read_quality_report(
        spark, f"{tmp_path}/a"
    ).auc == pytest.approx(auc)

    history = sample(BEHAVIOR).filter(F.col("epoch_s") < CUTOFF_S)
    assert collect_scores_by_user(train(history, "b")) == pytest.approx(
        scores, abs=1e-9
    )
    rescored = propensity.score_purchase_propensity(
        history, f"{tmp_path}/a", cutoff_s=CUTOFF_S
    )
    assert collect_scores_by_user(rescored) == scores


def test_purchase_label_covers_day_starting_at_cutoff(spark, tmp_path):
    events = [
        (1, None, -1),
        (1, "buy", 0),
        (2, "buy", -1),
        (2, "buy", -1),
        (2, "buy", DAY),
    ]
    events += [(3, "buy", 5), (None, "pv", -1), (4, "pv", None)]
    behavior = make_events_df(
        spark, BEHAVIOR, [(user, None, None, kind, time) for user, kind, time in events]
    )
    result = propensity.train_purchase_propensity(behavior, str(tmp_path), cutoff_s=0)
    assert rows_of(result) == [(1, 1, True, 0.5), (2, 2, False, 0.5)]


def test_recommendations_beat_popularity_baseline_on_next_day(spark, sample, tmp_path):
    behavior = sample(BEHAVIOR).dropna(subset=["user_id", "item_id", "epoch_s"])
    seen_items, held_out = defaultdict(set), set()
    for user, item, time in rows_of(behavior.select("user_id", "item_id", "epoch_s")):
        if time < CUTOFF_S:
            seen_items[user].add(item)
        else:
            held_out.add((user, item))
    popularity = Counter(item for items in seen_items.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        (user, item)
        for user in seen_items
        for item in [i for i in popular_items if i not in seen_items[user]][:5]
    }

    result = recommendations.recommend_items(
        sample(BEHAVIOR), str(tmp_path), cutoff_s=CUTOFF_S
    )
    recommended = set(rows_of(result.select("user_id", "item_id")))
    assert len(recommended) == 5 * len(seen_items)
    assert tuple(read_quality_report(spark, tmp_path)) == (
        len(recommended & held_out),
        len(baseline & held_out),
    )
    assert len(recommended & held_out) >= 2 * len(baseline & held_out)


def test_recommendations_match_brute_force_scoring_of_unseen_items(
    spark, tmp_path, tiny_pieces
):
    rng = random.Random(2)
    categories = {item: rng.choice([1, 2, 3, None]) for item in range(-3, 27)}
    seen_items = {
        user: set(rng.choices(list(categories), range(1, 31), k=1 + user))
        for user in range(25)
    }
    seen_items |= {100: set(categories), 101: set(categories) - {4, 5}}
    history = [
        (user, item, categories[item], None, -1)
        for user in seen_items
        for item in seen_items[user]
    ]
    edge_cases = [
        (None, 77, 1, "pv", -1),
        (1, None, 1, "pv", -1),
        (1, 78, 1, "pv", 0),
        *history[:9],
    ]
    behavior = make_events_df(spark, BEHAVIOR, history + edge_cases)
    actual = rows_of(
        recommendations.recommend_items(behavior, str(tmp_path), cutoff_s=0, n=3)
    )

    popularity = Counter(item for _, item, *_ in history)
    category_popularity = Counter(category for _, _, category, *_ in history)

    def score(user, item):
        seen_in_category = sum(
            categories[other] == categories[item] for other in seen_items[user]
        )
        return popularity[item] * (
            seen_in_category / category_popularity[categories[item]] + 4 / len(history)
        )

    for user in seen_items:
        user_recs = [row[1:] for row in actual if row[0] == user]
        top_scores = sorted(
            (score(user, item) for item in set(categories) - seen_items[user]),
            reverse=True,
        )[:3]
        assert [rank for rank, *_ in user_recs] == list(range(1, len(top_scores) + 1))
        assert [value for *_, value in user_recs] == pytest.approx(top_scores)
        assert [score(user, item) for _, item, _ in user_recs] == pytest.approx(
            top_scores
        )
        assert len({item for _, item, _ in user_recs} - seen_items[user]) == len(
            top_scores
        )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, sample, tmp_path
):
    members = np.array(
        rows_of(segments.segment_visitors(sample(BEHAVIOR), str(tmp_path)))
    )
    points = members[:, 1:4]
    assignments = members[:, 4].astype(int)
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.5 * total_sum_of_squares
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    stored_centroids = np.array(rows_of(read_output(spark, f"{tmp_path}/centres")))
    assert np.allclose(stored_centroids[:, 1:4], centroids)
    assert list(stored_centroids[:, 4]) == list(np.bincount(assignments))


@pytest.mark.parametrize("kinds", [["pv"], ["pv", "fav", "cart", "buy"]])
def test_up_to_four_distinct_points_get_separate_segments(spark, tmp_path, kinds):
    events = list(enumerate(kinds + ["pv"] * 50)) + [(None, "buy"), (900, "share")]
    behavior = make_events_df(
        spark, BEHAVIOR, [(user, None, None, kind, None) for user, kind in events]
    )
    members = segments.segment_visitors(behavior, str(tmp_path))
    assert members.count() == len(kinds) + 50
    point_segments = rows_of(members.drop("user_id").distinct().select("segment"))
    assert point_segments == [(segment,) for segment in range(len(kinds))]


def test_forecast_beats_previous_day_baseline(spark, sample, tmp_path):
    rows = rows_of(
        forecast.forecast_page_views(sample(BEHAVIOR), str(tmp_path), cutoff_s=CUTOFF_S)
    )
    error = sum(abs(predicted - actual) for *_, actual, _, predicted in rows)
    baseline_error = sum(abs(day_before - actual) for *_, actual, day_before, _ in rows)
    assert error <= 0.8 * baseline_error
    assert tuple(read_quality_report(spark, tmp_path)) == pytest.approx(
        (error, baseline_error)
    )


def test_forecast_ignores_spikes_clock_resets_and_post_cutoff_events(spark, tmp_path):
    events = [
        (category, -hour * HOUR) for category in (1, 1, 2) for hour in range(1, 49)
    ]
    events += [(2, -DAY)] * 9 + [
        (3, -900 * DAY),
        (2, 0),
        (4, 0),
        (None, -1),
        (1, None),
        (1, DAY),
    ]
    behavior = make_events_df(
        spark,
        BEHAVIOR,
        [(None, None, category, "pv", time) for category, time in events],
    )
    rows = rows_of(forecast.forecast_page_views(behavior, str(tmp_path), cutoff_s=0))
    assert [row[:2] for row in rows] == [
        (c, h * HOUR) for c in (1, 2, 3) for h in range(1, 25)
    ]
    assert rows[24][2:4] == (1, 10) and rows[24][4] < 3
    assert [row[2:] for row in rows if row[1] == DAY] == [
        (0, 2, 2.0),
        (0, 1, 1.0),
        (0, 0, 0.0),
    ]


def test_forecast_uses_all_history_weighted_by_recency(spark, tmp_path):
    def forecast_from(views_by_age):
        times = (
            hour * HOUR - age * DAY
            for age, views in views_by_age.items()
            for hour in list(range(24)) * views
        )
        behavior = make_events_df(
            spark, BEHAVIOR, [(None, None, 1, "pv", time) for time in times]
        )
        result = forecast.forecast_page_views(behavior, str(tmp_path), cutoff_s=0)
        return [value for *_, value in rows_of(result)]

    assert forecast_from(dict.fromkeys(range(15, 30), 2)) == pytest.approx([2] * 24)
    assert all(3 < value < 4 for value in forecast_from({60: 2, 1: 4}))


def test_anomaly_scoring_shuffles_logins_at_most_twice(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    logins = [(n % 7, f"10.0.0.{n % 3}", "success", n * 100) for n in range(3000)]
    with rows_moved(session) as metrics:
        assert len(
            rows_of(login_anomaly_scores(make_events_df(session, LOGINS, logins)))
        ) == len(logins)
    assert metrics["shuffled"] < 2.2 * len(logins)


def test_intrusion_scores_above_all_normal_logins(spark):
    # Synthetic logins: twenty accounts with regular patterns, one of which is compromised at night.
    normal_logins = [
        (user, f"10.0.0.{user}", "success", day * DAY + (user % 5) * HOUR)
        for user in range(20)
        for day in range(8)
    ]
    attack_time = 4 * DAY - 5 * HOUR
    intrusion = [
        (3, "10.9.9.9", "fail", attack_time),
        (3, "10.9.9.9", "success", attack_time + 1),
    ]
    edge_cases = [(50, None, None, 0), (None, "a", "fail", 0), (3, "a", "fail", None)]
    scored = rows_of(
        login_anomaly_scores(
            make_events_df(spark, LOGINS, normal_logins + intrusion + edge_cases)
        )
    )
    scores = [row[-1] for row in scored]
    assert len(scores) == len(normal_logins) + 3 and all(
        0 <= score < math.inf for score in scores
    )
    assert min(scores[len(normal_logins) : -1]) > 2 * max(scores[: len(normal_logins)])
    ip_share = (7 + 1) / (161 - 1 + 1)
    assert scored[0][-3] == pytest.approx(-math.log2((7 + 3 * ip_share) / (7 + 3)))


def test_sample_attacks_score_above_benign_login_failures(sample):
    scored = rows_of(
        login_anomaly_scores(sample(LOGINS)).select(
            "ip", "user_id", "event_type", "score"
        )
    )
    users_by_ip_and_type = defaultdict(set)
    for ip, user, event_type, _ in scored:
        users_by_ip_and_type[ip, event_type].add(user)
    failures = [
        (
            score,
            len(users_by_ip_and_type[ip, "fail"] - users_by_ip_and_type[ip, "success"])
            >= 5,
        )
        for ip, _, event_type, score in scored
        if event_type == "fail"
    ]
    assert pairwise_auc(failures) >= 0.7
