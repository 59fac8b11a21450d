"""Tests for the quality classifier and its site priors. All texts and URLs are synthetic."""

import math
import random
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoppulse.llm.quality_classifier import (
    FitConfig,
    classify_documents,
    fit_classifier,
)
from shoppulse.llm.queries import read_table
from shoppulse.llm.site_priors import url_folder, url_host, with_site_priors
from shoppulse.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_words,
    frame,
    random_words,
)
from tests.support import rows_of


def test_separates_junk_and_toxic_from_clean_documents_on_holdout(spark, sample_tables):
    docs, labels = (
        read_table(spark, f"{sample_tables}/sf0.1", t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    classified_df = classify_documents(
        docs, fit_classifier(docs, labels.filter(~is_held_out))
    )
    by_label = classified_df.join(labels.filter(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2]
        for row in rows_of(by_label.agg(F.avg(F.col("kept").cast("int"))))
    }
    assert (
        keep_rates[1, 0] > 0.99 and keep_rates[0, 0] < 0.05 and keep_rates[1, 1] < 0.03
    )


def test_cue_generalizes_to_unseen_word_forms(spark):
    insults = [f"blockhead{n}" if n % 4 == 0 else "" for n in range(200)]
    docs = documents(
        spark,
        [" ".join([*random_words(n, 60), word]) for n, word in enumerate(insults)],
    )
    labels = frame(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(160)])
    classifier = fit_classifier(docs, labels)
    assert len(classifier.cues.terms) == 1
    rejected_df = (
        classify_documents(docs, classifier).filter("NOT kept").select("doc_id")
    )
    assert rows_of(rejected_df) == [(n,) for n in range(0, 200, 4)]


def test_selects_all_predictive_terms_as_cues_without_limit(spark):
    toxic_terms = [f"t{n}" for n in range(3000)]
    texts = [
        random_words(n, 600) + (toxic_terms[n % 5 :: 5] if n < 50 else [])
        for n in range(200)
    ]
    labels = frame(spark, "labels", [(n, 1, int(n < 50)) for n in range(200)])
    cues = fit_classifier(documents(spark, [*map(" ".join, texts)]), labels).cues
    assert cues.describe(Words(pa.array(toxic_terms), ALPHANUMERIC)).rows.tolist() == [
        *range(3000)
    ]


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_toxic_texts(spark):
    # The insults and the long toxic text are synthetic test data.
    insults = ["dolt", "depp", "tonto"]
    long_toxic_text = [*random_words("rant", 900), "dolt"]
    texts = [
        random_words(n, 60) + ([insults[n % 3]] if n % 5 == 0 else [])
        for n in range(600)
    ]
    texts += [replace_words(long_toxic_text, [n, n + 400], n) for n in range(200)]
    docs = documents(spark, [*map(" ".join, texts)])
    labels = [(n, 1, int(n % 5 == 0 or n >= 600)) for n in range(100, 800)]
    classifier = fit_classifier(docs, frame(spark, "labels", labels))
    rejected_df = (
        classify_documents(docs, classifier).filter("NOT kept").select("doc_id")
    )
    assert rows_of(rejected_df) == [(n,) for n in [*range(0, 600, 5), *range(600, 800)]]
    assert len(classifier.cues.terms) == len(insults)
    assert classifier.shares["toxic"] == pytest.approx((101 + 0.5) / (501 + 1))


def test_site_priors_apply_leave_one_out_shrinkage(spark):
    sites = (
        [("good", "a", 1.0)] * 200
        + [("bad", "a", 0.0)] * 200
        + [("bad", "b", 1.0)] * 40
    )
    sites += [
        ("bad", "c", 1.0),
        ("pair", "a", 0.0),
        ("pair", "a", 0.0),
        (None, None, 1.0),
    ]
    df = spark.createDataFrame(sites, "host string, path string, belief double")
    priors_df = with_site_priors(df, {"good": F.col("belief")}).drop("belief")
    priors = {(host, path): value for host, path, value in rows_of(priors_df)}
    global_prior = (242 + 0.5) / (len(sites) + 1)
    assert priors[None, None] == pytest.approx(global_prior)
    assert (
        priors["bad", "a"]
        < 0.01
        < priors["pair", "a"]
        < global_prior
        < priors["bad", "b"]
    )
    assert (
        priors["bad", "c"] == pytest.approx(40 / 240, abs=0.01)
        and priors["good", "a"] > 0.99
    )


def test_sites_differing_only_by_sampling_noise_share_prior(spark):
    df = spark.range(1000).selectExpr(
        "id % 25 AS host", "id % 3 AS path", "id % 2 AS belief"
    )
    priors_df = (
        with_site_priors(df, {"good": F.col("belief")}).select("good_prior").distinct()
    )
    assert all(value == pytest.approx(0.5, abs=1e-3) for (value,) in rows_of(priors_df))


def test_site_prior_determines_score_of_ambiguous_text(spark):
    hosts, texts = ["www.Fine.example", "spam.example"], [
        "Plain words here.",
        "$$$ ### !!! x",
    ]
    rows = [
        (n, f"{texts[n % 2]} {n}", None, f"https://{hosts[n % 2]}/a/{n}")
        for n in range(80)
    ]
    rows += [(100 + n, "who knows", None, f"http://{hosts[n]}/a/?q") for n in (0, 1)]
    labels = [(n, 1 - n % 2) for n in range(80)] + [(100, 0), (101, 1)]
    docs = frame(spark, "documents", [*rows, (102, "x", None, "no address")])
    classifier = fit_classifier(docs, frame(spark, "labels", labels))
    url = F.col("source")
    results = collect_by_doc_id(
        classify_documents(docs, classifier, url_host(url), url_folder(url))
    )
    sites = [(results[n]["host"], results[n]["path"]) for n in (100, 102)]
    assert sites == [("fine.example", "a"), (None, None)]
    assert results[100]["quality_score"] > 0.9 > 0.1 > results[101]["quality_score"]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (1, 1, None), (None, 0, 1)]], ids=len
)
def test_rejects_only_texts_without_words_when_a_class_is_missing(labels, side_by_side):
    def check(spark, labels):
        docs = documents(spark, ["some words", "$$$ more", None, "?!"])
        classifier = fit_classifier(
            docs, frame(spark, "labels", labels), FitConfig(max_labels=5)
        )
        verdicts = rows_of(
            classify_documents(docs, classifier).select("doc_id", "kept")
        )
        assert verdicts == [(0, True), (1, True), (2, False), (3, False)]

    side_by_side(check)


def reference_priors(rows: list[tuple]) -> list[float]:
    """Compute the leave-one-out site prior for each `(host, path, belief)` row."""
    global_prior = (sum(row[2] for row in rows) + 0.5) / (len(rows) + 1)
    hosts = {}
    paths = {}
    for host, path, belief in rows:
        hosts.setdefault(host, []).append(belief)
        paths.setdefault((host, path), []).append(belief)

    def estimate_prior_strength(sites):
        excess = sum(
            (sum(beliefs) - len(beliefs) * p) ** 2 / len(beliefs) - p * (1 - p)
            for beliefs, p in sites
        )
        scale = sum((len(beliefs) - 1) * p * (1 - p) for beliefs, p in sites)
        return min(max(scale / excess - 1, 1), 1e6) if excess > 0 else 1e6

    def smoothed_mean(beliefs, excluded, parent_prior, weight):
        return (sum(beliefs) - sum(excluded) + weight * parent_prior) / (
            len(beliefs) - len(excluded) + weight
        )

    def host_prior(host, excluded):
        return smoothed_mean(hosts[host], excluded, global_prior, host_strength)

    host_strength = estimate_prior_strength(
        [(beliefs, global_prior) for beliefs in hosts.values()]
    )
    path_groups = [
        (beliefs, host_prior(host, beliefs))
        for (host, _), beliefs in paths.items()
        if beliefs != hosts[host]
    ]
    path_strength = estimate_prior_strength(path_groups)
    priors = (
        smoothed_mean(paths[h, p], [belief], host_prior(h, [belief]), path_strength)
        for h, p, belief in rows
    )
    return [min(max(prior, 1e-4), 1 - 1e-4) for prior in priors]


def test_scores_for_page_urls_match_bayesian_reference(spark, sample_tables):
    urls = (
        read_table(spark, f"{sample_tables}/sf0.1", "pages")
        .select("url")
        .toArrow()["url"]
    )
    rng, rows, labels = random.Random(0), [], []
    for doc_id, url in enumerate(urls.to_pylist()):
        parsed_url = urlsplit(url.lower())
        site = parsed_url.netloc.removeprefix("www."), parsed_url.path.split("/")[:2]
        is_good = (
            rng.random() < random.Random(site[0]).random() + len(str(site)) % 2 / 2
        )
        rows.append(
            (
                doc_id,
                " ".join(random_words(doc_id, 20)) + ("." if is_good else "$$$"),
                None,
                url,
            )
        )
        labels += [(doc_id, int(is_good), 0)] * (doc_id % 3 == 0)
    docs = frame(spark, "documents", rows)
    url = F.col("source")
    classifier = fit_classifier(docs, frame(spark, "labels", labels))
    results = classify_documents(
        docs, classifier, url_host(url), url_folder(url)
    ).collect()

    def posterior(row, prior):
        odds = prior / (1 - prior) * math.exp(row.quality_evidence)
        return odds / (1 + odds)

    global_prior = classifier.shares["quality"]
    priors = reference_priors(
        [(row.host, row.path, posterior(row, global_prior)) for row in results]
    )
    scores = list(map(posterior, results, priors))
    assert max(priors) - min(priors) > 0.3
    assert [row.quality_prior for row in results] == pytest.approx(priors)
    assert [row.quality_score for row in results] == pytest.approx(scores)
    assert [row.kept for row in results] == [score >= 0.5 for score in scores]
