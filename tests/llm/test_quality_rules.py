"""Tests for text metrics and risk-controlled cutoffs. All texts, including junk, are synthetic."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import quality_rules as rules
from tests.llm.corpus import collect_by_doc_id, documents, frame, random_words
from tests.support import rows_of


def exact_cdf(successes: int, trials: int, one_in: int) -> float:
    terms = (
        math.comb(trials, k) * (one_in - 1) ** (trials - k)
        for k in range(successes + 1)
    )
    return sum(terms) / one_in**trials


def test_text_metrics_edge_cases(spark):
    texts = ["a b c d a b c", "x x x x", "é😀 #|\n \né😀 #|\n \né😀  #|\r\n", None]
    texts += [
        " ".join(random_words(1, n) + ["a"] * repeats)
        for n, repeats in [(49, 0), (25, 25), (25, 26)]
    ]
    metrics_df = rules.compute_text_metrics(documents(spark, texts)).orderBy("doc_id")
    counts = metrics_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts.take(4) == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (6, 12, 6, 1, 6),
        (0, 0, 0, 0, 0),
    ]
    assert [row.base_failed for row in metrics_df.tail(4)] == [True, True, False, True]


def test_binomial_cdf_is_accurate_when_individual_terms_underflow(spark):
    cases = [(0, 1), (0, 90), (3, 90), (20, 20), (980, 20_000)]
    trials_df = spark.createDataFrame(cases, "k long, n long")
    actual = trials_df.select(
        rules.binomial_cdf(F.col("k"), F.col("n"), 0.0625)
    ).collect()
    expected = [exact_cdf(*case, one_in=16) for case in cases]
    assert [p for (p,) in actual] == pytest.approx(expected, rel=1e-8, abs=0)


def test_calibration_selects_strictest_certified_cutoffs_per_stratum(spark):
    rng = random.Random(2)
    # Symbols indicate junk in prose but are normal in code. The third stratum has too few labels.
    doc_specs = [("prose", 1, 0, 3)] * 1500 + [("prose", 0, 30, 60)] * 900
    doc_specs += (
        [(None, 1, 5, 40)] * 500 + [("rare", 1, 0, 3)] * 30 + [("rare", 0, 50, 60)] * 5
    )
    rows, labels = [], [(0, None), (10**6, 1)]
    for doc_id, (stratum, quality, *symbol_range) in enumerate(doc_specs):
        text = " ".join(random_words(doc_id, 60)) + "#" * rng.randrange(*symbol_range)
        rows.append((doc_id, text, stratum))
        labels += [(doc_id, quality)] * (doc_id % 4 > 0)
    metrics_df = rules.compute_text_metrics(frame(spark, "documents", rows))
    calibration = rules.calibrate(metrics_df, frame(spark, "labels", labels))
    strata = {row.stratum: row for row in calibration.collect()}
    assert set(strata) == {"prose", None}
    assert strata["prose"].cutoffs["symbols"] < strata[None].cutoffs["symbols"]
    for row in strata.values():
        p_value = exact_cdf(row.n_rejected, row.n_good, one_in=20)
        assert row.p_value == pytest.approx(p_value) and p_value <= 0.05 / 3

    verdicts = collect_by_doc_id(rules.apply_rules(metrics_df, calibration))

    def unlabelled_keep_rate(*group_key):
        keep_flags = [
            verdicts[n]["kept"]
            for n in range(0, len(doc_specs), 4)
            if doc_specs[n][:2] == group_key
        ]
        return sum(keep_flags) / len(keep_flags)

    assert (
        min(unlabelled_keep_rate(stratum, 1) for stratum in ("prose", None, "rare"))
        >= 0.95
    )
    assert (
        unlabelled_keep_rate("prose", 0) < 0.1 and unlabelled_keep_rate("rare", 0) == 1
    )


def test_duplicates_of_one_text_do_not_certify_cutoffs(spark):
    metrics_df = rules.compute_text_metrics(
        documents(spark, [" ".join(random_words(0, 60))] * 500)
    )
    labels = frame(spark, "labels", [(doc_id, 1) for doc_id in range(500)])
    assert rows_of(rules.calibrate(metrics_df, labels).drop("cutoffs")) == []


def reference_verdicts(rows: list[dict], is_good: dict[int, bool]) -> list[tuple]:
    """Brute-force all cutoffs and multipliers. `rows` must hold the metrics of distinct texts."""

    def ratio(row, rule):
        numerator, denominator = rules.RULES[rule]
        return row[numerator] / max(row[denominator], 1)

    def is_rejected(row, multiplier):
        return any(
            ratio(row, rule) > multiplier * cutoff
            for rule, cutoff in base_cutoffs.items()
        )

    def is_certified(stratum, multiplier):
        stratum_rows = [row for row in holdout if row["stratum"] == stratum]
        n_rejected = sum(is_rejected(row, multiplier) for row in stratum_rows)
        return exact_cdf(n_rejected, len(stratum_rows), one_in=20) <= 0.05 / len(strata)

    labelled = [
        row for row in rows if row["doc_id"] in is_good and not row["base_failed"]
    ]
    holdout = [
        row for row in labelled if row["text_key"] % 3 and is_good[row["doc_id"]]
    ]
    train_rows = [row for row in labelled if row["text_key"] % 3 == 0]
    base_cutoffs = {}
    for rule in rules.RULES:
        binned = [
            (int(ratio(row, rule) * rules.GRID_SIZE), is_good[row["doc_id"]])
            for row in train_rows
        ]
        candidates = [
            (
                sum(1 - 2 * label for bin_index, label in binned if bin_index >= high),
                low + high + 1,
            )
            for low, high in pairwise(sorted({bin_index for bin_index, _ in binned}))
        ]
        if candidates and max(candidates)[0] > 0:
            base_cutoffs[rule] = max(candidates)[1] / (2 * rules.GRID_SIZE)
    strata = {row["stratum"] for row in holdout}
    multipliers = {
        s: m
        for s in strata
        for m in rules.CUTOFF_MULTIPLIERS[::-1]
        if is_certified(s, m)
    }
    return [
        (row["doc_id"], not row["base_failed"] and not is_rejected(row, multiplier))
        for row in rows
        for multiplier in [multipliers.get(row["stratum"], math.inf)]
    ]


def test_verdicts_match_brute_force_search(spark):
    rng, rows, is_good = random.Random(5), [], {}
    for doc_id in range(2400):
        stratum, good = (
            rng.choice(["a"] * 20 + [None] * 20 + ["rare"]),
            rng.random() < 0.7,
        )
        n_symbols = (
            rng.randrange(30 if stratum is None else 12) if good else rng.randrange(60)
        )
        n_uppercase = rng.randrange(6 if good else 40)
        words = [
            word.upper() for word in random_words(doc_id, n_uppercase)
        ] + random_words(-doc_id, 48)
        rows.append((doc_id, " ".join(words) + "#" * n_symbols, stratum))
        is_good |= {doc_id: good} if doc_id % 5 else {}
    labels = frame(
        spark, "labels", [(doc_id, int(good)) for doc_id, good in is_good.items()]
    )
    metrics_df = rules.compute_text_metrics(frame(spark, "documents", rows))
    verdicts_df = rules.apply_rules(metrics_df, rules.calibrate(metrics_df, labels))
    expected = reference_verdicts(
        metrics_df.orderBy("doc_id").toArrow().to_pylist(), is_good
    )
    assert rows_of(verdicts_df.select("doc_id", "kept")) == expected
    assert verdicts_df.filter("NOT kept AND NOT base_failed").count() > 300
