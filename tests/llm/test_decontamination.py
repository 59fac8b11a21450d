"""Test the benchmark set-containment join against brute force on synthetic items and documents."""

import math
import random

import pytest

from shoppulse.llm.decontamination import ContainmentRule, find_contamination
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_words,
    frame,
    random_words,
)

RULES = [
    ContainmentRule(),
    ContainmentRule(window_words=6, shingle_words=2),
    ContainmentRule(window_words=8, shingle_words=2, percent=70, verbatim=False),
    ContainmentRule(window_words=None, shingle_words=3, percent=60, verbatim=False),
]


def find_occurrences(
    words: list[str], item: list[str], rule: ContainmentRule
) -> set[int]:
    window_size = min(len(item), rule.window_words or len(item))
    shingle_size = min(window_size, rule.shingle_words)

    def get_shingles(window: list[str]) -> set:
        return set(zip(*(window[offset:] for offset in range(shingle_size))))

    hit_positions = set()
    for item_window in (
        item[i : i + window_size] for i in range(len(item) - window_size + 1)
    ):
        min_overlap = math.ceil(len(get_shingles(item_window)) * rule.percent / 100)
        for start in range(max(len(words) - window_size, 0) + 1):
            doc_window = words[start : start + window_size]
            is_contained = (
                len(get_shingles(doc_window) & get_shingles(item_window)) >= min_overlap
            )
            if is_contained and (doc_window == item_window or not rule.verbatim):
                hit_positions.update(range(start, start + len(doc_window)))
    return hit_positions


@pytest.mark.parametrize("rule", RULES, ids=range(len(RULES)))
def test_hits_match_brute_force_window_comparison(rule, side_by_side):
    def check(spark, rule):
        rng = random.Random(4)
        items = [
            random_words(f"item{n}", n, vocabulary=12)
            for n in (1, 2, 4, 5, 9, 13, 14, 25, 30)
        ]
        items += [["w1"] * 15, items[-1]]
        texts = []
        for seed, item in enumerate(items * 4):
            variant = rng.choice(
                [item, item[2:], item[:-1], replace_words(item, [6], seed), item[::-1]]
            )
            texts.append(
                random_words(seed, rng.choice([0, 3, 60]), 12)
                + variant
                + random_words(-seed, seed % 3)
            )
        benchmark = frame(
            spark, "benchmark", [(n, " ".join(item)) for n, item in enumerate(items)]
        )
        docs = documents(spark, [", ".join(words).upper() for words in texts])
        result = collect_by_doc_id(find_contamination(docs, benchmark, rule))
        for doc_id, words in enumerate(texts):
            hits_by_item = [find_occurrences(words, item, rule) for item in items]
            row, hit_positions = result[doc_id], set().union(*hits_by_item)
            assert {
                pos for span in row["hits"] for pos in range(*span.values())
            } == hit_positions
            assert row["item_ids"] == [
                n for n, positions in enumerate(hits_by_item) if positions
            ]
            assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))

    side_by_side(check)


def test_flags_five_percent_overlap_and_handles_edge_case_items(spark):
    items = [(1, "Élan"), (1, "Élan"), (None, "secret"), (2, None), (3, "?!")]
    texts = ["Élan" + " x" * 19, "Élan" + " x" * 20, "élan", "top-SECRET", None]
    result = collect_by_doc_id(
        find_contamination(documents(spark, texts), frame(spark, "benchmark", items))
    )
    hits = [(result[n]["n_hit"], result[n]["item_ids"]) for n in range(5)]
    assert hits == [(1, [1]), (1, [1]), (0, []), (1, []), (0, [])]
    assert [result[n]["contaminated"] for n in range(5)] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_handles_long_text_with_hit_at_every_other_word(spark):
    docs = documents(spark, ["hit miss " * 60_000 + "hit hit"])
    row = collect_by_doc_id(
        find_contamination(docs, frame(spark, "benchmark", [(1, "hit")]))
    )[0]
    assert (row["n_hit"], len(row["hits"])) == (60_002, 60_001)
    assert row["hits"][-1] == {"start": 120_000, "end": 120_002}
