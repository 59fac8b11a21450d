"""Tests for substring deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from shoppulse.llm import substrings
from shoppulse.llm.substrings import ShardingConfig, drop_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    frame,
    random_words,
    split,
)
from tests.support import rows_of

SHARDINGS = {
    "all broadcast": ShardingConfig(),
    "none broadcast": ShardingConfig(
        anchor_words=1, shard_bytes=300, broadcast_shards=0, lane_bytes=900
    ),
    "some broadcast": ShardingConfig(
        anchor_words=3, shard_bytes=200, broadcast_shards=2, lane_bytes=500
    ),
    "short sections": ShardingConfig(
        anchor_words=2, shard_bytes=200, section_words=7, lane_bytes=500
    ),
}


def reference_removed_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(split, texts):
        removed.append(set())
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed[-1].update(range(start, start + window_size))
            seen.add(window)
    return removed


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    original = random_words("original", 40)
    texts = [random_words(seed, rng.randrange(60), vocabulary=3) for seed in range(40)]
    texts += [
        replace_words(original, rng.sample(range(40), 2), n % 4) for n in range(40)
    ]
    texts += [["same"] * length for length in (5, 6, 7, 30)] + [["to", "fro"] * 9]
    texts += [
        random_words(seed, 8) + original[:5] + random_words(seed % 5, 4)
        for seed in range(100, 130)
    ]
    rng.shuffle(texts)
    return [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("sharding", SHARDINGS)
def test_removes_exactly_the_words_in_duplicate_windows(sharding, side_by_side):
    def check(spark, sharding):
        texts = make_overlapping_texts()
        results = collect_by_doc_id(
            remove_repeats(documents(spark, texts), 6, SHARDINGS[sharding])
        )
        for doc_id, (text, expected_removed) in enumerate(
            zip(texts, reference_removed_positions(texts, 6))
        ):
            row, words = results[doc_id], split(text)
            assert split(row["text"]) == [
                word for i, word in enumerate(words) if i not in expected_removed
            ]
            assert (row["n_words"], row["n_removed"]) == (
                len(words),
                len(expected_removed),
            )
            assert {
                i for span in row["removed"] for i in range(*span.values())
            } == expected_removed
            assert not any(span["end"] in expected_removed for span in row["removed"])
            assert expected_removed or row["text"] == text

    side_by_side(check)


def test_preserves_whitespace_and_rows_with_null_or_tied_ids(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c")]
    rows += [(3, " x\ta  b c y\n"), (4, "a b c"), (5, "")]
    deduplicated_df = drop_repeats(frame(spark, "documents", rows), min_words=3).select(
        "doc_id", "text"
    )
    assert rows_of(deduplicated_df) == [*rows[:3], (3, " x\ty\n"), (5, "")]


def test_long_repeated_text_does_not_skew_shards(spark, monkeypatch):
    shard_sizes = []
    original_match = substrings._match

    def measure_and_match(routed_df, *args):
        size_by_owner = routed_df.filter("is_owners").groupBy("owner").sum("size")
        shard_sizes.extend(size for _, size in size_by_owner.collect())
        return original_match(routed_df, *args)

    monkeypatch.setattr(substrings, "_match", measure_and_match)
    text = " ".join(random_words("long", 300_000))
    sharding = ShardingConfig()
    result_df = remove_repeats(
        documents(spark, [text, text, "la " * 300_000]), sharding=sharding
    )
    assert rows_of(result_df.select("doc_id", "n_removed")) == [
        (0, 0),
        (1, 300_000),
        (2, 299_999),
    ]
    assert len(shard_sizes) >= 10 and max(shard_sizes) < sharding.shard_bytes
