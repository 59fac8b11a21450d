"""Test MinHash near-duplicate grouping against all-pairs comparison on synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm import minhash, outsiders
from shoppulse.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    frame,
    random_words,
)
from tests.support import rows_moved, rows_of

SIMILARITIES = [SimilarityConfig(), SimilarityConfig(3, 85), SimilarityConfig(1, 100)]


def reference_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets, roots = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_size = min(len(words), similarity.shingle_words)
        shingle_sets.append(
            set(zip(*(words[offset:] for offset in range(shingle_size))))
        )
    for (a, a_set), (b, b_set) in combinations(enumerate(shingle_sets), 2):
        if a_set and 100 * len(a_set & b_set) >= similarity.percent * len(
            a_set | b_set
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)]


@pytest.mark.parametrize("similarity", SIMILARITIES, ids=lambda config: config.percent)
def test_groups_match_brute_force(similarity, side_by_side, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 16 * minhash.MIN_DOCUMENT_BYTES)

    def check(spark, similarity):
        rng = random.Random(6)
        base = random_words("base", 90)
        chain = [random_words("chain", 90)]
        for step in range(25):
            chain.append(replace_words(chain[-1], [3 * step], step))
        variants = [
            replace_words(base, rng.sample(range(90), n % 6), n % 3) for n in range(120)
        ]
        word_lists = chain + variants + [random_words(n, 90) for n in range(20)]
        word_lists += [base[:n] for n in range(1, 30)]
        texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
        texts += ["X", "É", "é", "A  b", "a\nB"]
        rng.shuffle(texts)
        result = group_near_duplicates(documents(spark, texts), similarity).drop(
            "text_key"
        )
        assert rows_of(result) == reference_groups(texts, similarity)

    side_by_side(check)


def test_signature_agreement_estimates_jaccard_similarity():
    similarity = SimilarityConfig(shingle_words=1)
    words = [f"w{n}" for n in range(20_000)]
    starts = (pos + offset for pos in range(0, 19_000, 100) for offset in (0, 10))
    texts = [" ".join(words[start : start + 90]) for start in starts]
    packed = b"".join(similarity.sign(pa.array(texts))["signature"])
    pairs = np.frombuffer(packed, np.uint16).reshape(len(texts) // 2, 2, -1)
    agreement = (pairs[:, 0] == pairs[:, 1]).sum(axis=1)
    assert agreement.mean() / pairs.shape[2] == pytest.approx(0.8, abs=0.01)
    assert agreement.min() >= similarity.least_agreement > 0.6 * pairs.shape[2]


def test_shuffle_is_linear_for_large_near_duplicate_group(spark):
    base = random_words("base", 100)
    texts = [" ".join(replace_words(base, [n % 100], n)) for n in range(3000)] + [
        " ".join(base)
    ]
    with rows_moved(spark) as metrics:
        canonical_ids = (
            group_near_duplicates(documents(spark, texts))
            .where("kept")
            .select("doc_id")
        )
        assert rows_of(canonical_ids) == [(0,)]
    assert metrics["shuffled"] < 300 * len(texts)


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 2 * minhash.MIN_DOCUMENT_BYTES)
    template = random_words("template", 100)
    pages = [template + [f"own{n}at{pos}" for pos in range(16)] for n in range(1500)]
    texts = [" ".join(words) for words in [*pages, replace_words(pages[700], [115], 0)]]
    with rows_moved(spark) as metrics:
        duplicates = group_near_duplicates(documents(spark, texts)).where("NOT kept")
        assert rows_of(duplicates.select("doc_id", "component_id")) == [(1500, 700)]
    assert metrics["shuffled"] < 400 * len(texts)


def test_heavily_edited_copies_are_not_compared_with_near_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 2 * minhash.MIN_DOCUMENT_BYTES)
    base = random_words("base", 100)
    similar = [replace_words(base, [n % 100], n) for n in range(900)]
    dissimilar = [
        replace_words(base, range(5 + n % 30, 95, 30), -n - 1) for n in range(900)
    ]
    texts = [" ".join(words) for words in [base, *similar, *dissimilar]]
    with rows_moved(spark) as metrics:
        duplicates = group_near_duplicates(documents(spark, texts)).where("NOT kept")
        assert rows_of(duplicates.select("doc_id", "component_id")) == [
            (n, 0) for n in range(1, 901)
        ]
    assert metrics["shuffled"] < 300 * len(texts)


def make_templated_pages(count: int, values: int = 20) -> list[str]:
    """Generate pages from a 300-word template with 15 fields, each of cardinality `values`."""
    rng = random.Random(count)
    template = random_words("form", 300)
    return [
        " ".join(
            f"field{pos}value{rng.randrange(values)}" if pos % 20 == 10 else word
            for pos, word in enumerate(template)
        )
        for _ in range(count)
    ]


@pytest.fixture
def tiles(monkeypatch) -> list[pa.Table]:
    """Capture the rows that `outsiders._seat` assigns to each comparison tile."""
    captured, assign_tiles = [], outsiders._seat

    def assign_and_capture(*args):
        assigned = assign_tiles(*args)
        rows = assigned.toArrow()
        indices_by_tile = (
            rows.select(["low", "high"]).to_pandas().groupby(["low", "high"]).indices
        )
        captured.extend(rows.take(indices) for indices in indices_by_tile.values())
        return assigned

    monkeypatch.setattr(outsiders, "_seat", assign_and_capture)
    return captured


def get_compared_pairs(
    tiles: list[pa.Table], similarity: SimilarityConfig
) -> list[frozenset]:
    pairs = []
    for rows in tiles:
        ids = rows["doc_id"].to_pylist()
        for row, candidates in outsiders.Tile(rows, similarity).candidates():
            pairs += [frozenset((ids[row], ids[candidate])) for candidate in candidates]
    return pairs


def test_groups_templated_pages_exactly_with_few_comparisons(spark, tiles, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 200 * minhash.MIN_DOCUMENT_BYTES)
    texts = make_templated_pages(700, values=9)
    similarity = SimilarityConfig(3, 85)
    expected = reference_groups(texts, similarity)
    assert 50 < sum(not is_canonical for *_, is_canonical in expected) < 600
    result = group_near_duplicates(documents(spark, texts), similarity).drop("text_key")
    assert rows_of(result) == expected
    pairs = get_compared_pairs(tiles, similarity)
    assert len(tiles) > 5 and len(pairs) == len(set(pairs)) < len(texts)


def test_texts_sharing_a_doc_id_merge_their_components(spark):
    first = random_words("one", 200)
    second = random_words("other", 200)
    doc_words = [
        (1, replace_words(first, [9], 0)),
        (2, first),
        (2, second),
        (2, []),
        (3, replace_words(second, [9], 0)),
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in [*doc_words, (4, random_words("apart", 200))]
    ]
    result = group_near_duplicates(frame(spark, "documents", rows))
    groups = result.select("doc_id", "component_id").distinct()
    assert rows_of(groups) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_deduplication_keeps_one_row_per_group_and_passes_through_null_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  B"), (3, None), (4, None)]
    deduplicated = drop_near_duplicates(frame(spark, "documents", rows)).select(
        "doc_id", "text"
    )
    assert rows_of(deduplicated) == [(None, "a b"), (1, "a b"), (3, None), (4, None)]
