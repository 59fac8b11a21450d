"""Tests for word splitting, hashing and the suffix automaton against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.llm import frames
from shoppulse.llm.automaton import SuffixAutomaton
from shoppulse.llm.words import ALPHANUMERIC, CASE_SENSITIVE, Words
from tests.llm.corpus import split

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "abcdefgh", "é", "😀", "\x00", "-", " ", "\n", "\x0b", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), max_size=5
)


@deterministic_settings
@given(TEXTS)
def test_word_splitting_matches_reference(texts):
    def split_alphanumeric(text):
        return split(
            re.sub(rb"[^a-z0-9\x80-\xff]", b" ", (text or "").encode().lower()).decode()
        )

    for splitting, reference_split in [
        (CASE_SENSITIVE, split),
        (ALPHANUMERIC, split_alphanumeric),
    ]:
        expected = list(map(reference_split, texts))
        words = Words(pa.array(texts, pa.string()), splitting)
        assert words.counts.tolist() == list(map(len, expected))
        assert words.passages(np.arange(len(words)), 1).to_pylist() == sum(expected, [])


@deterministic_settings
@given(TEXTS, st.integers(1, 3))
def test_hashes_match_iff_ngrams_match(texts, n):
    words = Words(pa.array(texts * 2, pa.string()), CASE_SENSITIVE)
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in map(split, texts)
        for i in range(len(tokens) - n + 1)
    ]
    hashes = words.gram_hashes(n)[words.gram_starts(n)].tolist()
    assert (
        len(set(zip(ngrams * 2, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@deterministic_settings
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40), st.integers(1, 4))
def test_automaton_finds_longest_match_and_first_occurrence(text, query, length):
    automaton = SuffixAutomaton(text)
    lengths, states = automaton.matching_statistics(query)
    for end, (match_length, state) in enumerate(zip(lengths, states), 1):
        assert match_length == max(
            n for n in range(end + 1) if query[end - n : end] in text
        )
        if match_length >= length:
            assert automaton.first_starts(length)[state] == text.index(
                query[end - length : end]
            )


def test_slice_batches_preserves_rows_and_respects_size_limits():
    texts = [None, "x" * 3_000_000, *["y" * 10_000] * 300, *[""] * 5000]
    batches = list(frames.slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    for batch in batches:
        assert len(batch) <= frames.SLICE_ROWS
        assert (
            sum(len(text or "") for text in batch["text"].to_pylist()[:-1])
            <= frames.SLICE_BYTES
        )
