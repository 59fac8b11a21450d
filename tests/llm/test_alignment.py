"""Test token alignment against whole-text encoding and byte-range comparison on synthetic texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoppulse.llm import alignment, queries
from shoppulse.llm.merge_path import merge_ends, split_diagonals
from shoppulse.llm.vocabularies import (
    ByteLevelBpe,
    SentencePieceVocabulary,
    SpacePrefixedTexts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    table,
    write_tables,
)
from tests.support import sort_rows, rows_of

TOKENIZER_EDGE_CASES = [
    " ",
    "  ",
    "a ",
    " a",
    "a  b",
    "a \n b",
    "it 's",
    "<|endoftext|> <s>",
    "a▁b",
]
TOKENIZER_EDGE_CASES += [
    "\xa0 \xa0 x",
    "\u3000  \u3000",
    "日本 語 の",
    "Привет, мир",
    "<0x41>",
    "\ufffd\ufeff",
]
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'s",
    "12",
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "é",
    "😀",
    ".",
]


@pytest.fixture(scope="module")
def pair():
    return ByteLevelBpe(queries.BYTE_LEVEL_FILE), SentencePieceVocabulary(
        queries.PIECES_FILE
    )


@pytest.fixture(scope="module")
def plain_tokens():
    """Return an encoder giving each library's `(id, end offset)` list, empty if unencodable."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    bpe = tokenizers.Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_LEVEL_FILE))
    bpe.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECES_FILE)
    )

    def byte_length(piece):
        return (
            1
            if sp.is_byte(piece)
            else len(sp.id_to_piece(piece).replace("▁", " ").encode())
        )

    def encode(text):
        if not text or "▁" in text:
            return [], []
        a_encoding = bpe.encode(" " + text, add_special_tokens=False)
        b_ids = sp.encode(text)
        a_ends = accumulate(map(len, a_encoding.tokens))
        b_ends = accumulate(map(byte_length, b_ids))
        return list(zip(a_encoding.ids, a_ends)), list(zip(b_ids, b_ends))

    return encode


def reference_alignment_rows(rows, plain_tokens):
    def group_tokens(tokens, boundaries):
        groups = [[]]
        for token, end in tokens:
            groups[-1].append(token)
            groups += [[]] * (end in boundaries)
        return groups[:-1]

    aligned = []
    for doc_id, text in rows:
        a, b = plain_tokens(text)
        boundaries = {end for _, end in a} & {end for _, end in b}
        aligned.append(
            (
                doc_id,
                len(a),
                len(b),
                list(zip(group_tokens(a, boundaries), group_tokens(b, boundaries))),
            )
        )
    counts = Counter((a[-1], b[-1]) for *_, groups in aligned for a, b in groups)
    max_counts = {b_id: n for (_, b_id), n in reversed(counts.most_common())}
    for *doc_fields, groups in aligned:
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = text and hashlib.sha256(text.encode()).hexdigest()
        sums = sum(n == max_count for n, max_count in link_counts), sum(
            n for n, _ in link_counts
        )
        yield *doc_fields, len(groups), len(link_counts), *sums, digest


def test_query_matches_reference_alignment(
    spark, sample_tables, plain_tokens, tmp_path
):
    sample = pq.read_table(sample_tables / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(300)]
    long_texts = [
        " ".join(random_words("long", 250_000)),
        "z" * 20_000,
        " " * 5000,
        "a," * 60_000,
    ]
    rows = list(
        enumerate(
            sample + EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES + random_texts + long_texts
        )
    )
    rows += [(3, "x"), (3, "x"), (None, "x")]
    with_extra_column = table("documents", rows).append_column(
        "groups", [["mine"] * len(rows)]
    )
    result = queries.aligned_tokens(
        spark, write_tables(tmp_path, {"documents": with_extra_column})
    )
    assert rows_of(result) == sort_rows(reference_alignment_rows(rows, plain_tokens))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(pair, plain_tokens, texts):
    texts = [text for text in texts if "▁" not in text]
    prefixed_texts = SpacePrefixedTexts(pa.array(texts, pa.string()))
    for side, vocabulary in enumerate(pair):
        packed, is_exact = vocabulary.encode(prefixed_texts)
        ids = [
            np.frombuffer(row, vocabulary.id_type).tolist()
            for row in packed.to_pylist()
        ]
        assert ids == [
            [token_id for token_id, _ in plain_tokens(text)[side]] for text in texts
        ]
        assert is_exact.all()


END_OFFSETS = st.sets(st.integers(1, 39)).map(
    lambda ends: np.array([*sorted(ends), 40])
)


@given(END_OFFSETS, END_OFFSETS, st.integers(1, 9))
def test_merge_path_matches_pairwise_overlaps_for_any_chunk_size(
    a_ends, b_ends, chunk_size
):
    boundaries = set(a_ends) & set(b_ends)
    expected = []
    for a, (a_start, a_end) in enumerate(zip([0, *a_ends], a_ends)):
        for b, (b_start, b_end) in enumerate(zip([0, *b_ends], b_ends)):
            if max(a_start, b_start) < (end := min(a_end, b_end)):
                expected.append(
                    (a, b, end, a_end == b_end, sum(pos < end for pos in boundaries))
                )
    assert list(zip(*vars(merge_ends(a_ends, b_ends, chunk_size)).values())) == expected

    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    a_counts = accumulate((side == "a" for _, side in merged), initial=0)
    assert list(split_diagonals(a_ends, b_ends, np.arange(len(merged) + 1))) == list(
        a_counts
    )


def test_overlaps_cover_all_bytes_of_each_token(spark, pair, plain_tokens):
    texts = ["Unbelievably, 12345 😀 cats", None, "naïve  spacing\n"]
    encoded = alignment.encode_with_both_tokenizers(documents(spark, texts), *pair)
    result = collect_by_doc_id(
        alignment.token_overlaps(encoded.withColumn("overlaps", F.lit(0)), *pair)
    )
    for doc_id, text in enumerate(texts):
        overlaps = result[doc_id]["overlaps"]
        ends = list(accumulate(overlap["n_bytes"] for overlap in overlaps))
        for side, tokens in zip("ab", plain_tokens(text)):
            last_ends = {overlap[side]: end for overlap, end in zip(overlaps, ends)}
            assert last_ends == {index: end for index, (_, end) in enumerate(tokens)}
        assert [overlap["group"] for overlap in overlaps[:1]] == [0] * bool(text)


def test_scores_new_text_with_link_counts_from_another_corpus(spark, pair):
    def encode(*texts):
        return alignment.encode_with_both_tokenizers(documents(spark, texts), *pair)

    counts = alignment.count_links(encode("the the and"), *pair)
    row = alignment.align_groups(encode("the house"), counts, *pair).first()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 1, 2)


def test_rejects_tokenizer_that_drops_spaces():
    with pytest.raises(ValueError, match="word by word"):
        ByteLevelBpe("word_bpe_49k.json")
