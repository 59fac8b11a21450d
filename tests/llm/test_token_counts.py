"""Tests for token attribution against another tokenizer library's offsets, on synthetic texts."""

import os
import random
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import functions as F

from shoppulse.llm.queries import VOCABULARY_FILE
from shoppulse.llm.token_counts import SECTIONS_TYPE, count_tokens, concat_fields
from shoppulse.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXTS = ["Unbelievable tokenization\n\n  isn't it?", "naïve 日本語 😀😀 <|endoftext|>"]
TEXTS += EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def offsets():
    path = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).with_suffix(".json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = True
    reference_tokenizer.post_processor = tokenizers.processors.ByteLevel(
        trim_offsets=False
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


@pytest.mark.parametrize("crossing", ["largest", "first", "last"])
def test_crossing_rule_assigns_each_token_to_one_section(spark, offsets, crossing):
    rng = random.Random(3)
    rows = [
        (
            n,
            text,
            [("part", *sorted(rng.sample(range(-2, 45), 2))) for _ in range(n % 5)],
        )
        for n, text in enumerate(TEXTS * 7)
    ]
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, spans {SECTIONS_TYPE}"
    )
    results = collect_by_doc_id(
        count_tokens(docs, Tokenizer(VOCABULARY_FILE), F.col("spans"), crossing)
    )
    for doc_id, text, spans in rows:
        counts, n_crossing = [0] * len(spans), 0
        for start, end in offsets(text):
            overlaps = [min(end, right) - max(start, left) for _, left, right in spans]
            if candidates := [n for n, size in enumerate(overlaps) if size > 0]:
                largest = overlaps.index(max(overlaps))
                section_by_rule = {
                    "largest": largest,
                    "first": candidates[0],
                    "last": candidates[-1],
                }
                counts[section_by_rule[crossing]] += 1
                n_crossing += overlaps[section_by_rule[crossing]] < end - start
        row = results[doc_id]
        assert [section["n_tokens"] for section in row["sections"]] == counts
        assert (row["n_tokens"], row["n_crossing"]) == (len(offsets(text)), n_crossing)
        assert row["n_outside"] == row["n_tokens"] - sum(counts)


def test_fields_are_encoded_together(spark):
    schema = "doc_id long, a string, b string, c string"
    df = spark.createDataFrame([(1, "to", None, "gether")], schema)
    concatenated_df = concat_fields(df, ["a", "b", "c"], separator="")
    row = count_tokens(
        concatenated_df, Tokenizer(VOCABULARY_FILE), F.col("sections")
    ).first()
    assert (row.n_tokens, row.n_crossing) == (1, 1)
    assert row.sections == [("a", 0, 2, 0), ("b", 2, 2, 0), ("c", 2, 8, 1)]


def test_defaults_to_line_sections_and_handles_long_whitespace_runs(spark):
    docs = documents(spark, ["one two\nthree", "one" + " " * 1_200_000 + "two"])
    results = collect_by_doc_id(count_tokens(docs, Tokenizer(VOCABULARY_FILE)))
    lines = [tuple(line.values()) for line in results[0]["sections"]]
    assert (
        lines == [("line", 0, 7, 2), ("line", 8, 13, 1)]
        and results[0]["n_outside"] == 1
    )
    assert results[1]["n_tokens"] == 1_200_001
