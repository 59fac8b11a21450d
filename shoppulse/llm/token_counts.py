"""Count tokens per field or section by tokenizing each document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to the document total. Instead, token character spans are range-joined with section spans, and a
token that overlaps several sections is assigned to exactly one of them.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.llm.arrays import (
    lengths_to_offsets,
    lists_by_row,
    concat_ranges,
    runs,
    to_struct_array,
)
from shoppulse.llm.frames import ColumnMapping, map_slices
from shoppulse.llm.tokenizer import Tokenizer

LINE_PATTERN = r"(?P<line>[^\n]+)"
SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
TOKEN_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>"""

CrossingPolicy = Literal["largest", "first", "last"]
"""How to assign a token that overlaps several sections: to the one with the largest character
overlap (ties go to the first), or to the one listed first or last."""


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate string columns into `text`, with spans in `sections`. Nulls count as empty."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        sections.append(F.struct(F.lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return df.withColumns(
        {
            "text": F.concat_ws(separator, *values),
            "sections": F.array(*sections).cast(SECTIONS_TYPE),
        }
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: str | Column = LINE_PATTERN,
    crossing_policy: CrossingPolicy = "largest",
) -> DataFrame:
    """Return `(doc_id, n_tokens, n_crossing, n_outside, sections)` for each input row.

    `sections` is either a regex whose matches define the sections, named after the last matched
    group, or a column of `(name, start, end)` spans in code points. Each section is returned with
    its `n_tokens`. These counts plus `n_outside` (tokens that overlap no section) sum to the
    document total. `n_crossing` counts tokens that extend beyond their assigned section.

    Null and empty texts have zero tokens, and long texts are not truncated. Spans are clipped to
    the text, and null bounds are treated as 0. Spans may overlap, in which case `crossing_policy`
    also breaks ties. Duplicate rows and null ids are counted normally, empty input produces empty
    output, and other columns are ignored.
    """
    if crossing_policy not in get_args(CrossingPolicy):
        raise ValueError(
            f"crossing must be one of {get_args(CrossingPolicy)}, got {crossing_policy!r}"
        )
    pattern = sections if isinstance(sections, str) else None
    section_cols = (
        [sections.cast(SECTIONS_TYPE).alias("sections")] if pattern is None else []
    )
    input_df = docs.select("doc_id", "text", *section_cols)

    def count_batch_tokens(batch: pa.RecordBatch) -> ColumnMapping:
        texts = batch["text"].fill_null("").to_pylist()
        spans = (
            _sections_from_column(batch["sections"])
            if pattern is None
            else _sections_from_pattern(pattern, texts)
        )
        return {
            "doc_id": batch["doc_id"],
            **_assign_tokens_to_sections(tokenizer, texts, *spans, crossing_policy),
        }

    schema = StructType(
        [input_df.schema["doc_id"], *StructType.fromDDL(TOKEN_COUNTS_SCHEMA)]
    )
    return map_slices(input_df, count_batch_tokens, schema)


def _sections_from_pattern(pattern: str, texts: list[str]) -> tuple:
    """Return the row index, name, start and end of each regex match."""
    find_matches = regex.compile(pattern).finditer
    matches = [
        (row, match) for row, text in enumerate(texts) for match in find_matches(text)
    ]
    positions = np.array(
        [(row, *match.span()) for row, match in matches], np.int64
    ).reshape(-1, 3)
    names = pa.array([match.lastgroup for _, match in matches], pa.string())
    return positions[:, 0], names, positions[:, 1], positions[:, 2]


def _sections_from_column(sections: pa.Array) -> tuple:
    """Return the row index, name, start and end of each section in the column."""
    names, starts, ends = sections.flatten().flatten()
    rows = pc.list_parent_indices(sections).to_numpy()
    return rows, names, starts.fill_null(0).to_numpy(), ends.fill_null(0).to_numpy()


def _assign_tokens_to_sections(
    tokenizer: Tokenizer,
    texts: list[str],
    rows: np.ndarray,
    names: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    crossing_policy: CrossingPolicy,
) -> ColumnMapping:
    """Count tokens per section with a range join on offsets into the concatenated texts."""
    encoded = [tokenizer.encode(text) for text in texts]
    token_starts, token_ends = tokenizer.spans(np.concatenate(encoded))
    lengths = np.array([len(text) for text in texts])
    starts = starts.clip(0, lengths[rows])
    ends = ends.clip(starts, lengths[rows])
    text_offsets = lengths_to_offsets(lengths)[rows]
    left = text_offsets + starts
    right = text_offsets + ends

    first_tokens = np.searchsorted(token_ends, left, side="right")
    counts = np.where(
        left < right, np.searchsorted(token_starts, right) - first_tokens, 0
    )
    token_idx = concat_ranges(first_tokens, counts)
    section_idx = np.repeat(np.arange(len(rows)), counts)
    chars_outside = np.maximum(left[section_idx] - token_starts[token_idx], 0)
    chars_outside += np.maximum(token_ends[token_idx] - right[section_idx], 0)

    ambiguous = np.flatnonzero(np.bincount(token_idx)[token_idx] > 1)
    sort_keys = {"largest": chars_outside, "first": section_idx, "last": -section_idx}
    ranked = ambiguous[
        np.lexsort((sort_keys[crossing_policy][ambiguous], token_idx[ambiguous]))
    ]
    is_assigned = np.ones(len(token_idx), bool)
    is_assigned[np.delete(ranked, runs(token_idx[ranked])[0])] = False

    section_counts = np.bincount(section_idx[is_assigned], minlength=len(rows))
    n_tokens = np.array([len(tokens) for tokens in encoded])
    section_structs = to_struct_array(
        name=names, start=starts, end=ends, n_tokens=section_counts
    )
    return {
        "n_tokens": n_tokens,
        "n_crossing": np.bincount(
            rows[section_idx[is_assigned & (chars_outside > 0)]], minlength=len(texts)
        ),
        "n_outside": n_tokens
        - np.bincount(rows, section_counts, len(texts)).astype(np.int64),
        "sections": lists_by_row(rows, len(texts), section_structs),
    }
