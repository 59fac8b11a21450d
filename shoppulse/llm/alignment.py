"""Align the tokens of two tokenizers, A and B, to transfer labels or logits between them.

Shared token boundaries split a text into *groups*: the shortest sequences of A tokens and B tokens
that cover the same bytes. The last A token and last B token of a group form a *link*. Link counts
over the corpus identify the best matching A token for each B token.

`encode_with_both_tokenizers` is the expensive step, so persist its result before reusing it. The
other functions preserve their input columns and align the rows with `merge_path`.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.llm.arrays import lengths_to_offsets, runs, to_struct_array
from shoppulse.llm.frames import ColumnMapping, map_slices, map_texts
from shoppulse.llm.merge_path import merge_ends
from shoppulse.llm.vocabularies import SpacePrefixedTexts, Vocabulary, concat_binaries

# Separator before an id, by position: within a side, first B id, first in a group, first in a row.
_SEPARATORS = ",", "|", ";", ""
# Vocabulary metadata needed for alignment: the packed id dtype and each token's length in bytes.
_Layout = tuple[np.dtype, np.ndarray]


def encode_with_both_tokenizers(
    docs: DataFrame, a: Vocabulary, b: Vocabulary
) -> DataFrame:
    """Encode each space-prefixed `text` with A and B, returning `(doc_id, n_a, n_b, a_ids, b_ids)`.

    Ids are packed into binary as their vocabulary's `id_type`, which is much cheaper for Spark to
    transfer than arrays.

    Special token strings are treated as plain text. A text has no tokens if it is null, empty, or
    does not round-trip byte for byte through both tokenizers. Very long texts are encoded word by
    word. Duplicate rows and null ids get no special handling, empty input returns no rows, and
    other columns are ignored.
    """

    def encode(texts: pa.Array) -> ColumnMapping:
        prefixed = SpacePrefixedTexts(texts)
        (a_ids, a_is_exact), (b_ids, b_is_exact) = a.encode(prefixed), b.encode(
            prefixed
        )
        a_ids, b_ids = (
            pc.if_else(a_is_exact & b_is_exact, ids, b"") for ids in (a_ids, b_ids)
        )
        return {
            "n_a": pc.divide(pc.binary_length(a_ids), a.id_type.itemsize),
            "n_b": pc.divide(pc.binary_length(b_ids), b.id_type.itemsize),
            "a_ids": a_ids,
            "b_ids": b_ids,
        }

    schema = "n_a long, n_b long, a_ids binary, b_ids binary"
    return map_texts(docs.select("doc_id", "text"), encode, schema)


def token_overlaps(encoded: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Add `overlaps`: the ordered pairs of A and B tokens that overlap, each by `n_bytes` bytes.

    Token and `group` indices are zero-based within each row.
    """

    def compute_overlaps(aligned: _AlignedBatch) -> ColumnMapping:
        path = aligned.path
        bounds = np.searchsorted(path.a, aligned.a.bounds)

        def to_row_relative(indices: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
            return indices - np.repeat(row_offsets[:-1], np.diff(bounds)).astype(
                np.int32
            )

        overlaps = to_struct_array(
            a=to_row_relative(path.a, aligned.a.bounds),
            b=to_row_relative(path.b, aligned.b.bounds),
            n_bytes=np.diff(path.end, prepend=0).astype(np.int32),
            group=to_row_relative(path.group, aligned.group_bounds),
        )
        return {"overlaps": pa.ListArray.from_arrays(bounds, overlaps)}

    schema = "overlaps array<struct<a: int, b: int, n_bytes: int, group: int>>"
    return _add_columns(encoded, a, b, compute_overlaps, schema)


def count_links(encoded: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Count the links for each id pair, returning `(a_id, b_id, n, is_best)`.

    `is_best` flags the most frequent A id for each B id, including ties. In any link, one token is
    a byte suffix of the other, so the row count is bounded by the total token length of the two
    vocabularies, regardless of corpus size.
    """
    layouts = _get_vocab_layouts(a, b)

    def count_batch_links(batch: pa.RecordBatch) -> ColumnMapping:
        links = np.sort(_AlignedBatch(batch, *layouts).links)
        starts, counts = runs(links)
        return {
            "a_id": links[starts] >> 32,
            "b_id": links[starts] & 0xFFFFFFFF,
            "n": counts,
        }

    schema = "a_id int, b_id int, n long"
    partial = map_slices(
        encoded.select("a_ids", "b_ids"), count_batch_links, schema, _encoded_bytes
    )
    totals = partial.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))
    return totals.withColumn(
        "is_best", F.col("n") == F.max("n").over(Window.partitionBy("b_id"))
    )


def align_groups(
    encoded: DataFrame, link_counts: DataFrame, a: Vocabulary, b: Vocabulary
) -> DataFrame:
    """Add each row's groups and link frequency statistics, using the output of `count_links`.

    `groups` formats the ids as `a1,a2|b1;a3|b2,b3` and is empty for rows without tokens. `n_groups`
    and `n_links` count the groups and links, `n_best` counts the links flagged `is_best`, and
    `count_sum` sums the counts of all links. Links missing from `link_counts` count as zero.
    """
    table = link_counts.toArrow()
    a_ids, b_ids, n, is_best = (
        table[name].to_numpy() for name in ("a_id", "b_id", "n", "is_best")
    )
    link_index = pd.Index(_pack_id_pairs(a_ids, b_ids))
    counts = np.append(n, 0)
    best_flags = np.append(is_best, False)
    all_ids = range(max(len(a.spellings), len(b.spellings)))
    id_strings = pa.array(
        [f"{sep}{n}" for n in all_ids for sep in _SEPARATORS], pa.large_binary()
    )

    def compute_group_stats(aligned: _AlignedBatch) -> ColumnMapping:
        indices = link_index.get_indexer(aligned.links)
        link_bounds = np.searchsorted(aligned.a.lasts, aligned.a.bounds)
        return {
            "groups": aligned.listing(id_strings),
            "n_groups": np.diff(aligned.group_bounds),
            "n_links": np.diff(link_bounds),
            "n_best": np.diff(lengths_to_offsets(best_flags[indices])[link_bounds]),
            "count_sum": np.diff(lengths_to_offsets(counts[indices])[link_bounds]),
        }

    schema = "groups string, n_groups long, n_links long, n_best long, count_sum long"
    return _add_columns(encoded, a, b, compute_group_stats, schema)


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _get_vocab_layouts(*vocabularies: Vocabulary) -> list[_Layout]:
    return [
        (vocab.id_type, pc.binary_length(vocab.spellings).to_numpy())
        for vocab in vocabularies
    ]


def _encoded_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.add(pc.binary_length(batch["a_ids"]), pc.binary_length(batch["b_ids"]))


class _TokenBatch:
    """One tokenizer's tokens for a batch of rows, flattened and indexed across the whole batch."""

    lasts: np.ndarray
    """Index of the last token in each group."""

    def __init__(self, packed: pa.Array, id_type: np.dtype, token_lengths: np.ndarray):
        rows = packed.fill_null(b"").to_pylist()
        self.ids = np.frombuffer(b"".join(rows), id_type)
        self.bounds = lengths_to_offsets([len(row) for row in rows]) // id_type.itemsize
        self.ends = np.cumsum(token_lengths.take(self.ids))


class _AlignedBatch:
    """An aligned batch of rows. Row ends are token boundaries on both sides, so no group spans rows."""

    def __init__(self, batch: pa.RecordBatch, a: _Layout, b: _Layout):
        self.a = _TokenBatch(batch["a_ids"], *a)
        self.b = _TokenBatch(batch["b_ids"], *b)
        self.path = path = merge_ends(self.a.ends, self.b.ends)
        self.a.lasts, self.b.lasts = path.a[path.closes], path.b[path.closes]
        self.links = _pack_id_pairs(self.a.ids[self.a.lasts], self.b.ids[self.b.lasts])
        first_overlaps = np.searchsorted(path.a, self.a.bounds)
        self.group_bounds = np.append(path.group, len(self.links))[first_overlaps]

    def listing(self, id_strings: pa.Array) -> pa.Array:
        """Format each row's groups as text. `id_strings` has every id with each separator prefix."""
        a, b = self.a, self.b
        sizes = np.column_stack(
            [np.diff(side.lasts, prepend=-1) for side in (a, b)]
        ).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = a.ids, b.ids

        starts = lengths_to_offsets(sizes)
        row_bounds = a.bounds + b.bounds
        sep_indices = np.zeros(len(ids) + 1, np.int32)
        (
            sep_indices[starts[1::2]],
            sep_indices[starts[0::2]],
            sep_indices[row_bounds],
        ) = (1, 2, 3)
        formatted_ids = id_strings.take(len(_SEPARATORS) * ids + sep_indices[:-1])
        return concat_binaries(formatted_ids, row_bounds).cast(pa.string())


def _add_columns(
    encoded: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    compute_columns: Callable[[_AlignedBatch], ColumnMapping],
    schema: str,
) -> DataFrame:
    """Add the columns returned by `compute_columns`, replacing any with the same names."""
    layouts = _get_vocab_layouts(a, b)
    added_schema = StructType.fromDDL(schema)
    base_df = encoded.drop(*added_schema.names)

    def append_columns(batch: pa.RecordBatch) -> ColumnMapping:
        return dict(zip(batch.column_names, batch.columns)) | compute_columns(
            _AlignedBatch(batch, *layouts)
        )

    return map_slices(
        base_df,
        append_columns,
        StructType([*base_df.schema, *added_schema]),
        _encoded_bytes,
    )
