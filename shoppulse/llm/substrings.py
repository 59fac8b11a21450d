"""Deduplicate substrings across a corpus using suffix automata built on reference shards.

The corpus is matched against itself, but streaming every document through every shard would be
quadratic. Instead, each sliding window of words gets an *anchor*, the minimum hash of its short
n-grams (a minimizer). Identical windows have the same anchor, and the first *section* containing an
anchor is its *owner*. A section is a document, or a bounded-length chunk of a long document.

1. The passages around an owner's repeated anchors go into a reference shard of bounded size.
2. Every passage with those anchors is streamed through that shard's suffix automaton. The matching
   statistics identify which windows the shard contains and where they first occur.
3. A window missing from the shard may still be duplicated in later documents. These windows go
   through the same steps again, using the hash of the whole window as the anchor.

Anchors are only used for partitioning. Matching compares the actual words, so the result is exact.
"""

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.llm.arrays import (
    lengths_to_offsets,
    lists_by_row,
    runs,
    mix64,
    to_struct_array,
)
from shoppulse.llm.automaton import SuffixAutomaton
from shoppulse.llm.frames import (
    ColumnMapping,
    arrow_schema,
    join_results,
    map_slices,
    slice_batches,
    store,
    text_key,
)
from shoppulse.llm.words import CASE_SENSITIVE, Words
from shoppulse.operators.joins import lookup_join
from shoppulse.session import shuffle_partitions

# A passage's position in the corpus. `start` is its word offset within the document.
POSITION_COLUMNS = ("doc_id", "text_key", "start")
PASSAGE_SCHEMA = "doc_id long, text_key long, start long, text string"
# `end` is set for repeated spans; `text` is set for passages that are still unresolved.
MATCH_RESULT_SCHEMA = f"{PASSAGE_SCHEMA}, end long"
REMOVAL_STATS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These affect performance only, never the result."""

    anchor_words: int = 8
    """Anchor n-gram size. Smaller values give fewer anchors but more chance matches."""
    shard_bytes: int = 1 << 18
    """Average bytes of text per automaton."""
    section_words: int = 1 << 15
    """Words per section. A section's passages are never split across shards, so this bounds how
    far a shard can exceed `shard_bytes`."""
    broadcast_shards: int = 16
    """Number of the hottest automata to broadcast, among those at most twice the average size.
    Passages for the other shards are shuffled."""
    lane_bytes: int = 1 << 21
    """Bytes of shuffled text per salt bucket. Each bucket builds its own copy of the automaton."""


def remove_repeats(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text. Words
    are split on ASCII whitespace and compared exactly. The remaining text keeps its whitespace.
    Each row is returned with all its columns, plus `n_words`, `n_removed` and `removed` (the
    maximal half-open spans of removed words). These overwrite existing columns of the same names.

    Null and empty texts are unchanged and have zero words, and long texts are not truncated. Rows
    with a null id are unchanged and excluded from matching. Rows with the same id are ordered by
    text hash within each section; identical rows get identical results. Empty input produces
    empty output.
    """
    stats_cols = StructType.fromDDL(REMOVAL_STATS_SCHEMA).names
    return _remove_repeated_spans(docs.drop(*stats_cols), min_words, sharding).select(
        "row.*", *stats_cols
    )


def drop_repeats(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Like `remove_repeats`, but keep only the input columns and drop rows that lose all words."""
    deduped_df = _remove_repeated_spans(docs, min_words, sharding)
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select("row.*")


def _remove_repeated_spans(
    docs: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each deduplicated document as a `row` struct, along with its removal statistics."""
    if min_words < 1:
        raise ValueError(f"min_words must be positive, got {min_words}")
    grouped_spans = _find_repeated_spans(docs, min_words, sharding).groupBy(
        "doc_id", "text_key"
    )
    spans_df = grouped_spans.agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    row_struct = F.struct("doc.*").withField("text", F.lit("")).alias("row")
    joined_df = join_results(docs, spans_df, "left").select(
        row_struct, "doc.text", "result.removed"
    )
    schema = StructType(
        [*joined_df.drop("removed").schema, *StructType.fromDDL(REMOVAL_STATS_SCHEMA)]
    )
    deduped_df = map_slices(joined_df, _remove_spans, schema)
    return deduped_df.withColumn("row", F.col("row").withField("text", F.col("text")))


def _find_repeated_spans(
    docs: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the spans covered by repeated windows. Spans may overlap."""
    passages = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_key(), F.lit(0).cast("long").alias("start"), "text"
    )
    span_dfs = []
    # A third iteration is only needed if two different windows have a hash collision.
    for iteration in count():
        anchor_words = min_words if iteration else min(sharding.anchor_words, min_words)
        partitioner = _AnchorPartitioner(
            min_words, anchor_words, sharding.section_words, iteration
        )
        routed = store(_route_passages(passages, partitioner))
        results_df = store(_match(routed, min_words, sharding))
        span_dfs.append(results_df.filter(F.col("end").isNotNull()))
        passages = results_df.filter(F.col("end").isNull()).drop("end")
        if passages.isEmpty():
            return reduce(DataFrame.union, span_dfs)


@dataclass(frozen=True)
class _AnchorPartitioner:
    window_words: int
    anchor_words: int
    section_words: int
    seed: int

    def stretches(self, words: Words, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the anchor, first word and window count of each run of windows sharing an anchor.

        A new occurrence of the anchor also starts a new run, so identical windows never share one.
        """
        hashes = mix64(words.gram_hashes(self.anchor_words) + np.uint64(self.seed))
        min_hashes = hashes.copy()
        max_offset = self.window_words - self.anchor_words
        for offset in range(1, max_offset + 1):
            np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
        anchors = min_hashes[windows]
        occurrence_ids = np.cumsum(hashes[windows + max_offset] == anchors)
        run_starts, run_lengths = runs(anchors, words.rows[windows], occurrence_ids)
        return anchors[run_starts].view(np.int64), windows[run_starts], run_lengths

    def postings(self, piece: pa.RecordBatch) -> ColumnMapping:
        """Return each passage's distinct anchors, their first section and count (capped at 2)."""
        words = Words(piece["text"], CASE_SENSITIVE)
        anchors, first_words, _ = self.stretches(
            words, words.gram_starts(self.window_words)
        )
        order = np.argsort(anchors, kind="stable")
        anchors = anchors[order]
        rows = words.rows[first_words[order]]
        run_starts, counts = runs(anchors, rows)
        rows = rows[run_starts]
        first_occurrence = first_words[order[run_starts]]
        start = piece["start"].to_numpy()[rows]
        return {
            "anchor": anchors[run_starts],
            "doc_id": piece["doc_id"].take(rows),
            "start": start,
            "section": (start + first_occurrence - words.bounds[rows])
            // self.section_words,
            "uses": np.minimum(counts, 2),
        }

    def owned_passages(self, piece: pa.RecordBatch) -> ColumnMapping:
        """Return runs of windows with repeated anchors, split at each owner or section change."""
        words = Words(piece["text"], CASE_SENSITIVE)
        windows = words.gram_starts(self.window_words)
        anchors, _, lengths = self.stretches(words, windows)
        repeated_anchors, *owner_fields = piece["owners"].flatten().flatten()
        owner_idx = np.repeat(
            pc.index_in(anchors, repeated_anchors).fill_null(-1).to_numpy(), lengths
        )
        windows, owner_idx = windows[owner_idx >= 0], owner_idx[owner_idx >= 0]
        owner_id, owner_section = (
            field.to_numpy()[owner_idx] for field in owner_fields
        )
        positions = _corpus_positions(piece, words, windows)
        section = positions["start"] // self.section_words
        gaps = windows - np.arange(len(windows))
        starts, counts = runs(
            gaps, words.rows[windows], section, owner_id, owner_section
        )
        owner_hash = (
            mix64(owner_id[starts].view(np.uint64)).view(np.int64)
            ^ owner_section[starts]
        )
        return {
            **{name: values[starts] for name, values in positions.items()},
            "text": words.passages(windows[starts], counts + self.window_words - 1),
            "owner": owner_hash,
            "is_owners": (
                (owner_id == positions["doc_id"]) & (owner_section == section)
            )[starts],
        }


def _corpus_positions(
    piece: pa.RecordBatch, words: Words, word_idx: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert word indices within the batch `piece` to corpus positions."""
    rows = words.rows[word_idx]
    positions = {name: piece[name].to_numpy()[rows] for name in POSITION_COLUMNS}
    return {**positions, "start": positions["start"] + word_idx - words.bounds[rows]}


def _route_passages(passages: DataFrame, partitioner: _AnchorPartitioner) -> DataFrame:
    """Extract candidate duplicates from `passages`, keyed by a hash of their anchors' `owner`."""
    schema = "anchor long, doc_id long, start long, section int, uses long"
    postings_df = map_slices(passages.drop("text_key"), partitioner.postings, schema)
    # Pack (doc_id, section) into one number so min() uses hash aggregation; a struct needs a sort.
    min_key = F.col("first")
    max_sections = F.lit(1 << 31)
    packed_key = F.col("doc_id").cast("decimal(19)") * max_sections + F.col("section")
    section = F.pmod(min_key, max_sections)
    owners_df = (
        postings_df.groupBy("anchor")
        .agg(F.min(packed_key).alias("first"), F.sum("uses").alias("n"))
        .filter("n > 1")
        .select(
            "anchor",
            F.call_function("div", min_key - section, max_sections).alias("owner_id"),
            section.cast("long").alias("owner_section"),
        )
    )
    grouped = lookup_join(postings_df, owners_df, ["anchor"]).groupBy("doc_id", "start")
    passage_owners_df = grouped.agg(
        F.collect_set(F.struct(*owners_df.columns)).alias("owners")
    )
    candidates_df = lookup_join(passages, passage_owners_df, ["doc_id", "start"])
    schema = f"{PASSAGE_SCHEMA}, owner long, is_owners boolean"
    routed = map_slices(candidates_df, partitioner.owned_passages, schema)
    passage_section = F.floor(F.col("start") / partitioner.section_words)
    return routed.withColumns(
        {"section": passage_section, "size": F.octet_length("text")}
    )


class _Shard:
    """Suffix automaton over the owner passages assigned to one shard, in corpus order."""

    def __init__(self, passages: pa.Table, min_words: int):
        sort_cols = "doc_id", "section", "text_key", "start"
        passages = passages.sort_by([(name, "ascending") for name in sort_cols])
        # End each passage with an empty sentinel word so matches cannot cross passage boundaries.
        texts = [
            [*text.split(), b""]
            for text in passages["text"].cast(pa.binary()).to_pylist()
        ]
        self.min_words = min_words
        self.places = {name: passages[name].to_numpy() for name in POSITION_COLUMNS}
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self.automaton = SuffixAutomaton(word for text in texts for word in text)
        self.origins = self.automaton.first_starts(min_words)

    def match(
        self, piece: pa.RecordBatch, target: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans of `piece` that first occur elsewhere, then the unmatched passages."""
        words = Words(piece["text"], CASE_SENSITIVE)
        lengths, states = self.automaton.matching_statistics(words.normal.split())
        windows = words.gram_starts(self.min_words)
        is_matched = lengths[windows + self.min_words - 1] >= self.min_words
        matched = windows[is_matched]

        shard_offsets = self.origins[states[matched + self.min_words - 1]]
        passage_idx = np.searchsorted(self.bounds, shard_offsets, side="right") - 1
        first_pos = {name: values[passage_idx] for name, values in self.places.items()}
        first_pos["start"] = (
            first_pos["start"] + shard_offsets - self.bounds[passage_idx]
        )
        current_pos = _corpus_positions(piece, words, matched)
        is_repeat = np.logical_or.reduce(
            [first_pos[name] != current_pos[name] for name in POSITION_COLUMNS]
        )

        starts, sizes = self._spans(words, matched[is_repeat])
        spans = _corpus_positions(piece, words, starts)
        repeats = {
            **spans,
            "text": pa.nulls(len(starts)),
            "end": spans["start"] + sizes,
        }
        yield pa.RecordBatch.from_pydict(repeats, target)
        starts, sizes = self._spans(words, windows[~is_matched])
        unmatched = {
            "text": words.passages(starts, sizes),
            "end": pa.nulls(len(starts)),
        }
        yield pa.RecordBatch.from_pydict(
            {**_corpus_positions(piece, words, starts), **unmatched}, target
        )

    def _spans(
        self, words: Words, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each run of consecutive windows."""
        starts, counts = runs(windows - np.arange(len(windows)), words.rows[windows])
        return windows[starts], counts + self.min_words - 1


def _match(routed: DataFrame, min_words: int, sharding: ShardingConfig) -> DataFrame:
    """Match each routed passage against the automaton of its owner's shard."""
    is_reference = F.col("is_owners")
    reference_bytes = F.sum(F.when(is_reference, F.col("size")))
    shard_count = (
        routed.agg(reference_bytes).first()[0] or 0
    ) // sharding.shard_bytes + 1
    passages = routed.withColumn(
        "shard", F.pmod(F.xxhash64("owner"), F.lit(shard_count))
    )
    sizes_df = passages.groupBy("shard").agg(
        reference_bytes.alias("held"), F.sum("size").alias("streamed")
    )
    broadcastable_df = sizes_df.filter(F.col("held") <= 2 * sharding.shard_bytes)
    hot_shards = broadcastable_df.orderBy(F.desc("streamed"), "shard").take(
        sharding.broadcast_shards
    )
    is_broadcast = F.col("shard").isin([row.shard for row in hot_shards])

    salt_counts_df = sizes_df.select(
        "shard", F.ceil(F.col("streamed") / sharding.lane_bytes).alias("lanes")
    )
    broadcast_df = passages.filter(is_broadcast)
    shuffle_df = passages.filter(~is_broadcast)
    shuffle_df = lookup_join(shuffle_df, salt_counts_df, ["shard"])
    results_df = _match_by_broadcast(
        broadcast_df.filter(is_reference), broadcast_df, min_words
    )
    return results_df.union(
        _match_by_salted_shuffle(shuffle_df.filter(is_reference), shuffle_df, min_words)
    )


def _match_by_broadcast(
    held: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Build automata from `held` on executors and broadcast them to avoid shuffling `passages`."""
    target = arrow_schema(MATCH_RESULT_SCHEMA)

    def build_shard(rows: pa.Table) -> pa.Table:
        serialized = zlib.compress(cloudpickle.dumps(_Shard(rows, min_words)), level=1)
        return pa.table({"shard": rows["shard"][:1], "packed": [serialized]})

    partitioned_df = held.repartition(shuffle_partitions(held.sparkSession), "shard")
    automata_df = partitioned_df.groupBy("shard").applyInArrow(
        build_shard, "shard long, packed binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_id = shard = None
        for batch in slice_batches(batches):
            shard_ids = batch["shard"].to_numpy()
            for start, length in zip(*runs(shard_ids)):
                if loaded_id != shard_ids[start]:
                    loaded_id = shard_ids[start]
                    shard = pickle.loads(zlib.decompress(automata.value[loaded_id]))
                yield from shard.match(batch.slice(start, length), target)

    return passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, MATCH_RESULT_SCHEMA
    )


def _match_by_salted_shuffle(
    held: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Salt each shard's passages into `lanes` buckets, each of which builds its own automaton."""
    target = arrow_schema(MATCH_RESULT_SCHEMA)

    def match_group(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        shard = _Shard(build_side, min_words)
        results = (
            shard.match(batch, target)
            for batch in slice_batches(probe_side.to_batches())
        )
        return pa.Table.from_batches(
            [batch for batches in results for batch in batches], target
        )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    salt = F.pmod(F.xxhash64(*POSITION_COLUMNS), F.col("lanes")).alias("lane")
    build_groups = held.select(
        "shard", all_salts, "section", *POSITION_COLUMNS, "text"
    ).groupBy("shard", "lane")
    probe_df = passages.select("shard", salt, *POSITION_COLUMNS, "text")
    probe_groups = probe_df.toDF(*probe_df.columns).groupBy("shard", "lane")
    return build_groups.cogroup(probe_groups).applyInArrow(
        match_group, MATCH_RESULT_SCHEMA
    )


def _remove_spans(piece: pa.RecordBatch) -> ColumnMapping:
    """Merge each row's `removed` spans and delete them, with trailing whitespace, from its text."""
    words = Words(piece["text"], CASE_SENSITIVE)
    rows = pc.list_parent_indices(piece["removed"]).to_numpy()
    start_counts, end_counts = (
        np.bincount(words.bounds[rows] + boundary.to_numpy(), minlength=len(words) + 1)
        for boundary in piece["removed"].flatten().flatten()
    )
    removed = np.flatnonzero(np.cumsum(start_counts - end_counts))
    starts, lengths = runs(removed - np.arange(len(removed)), words.rows[removed])
    first_words = removed[starts]
    rows = words.rows[first_words]

    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.original))[
        first_words + lengths
    ]
    byte_ranges = zip(
        rows, words.starts[first_words], np.minimum(next_word_starts, text_ends[rows])
    )
    retained_parts = [[] for _ in text_ends]
    cursors = words.text_starts.tolist()
    for row, start, end in byte_ranges:
        retained_parts[row].append(words.original[cursors[row] : start])
        cursors[row] = end
    texts = [
        b"".join([*parts, words.original[start:end]])
        for parts, start, end in zip(retained_parts, cursors, text_ends)
    ]
    offsets = first_words - words.bounds[rows]
    return {
        "row": piece["row"],
        "text": pc.if_else(
            piece["text"].is_valid(), pa.array(texts, pa.string()), None
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(words.rows[removed], minlength=len(piece)),
        "removed": lists_by_row(
            rows, len(piece), to_struct_array(start=offsets, end=offsets + lengths)
        ),
    }
