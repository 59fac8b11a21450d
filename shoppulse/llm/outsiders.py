"""Link MinHash candidates that remain disconnected after comparison with their pivots.

An *outsider* is a neighbourhood member outside its largest connected component. Pages generated
from one template are each outsiders in dozens of neighbourhoods, yet very few pairs are similar.

1. Assign each document to one *block* of similarly sized documents from its neighbourhoods.
2. Merge shingles that occur in exactly the same documents into one weighted *feature*. Shingles
   unique to a document only count towards its size. Overlaps stay exact, and a template collapses
   to one feature.
3. Pair two blocks into a *tile* if they share a neighbourhood in which an outsider passes the size
   filter. A document pair is therefore in at most one tile, however many bands it shares.
4. Apply prefix filtering in each tile: index each document's *prefix* (its rarest features) and
   compare only pairs with enough prefix overlap, first on signatures and then on all features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lists_by_row,
    concat_ranges,
    runs,
)
from shoppulse.llm.frames import store
from shoppulse.llm.similarity import SimilarityConfig
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, sum_before

POSTINGS_SCHEMA = "block long, shingle long, n long, holders long"
PASSTHROUGH_COLUMNS = [
    "block",
    "doc_id",
    "component",
    "is_outsider",
    "signature",
    "size",
]
PROFILES_SCHEMA = (
    "block long, doc_id long, component long, is_outsider boolean, signature binary, size long, "
    "room long, features array<long>, weights array<long>"
)


def link_outsiders(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return `(a, b)` edges between components, with the same connectivity as all outsider links.

    `members` has `(pivot, doc_id, component, is_outsider, family)`. Documents in a `family` share
    blocks, which saves work where their neighbourhoods overlap. `texts` has `(doc_id, text_key,
    text, n_shingles, signature, weight)`, and each block's total weight is about `block_bytes`.
    """

    def link_tile(rows: pa.Table) -> pa.Table:
        return Tile(rows, similarity).links()

    profiles = store(
        _build_profiles(
            _assign_blocks(members, texts, block_bytes), _TextProfiler(similarity)
        )
    )
    tiled_profiles = _seat(profiles.filter("room > 0"), members)
    return tiled_profiles.groupBy("low", "high").applyInArrow(
        link_tile, "a long, b long"
    )


def _assign_blocks(members: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per member text, with its block and an identifying `holder` fingerprint."""
    documents = members.groupBy("doc_id").agg(
        F.min("family").alias("family"),
        F.min("component").alias("component"),
        F.max("is_outsider").alias("is_outsider"),
    )
    rows = store(documents.join(texts.filter("n_shingles > 0"), "doc_id"))
    timeline = Timeline.of(
        rows, ["family"], ["is_outsider", "n_shingles", "doc_id", "text_key"]
    )
    with_offsets = timeline.scan(ahead=sum_before(F.col("weight"))).rows
    derived_cols = {
        "block": F.xxhash64("family", F.floor(F.col("ahead") / block_bytes)),
        "holder": F.xxhash64("doc_id", "text_key"),
        "size": F.col("n_shingles"),
    }
    return with_offsets.withColumns(derived_cols).select(
        *PASSTHROUGH_COLUMNS, "holder", "text"
    )


@dataclass(frozen=True)
class _TextProfiler:
    similarity: SimilarityConfig

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's shingles in ascending order, and the row index of each."""
        sets = self.similarity.shingle_sets(block["text"])
        shingles = np.concatenate(sets).view(np.int64)
        order = np.argsort(shingles)
        return (
            shingles[order],
            np.repeat(np.arange(len(sets)), list(map(len, sets)))[order],
        )

    def postings(self, block: pa.Table) -> pa.Table:
        """Return each shingle in a block with its document count and document-set fingerprint."""
        shingles, rows = self._shingles(block)
        starts, counts = runs(shingles)
        doc_set_hashes = np.bitwise_xor.reduceat(
            block["holder"].to_numpy()[rows], starts
        )
        block_ids = pa.repeat(block["block"][0], len(starts))
        return pa.table(
            {
                "block": block_ids,
                "shingle": shingles[starts],
                "n": counts,
                "holders": doc_set_hashes,
            }
        )

    def profiles(self, block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        """Return each text's features, rarest first, and maximum matching set size (`room`)."""
        shingles, rows = self._shingles(block)
        indices = (
            pc.index_in(shingles, shared_shingles["shingle"]).fill_null(-1).to_numpy()
        )
        rows, indices = rows[indices >= 0], indices[indices >= 0]
        counts, features = (
            shared_shingles[name].to_numpy()[indices] for name in ("n", "holders")
        )
        order = np.lexsort((features, counts, rows))
        starts, weights = runs(rows[order], features[order])
        feature_rows = rows[order[starts]]
        features = features[order[starts]]

        percent = self.similarity.percent
        shared_counts = np.bincount(rows, minlength=len(block))
        profile = {
            "room": shared_counts * (100 + percent) // percent
            - block["size"].to_numpy(),
            "features": lists_by_row(feature_rows, len(block), features),
            "weights": lists_by_row(feature_rows, len(block), weights),
        }
        return pa.table(
            {**{name: block[name] for name in PASSTHROUGH_COLUMNS}, **profile}
        )


def _build_profiles(texts: DataFrame, profiler: _TextProfiler) -> DataFrame:
    """Convert texts to features. Each shingle is shuffled once per block, not once per document."""
    blocks = texts.select("block", "holder", "text").groupBy("block")
    postings = store(
        blocks.applyInArrow(lambda block: profiler.postings(block), POSTINGS_SCHEMA)
    )
    totals = postings.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.bit_xor("holders").alias("holders")
    )
    shared_shingles = lookup_join(
        postings.select("block", "shingle"), totals.filter("n > 1"), ["shingle"]
    )
    cogrouped = texts.groupBy("block").cogroup(shared_shingles.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, shared: profiler.profiles(block, shared), PROFILES_SCHEMA
    )


def _seat(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each profile to its block's `(low, high)` tiles that may have an outsider link."""
    doc_sizes = profiles.select("doc_id", "block", "size", "room")
    size_bounds = (
        members.join(doc_sizes, "doc_id")
        .groupBy("pivot", "block", "is_outsider")
        .agg(F.min("size").alias("least"), F.max("room").alias("most"))
    )
    outsider_bounds = F.struct("block", "least", "most").alias("own")
    block_pairs = lookup_join(
        size_bounds,
        size_bounds.filter("is_outsider").select("pivot", outsider_bounds),
        ["pivot"],
    )
    feasible = block_pairs.filter("least <= own.most AND own.least <= most")
    block_cols = "block", "own.block"
    tiles = feasible.select(
        F.least(*block_cols).alias("low"), F.greatest(*block_cols).alias("high")
    ).distinct()
    tile_blocks = F.explode(F.array_distinct(F.array("low", "high")))
    return lookup_join(profiles, tiles.withColumn("block", tile_blocks), ["block"])


class Tile:
    """Documents from one or two blocks, with an inverted index of their prefixes.

    Each prefix is long enough that the remaining features (the suffix) cannot meet the similarity
    threshold alone. The overlap of two documents is at most their prefix overlap plus the larger of
    their suffix weights (`rests`).
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.rows = rows
        self.similarity = similarity
        self.sizes = rows["size"].to_numpy()
        features, weights = (
            rows[name].combine_chunks() for name in ("features", "weights")
        )
        self.counts = features.value_lengths().to_numpy()
        self.bounds = lengths_to_offsets(self.counts)
        self.weights = weights.flatten().to_numpy()
        feature_ids, self.features = np.unique(
            features.flatten().to_numpy(), return_inverse=True
        )

        feature_rows = np.repeat(np.arange(len(rows)), self.counts)
        cum_weights = lengths_to_offsets(self.weights)
        suffix_weights = cum_weights[self.bounds[feature_rows + 1]] - cum_weights[:-1]
        self.in_prefix = (
            100 * suffix_weights >= similarity.percent * self.sizes[feature_rows]
        )
        self.rests = np.bincount(
            feature_rows, self.weights * ~self.in_prefix, len(rows)
        )
        prefix_features = self.features[self.in_prefix]
        self.holders = feature_rows[self.in_prefix][np.argsort(prefix_features)]
        self.holder_bounds = lengths_to_offsets(
            np.bincount(prefix_features, minlength=len(feature_ids))
        )

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each outsider and the rows that pass the prefix filter, without duplicate pairs."""
        blocks = self.rows["block"].to_numpy()
        in_low, in_high = (
            blocks == self.rows[side][0].as_py() for side in ("low", "high")
        )
        is_unvisited = np.ones(len(blocks), bool)
        for row in np.flatnonzero(self.rows["is_outsider"].to_numpy()):
            is_unvisited[row] = False
            others, prefix_overlaps = self._prefix_overlaps(row)
            max_overlaps = prefix_overlaps + np.maximum(
                self.rests[others], self.rests[row]
            )
            is_eligible = (
                is_unvisited[others] & (in_high if in_low[row] else in_low)[others]
            )
            others = others[is_eligible & self._suffices(max_overlaps, row, others)]
            if len(others):
                yield row, others

    def links(self) -> pa.Table:
        """Return verified links that each merge two previously disconnected components."""
        component_ids, labels = np.unique(
            self.rows["component"].to_numpy(), return_inverse=True
        )
        signatures = self.similarity.unpack(self.rows["signature"])
        links = []
        for row, others in self.candidates():
            disconnected = others[labels[others] != labels[row]]
            candidates = self.similarity.agreeing(signatures, row, disconnected)
            if len(candidates):
                matches = candidates[
                    self._suffices(self._overlaps(row, candidates), row, candidates)
                ]
                matched_labels = distinct(labels[matches])
                links += [
                    (component_ids[labels[row]], other_id)
                    for other_id in component_ids[matched_labels]
                ]
                labels[np.isin(labels, matched_labels)] = labels[row]
        edges = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    def _prefix_overlaps(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose prefix overlaps that of `row`, and the shared shingle counts."""
        indices = np.arange(self.bounds[row], self.bounds[row + 1])
        indices = indices[self.in_prefix[indices]]
        starts = self.holder_bounds[self.features[indices]]
        lengths = self.holder_bounds[self.features[indices] + 1] - starts
        posting_rows = self.holders[concat_ranges(starts, lengths)]
        overlaps = np.bincount(posting_rows, np.repeat(self.weights[indices], lengths))
        others = np.flatnonzero(overlaps)
        return others, overlaps[others]

    def _overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        row_features = self.features[self.bounds[row] : self.bounds[row + 1]]
        indices = concat_ranges(self.bounds[others], self.counts[others])
        shared_weights = self.weights[indices] * np.isin(
            self.features[indices], row_features
        )
        return np.add.reduceat(
            shared_weights, lengths_to_offsets(self.counts[others])[:-1]
        )

    def _suffices(
        self, overlaps: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return self.similarity.suffices(overlaps, self.sizes[row] + self.sizes[others])
