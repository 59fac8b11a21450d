"""Build a trie of conversation prefixes to measure savings from prefix caching or tree packing.

1. A conversation is a path of *steps*: one for the root and one per turn. Very long paths are split
   into *segments* at fixed depths. Only turn fingerprints and sizes are shuffled.
2. A node with many conversations is *shared*. Segments are sharded by their first unshared node, so
   everything below that node is colocated. Fully shared segments are spread across shards.
3. Each shard builds a double-array trie from its segments and aggregates it bottom-up.
4. Shared nodes span many shards. Once-per-node metrics are counted only in the shard with the
   node's minimum `conv_id`, so all partial aggregates can be summed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.arrays import runs
from shoppulse.llm.double_array import ROOT, DoubleArrayTrie
from shoppulse.llm.frames import store
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, count_before, first_after, sum_before
from shoppulse.session import shuffle_partitions

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ends array<long>, is_partial boolean"
)


@dataclass(frozen=True)
class TrieSharding:
    """Partitioning settings. These do not affect the result."""

    shard_steps: int = 1 << 16
    """Average number of steps per shard."""
    shared_from: int = 64
    """Minimum number of conversations for a node to be treated as shared."""
    stretch_turns: int = 256


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie whose nodes are keyed by their minimum `conv_id` and their `depth`."""

    nodes: DataFrame
    """`(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)`.

    The last two aggregate over the node's subtree, including the node itself. Each node saves its
    turn's size times `n_convs - 1`.
    """
    endings: DataFrame
    """`(member_id, conv_id, depth)`: the terminal node of each conversation."""


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    sharding: TrieSharding = TrieSharding(),
) -> PrefixTrie:
    """Build a trie from `(conv_id, turn, role, text)`, with one node per distinct prefix of turns.

    `conversations` may list additional `conv_id`s, which have no turns and end at the root. A
    turn's `size` defaults to its length in code points. Turns are compared by 64-bit fingerprint.

    A null role or text is treated as empty. Turns are ordered by `turn`, nulls first, with ties
    broken by fingerprint. Duplicate rows count as separate turns, and rows with a null `conv_id`
    are dropped. Texts and conversations may have any length. Empty input produces no nodes, not
    even a root, and extra columns are ignored.
    """
    steps = _build_trie_steps(
        turns, conversations, F.length("text") if size is None else size
    )
    n_shards = max(
        steps.count() // sharding.shard_steps,
        4 * shuffle_partitions(turns.sparkSession),
    )
    segments = store(_assign_shards(steps, n_shards, sharding))
    segment_length = sharding.stretch_turns
    shard_nodes = store(
        _compute_partial_nodes(
            _with_deeper_sums(segments, segment_length), segment_length
        )
    )

    node_keys = ["conv_id", "depth"]
    merged = (
        shard_nodes.where("is_partial")
        .groupBy(node_keys)
        .agg(
            F.max("parent_conv_id").alias("parent_conv_id"),
            *(F.sum(c).alias(c) for c in _SUM_COLUMNS),
        )
    )
    nodes = shard_nodes.where("NOT is_partial").select(merged.columns).union(merged)
    return PrefixTrie(
        nodes, shard_nodes.select(F.explode("ends").alias("member_id"), *node_keys)
    )


def _build_trie_steps(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return `(conv_id, depth, turn_key, size, is_last)` per step, with the root at depth 0."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed_turns = store(
        turns.where(F.isnotnull("conv_id")).select(
            conv_id,
            F.when(F.isnull("turn"), 1).otherwise(2).alias("tier"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
            F.xxhash64(F.octet_length(role), role, text).alias("turn_key"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    roots = conv_ids.distinct().withColumns(
        dict.fromkeys(hashed_turns.columns[1:], F.lit(0))
    )
    order_by = ["tier", "turn", "turn_key"]
    path = Timeline.of(
        hashed_turns.union(roots), ["conv_id"], order_by, spread_like=hashed_turns
    ).scan(depth=count_before(F.lit(True)), next_key=first_after(F.col("turn_key")))
    is_last = F.isnull("next_key").alias("is_last")
    return store(path.rows.select("conv_id", "depth", "turn_key", "size", is_last))


def _assign_shards(
    steps: DataFrame, n_shards: int, sharding: TrieSharding
) -> DataFrame:
    """Annotate each step with its segment's start depth (`top`) and `shard`.

    A segment starts with the last step of the previous one. `symbol` identifies the whole prefix at
    that first step, and the turn elsewhere. For a shared node, `owner` and `all_end` are aggregated
    over all its conversations.
    """
    # A prefix fingerprint is the sum of 92-bit hashes of its (turn, depth) pairs.
    step_hash = F.xxhash64("turn_key", "depth").cast("decimal(19)") * (1 << 28)
    step_hash = (step_hash + F.hash("turn_key", "depth")).cast("decimal(28)")
    prefix_sums = (
        Timeline.of(steps, ["conv_id"], ["depth"])
        .scan(above=sum_before(step_hash))
        .rows
    )
    prefixes = prefix_sums.withColumn("opening", F.col("above") + step_hash).drop(
        "above"
    )
    shared_nodes = (
        prefixes.groupBy("depth", "opening")
        .agg(
            F.count("*").alias("members"),
            F.min("conv_id").alias("owner"),
            F.bool_and("is_last").alias("all_end"),
        )
        .where(F.col("members") >= sharding.shared_from)
    )
    depth = F.col("depth")
    segment_length = sharding.stretch_turns
    start = depth - depth % segment_length
    starts = F.when(
        (start == depth) & (depth > 0), F.array(start - segment_length, start)
    ).otherwise(F.array(start))
    segments = lookup_join(prefixes, shared_nodes, ["depth", "opening"], "left")
    segments = segments.withColumn("top", F.explode(starts))

    unshared_prefix = F.when(F.isnull("owner"), F.struct("depth", "opening"))
    first_unshared = F.min(unshared_prefix).over(Window.partitionBy("conv_id", "top"))
    shard_hash = F.when(
        first_unshared.isNull(), F.xxhash64("conv_id", "top")
    ).otherwise(F.xxhash64(first_unshared))
    symbol = F.when(depth == F.col("top"), F.xxhash64("opening")).otherwise(
        F.col("turn_key")
    )
    return segments.select(
        F.pmod(shard_hash, F.lit(n_shards)).alias("shard"),
        "conv_id",
        "top",
        "depth",
        symbol.alias("symbol"),
        "size",
        "is_last",
        F.isnotnull("owner").alias("is_shared"),
        F.coalesce("owner", "conv_id").alias("owner"),
        F.coalesce("all_end", "is_last").alias("all_end"),
    )


def _with_deeper_sums(segments: DataFrame, segment_length: int) -> DataFrame:
    """Add each conversation's totals from deeper segments to the last step of each segment.

    The totals of a segment's first node are attributed to its minimum `conv_id`, which also passes
    through every ancestor. They therefore reach the root in one pass, for any number of segments.
    """
    zero_sums = {"deeper_leaves": F.lit(0), "deeper_saved": F.lit(0)}
    deep_segments = segments.where("top > 0").withColumns(zero_sums)
    if deep_segments.isEmpty():
        return segments.withColumns(zero_sums)
    segment_roots = _compute_partial_nodes(deep_segments, segment_length).where(
        F.col("depth") % segment_length == 0
    )
    sum_cols = {"deeper_leaves": "n_leaves", "deeper_saved": "saved_tokens"}
    segment_starts = deep_segments.where("depth = top").select("conv_id", "depth")
    segment_totals = (
        segment_roots.unionByName(segment_starts, allowMissingColumns=True)
        .groupBy("conv_id", "depth")
        .agg(*(F.sum(metric).alias(metric) for metric in sum_cols.values()))
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    deeper_sums = segment_totals.select(
        "conv_id",
        "depth",
        (F.col("depth") - segment_length).alias("top"),
        *(
            F.sum(metric).over(bottom_up_window).alias(name)
            for name, metric in sum_cols.items()
        ),
    )
    return segments.join(deeper_sums, ["conv_id", "depth", "top"], "left").fillna(
        0, list(sum_cols)
    )


def _compute_partial_nodes(segments: DataFrame, segment_length: int) -> DataFrame:
    shards = segments.groupBy("shard")
    return shards.applyInArrow(
        lambda steps: _compute_shard_nodes(steps, segment_length), _PARTIAL_NODE_SCHEMA
    )


def _build_double_array_trie(
    symbols: np.ndarray, levels: list[np.ndarray]
) -> tuple[DoubleArrayTrie, np.ndarray]:
    """Return the trie and each step's state, given contiguous segments indexed by level."""
    # Encode turns in order of first appearance, level by level, to keep sibling codes close.
    level_order = np.concatenate(levels)
    codes = np.empty(len(symbols), np.int64)
    codes[level_order] = pd.factorize(symbols[level_order])[0]
    trie = DoubleArrayTrie()
    states = np.empty(len(symbols), np.int64)
    for level, steps in enumerate(levels):
        parents = states[steps - 1] if level else np.full(len(steps), ROOT)
        trie.branch(parents, codes[steps])
        states[steps] = trie.step(parents, codes[steps])
    return trie, states


def _compute_shard_nodes(steps: pa.Table, segment_length: int) -> pa.Table:
    """Return one shard's nodes with their partial aggregates.

    The last node of a full segment is only a stub here: it counts as its parent's child and
    propagates the deeper sums, but its own metrics come from the segment that it starts.
    """
    steps = steps.sort_by([(name, "ascending") for name in ("conv_id", "top", "depth")])
    cols = {name: steps[name].to_numpy() for name in steps.column_names}
    level = cols["depth"] - cols["top"]
    by_level = np.argsort(level, kind="stable")
    levels = np.split(by_level, runs(level[by_level])[0][1:])
    trie, states = _build_double_array_trie(cols["symbol"], levels)

    def sum_by_state(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(trie.check), np.int64)
        np.add.at(sums, states, values)
        return sums

    # Steps are sorted by id, so a state's first step has its minimum `conv_id` in this shard.
    nodes, first_steps = np.unique(states, return_index=True)
    owner_ids = np.zeros(len(trie.check), np.int64)
    owner_ids[nodes] = cols["owner"][first_steps]
    is_owner = cols["conv_id"] == owner_ids[states]
    in_segment = level < segment_length
    is_leaf = sum_by_state(~cols["all_end"])[states] == 0
    n_children = np.bincount(trie.check[states[is_owner]], minlength=len(owner_ids))
    n_leaves = sum_by_state((in_segment & is_owner & is_leaf) + cols["deeper_leaves"])
    saved_tokens = sum_by_state(
        (in_segment & ~is_owner) * cols["size"] + cols["deeper_saved"]
    )
    for children in (np.unique(states[steps]) for steps in levels[:0:-1]):
        np.add.at(n_leaves, trie.check[children], n_leaves[children])
        np.add.at(saved_tokens, trie.check[children], saved_tokens[children])

    terminal_steps = np.flatnonzero(cols["is_last"] & in_segment)
    terminal_steps = terminal_steps[np.argsort(states[terminal_steps], kind="stable")]
    terminal_offsets = np.append(
        np.searchsorted(states[terminal_steps], nodes), len(terminal_steps)
    )
    return pa.table(
        {
            "conv_id": owner_ids[nodes],
            "depth": cols["depth"][first_steps],
            "parent_conv_id": pa.array(
                owner_ids[trie.check[nodes]], mask=level[first_steps] == 0
            ),
            "n_convs": sum_by_state(in_segment)[nodes],
            "n_children": n_children[nodes],
            "n_leaves": n_leaves[nodes] * in_segment[first_steps],
            "saved_tokens": saved_tokens[nodes] * in_segment[first_steps],
            "ends": pa.ListArray.from_arrays(
                terminal_offsets, cols["conv_id"][terminal_steps]
            ),
            "is_partial": cols["is_shared"][first_steps]
            | (level[first_steps] % segment_length == 0),
        }
    )
