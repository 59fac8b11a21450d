"""Test the prefix trie against brute-force prefix enumeration on synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoppulse.llm import prefix_trie
from shoppulse.llm.digests import digest_ids
from shoppulse.llm.double_array import FREE, ROOT, DoubleArrayTrie
from shoppulse.llm.prefix_trie import TrieSharding, build_prefix_trie
from tests.llm.corpus import frame
from tests.support import sort_rows, rows_of

SHARDINGS = {
    "usual": TrieSharding(),
    "nothing shared": TrieSharding(shared_from=10**6, stretch_turns=3),
    "short stretches": TrieSharding(shard_steps=20, shared_from=4, stretch_turns=2),
    "everything shared": TrieSharding(shard_steps=50, shared_from=1, stretch_turns=1),
}


def reference_trie(
    conversations: dict[int, list[tuple]],
) -> tuple[list[tuple], list[tuple]]:
    """Return the trie nodes and the terminal node of each conversation, a `(role, text)` list."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(node not in parents for node in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        parent = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        nodes.append(
            (
                min(ids),
                len(prefix),
                parent,
                len(ids),
                parents.count(prefix),
                n_leaves,
                saved_tokens,
            )
        )
    terminals = (
        (n, min(ids_by_prefix[tuple(turns)]), len(turns))
        for n, turns in conversations.items()
    )
    return sort_rows(nodes), sort_rows(terminals)


def make_branching_conversations() -> dict[int, list[tuple]]:
    rng = random.Random(3)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "né 😀"),
        ("use", "rhi"),
        ("", ""),
    ]
    long_conv = rng.choices(messages, k=40)
    all_turns = [
        rng.choices(messages, [9, 3, 1, 1, 1], k=rng.randrange(8)) for _ in range(200)
    ]
    all_turns += [
        long_conv,
        long_conv,
        long_conv[:31],
        long_conv[:30],
        [*long_conv[:17], ("bot", "other"), *long_conv[:9]],
    ]
    all_turns += [messages[:4]] * 80
    return dict(zip(rng.sample(range(-500, 500), len(all_turns)), all_turns))


def build_trie_rows(spark, conversations, sharding):
    rows = [
        (n, 2 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids = frame(spark, "conversations", [(conv_id,) for conv_id in conversations])
    trie = build_prefix_trie(
        frame(spark, "conversations", rows[::-1]), ids, sharding=sharding
    )
    return rows_of(trie.nodes), rows_of(trie.endings)


@pytest.mark.parametrize("sharding", SHARDINGS)
def test_nodes_match_brute_force_prefix_enumeration(
    sharding, tiny_pieces, side_by_side
):
    def check(spark, sharding):
        conversations = make_branching_conversations()
        assert build_trie_rows(
            spark, conversations, SHARDINGS[sharding]
        ) == reference_trie(conversations)

    side_by_side(check)


def test_skewed_conversations_survive_executor_loss(forgetful_spark, tiny_pieces):
    long_conv = [("user", f"line {n % 7}") for n in range(300)]
    conversations = {
        5: long_conv,
        2: long_conv[:130],
        9: [*long_conv[:64], ("bot", "bye")],
        1: [],
    }
    sharding = TrieSharding(stretch_turns=16)
    assert build_trie_rows(forgetful_spark, conversations, sharding) == reference_trie(
        conversations
    )


def test_hot_prefix_and_duplicate_conversations_are_balanced_across_shards(spark):
    rows = [(n, 0, "system", "be kind") for n in range(3000)]
    rows += [(n, 1, "user", "hi" if n % 2 else f"question {n}") for n in range(3000)]
    steps = prefix_trie._build_trie_steps(
        frame(spark, "conversations", rows), None, F.length("text")
    )
    shard_sizes = (
        prefix_trie._assign_shards(steps, 10, TrieSharding()).groupBy("shard").count()
    )
    assert all(700 < size < 1100 for _, size in rows_of(shard_sizes))


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [(2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)]
    rows += [(3, 0, "a", "x"), (3, 0, "b", "y"), (4, 7, "b", "y"), (4, 7, "a", "x")]
    turns = frame(spark, "conversations", rows).withColumns(
        {"depth": F.lit(9), "size": F.lit(2)}
    )
    assert rows_of(build_prefix_trie(turns).nodes) == [
        (1, 0, None, 4, 2, 2, 1_000_002),
        (1, 1, 1, 2, 1, 1, 1_000_000),
        (1, 2, 1, 2, 1, 1, 1_000_000),
        (2, 3, 1, 1, 0, 1, 0),
        (3, 1, 1, 2, 1, 1, 2),
        (3, 2, 3, 2, 0, 1, 1),
    ]
    custom_size_nodes = build_prefix_trie(turns, size=F.col("size")).nodes
    assert custom_size_nodes.filter("depth = 0").first().saved_tokens == 8
    assert rows_of(build_prefix_trie(turns.limit(0)).nodes) == []


@given(
    st.lists(
        st.lists(st.integers(0, 700), min_size=3, max_size=3), min_size=1, max_size=60
    )
)
def test_double_array_trie_contains_exactly_the_inserted_sequences(sequences):
    codes = np.array(sequences) % [3, 701, 5]
    trie, states, transitions = DoubleArrayTrie(), np.full(len(codes), ROOT), {}
    for level in codes.T:
        trie.branch(states, level)
        children = trie.step(states, level)
        transitions |= dict(zip(zip(states, level), children))
        states = children
    assert sorted(transitions.values()) == list(np.flatnonzero(trie.check != FREE)[1:])
    for state in {ROOT, *transitions.values()}:
        next_states = trie.step(np.full(701, state), np.arange(701))
        assert list(next_states) == [
            transitions.get((state, code), FREE) for code in range(701)
        ]


def test_digest_matches_sha256_across_many_id_ranges(spark):
    ids = sorted(random.Random(0).sample(range(-(10**8), 10**8), 30_000))
    df = spark.createDataFrame(
        [("many", n) for n in ids] + [(None, 7)], "key string, id long"
    )
    texts = {None: "7", "many": ",".join(map(str, ids))}
    expected = [
        (key, hashlib.sha256(text.encode()).hexdigest()) for key, text in texts.items()
    ]
    assert rows_of(digest_ids(df, ["key"], "id", "digest")) == expected
