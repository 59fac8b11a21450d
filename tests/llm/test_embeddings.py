"""Test near-duplicate embedding detection against all-pairs comparison on random vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import embeddings
from shoppulse.llm.cross_polytope import CrossPolytopeHash, hadamard
from shoppulse.llm.embeddings import group_near_embeddings
from shoppulse.llm.queries import near_duplicate_embeddings
from tests.support import sort_rows, rows_moved, rows_of

HIGH_RECALL_HASH = CrossPolytopeHash(tables=16, polytopes=2)


def table(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def rotate_randomly(rng, vectors, angles):
    """Rotate each unit vector by its angle in a random direction."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    angles = np.reshape(angles, (-1, 1))
    return np.cos(angles) * vectors + np.sin(angles) * l2_normalize(orthogonal)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_groups(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    return [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]


def make_clustered_vectors(seed, dimensions):
    """Generate unrelated vectors, a chain, a tight cluster with outliers, a loose cluster and scaled copies."""
    rng = np.random.default_rng(seed)
    unrelated = l2_normalize(rng.normal(size=(100, dimensions)))
    chain = [unrelated[:1]]
    for _ in range(20):
        chain.append(rotate_randomly(rng, chain[-1], 0.18))
    tight = rotate_randomly(
        rng, unrelated[[1] * 200], rng.choice([0.02, 0.09, 0.11, 0.19, 0.25], 200)
    )
    loose = rotate_randomly(rng, unrelated[[2] * 120], rng.uniform(0.12, 0.17, 120))
    vectors = np.vstack(
        [unrelated, *chain, tight, loose, tight[:30], 3 * loose[:9], loose[:9]]
    )
    return rng.permutation(vectors), rng.choice(2, len(vectors), p=[0.9, 0.1])


@pytest.mark.parametrize("width", [5, 64, 100])
def test_neighbor_counts_and_groups_match_brute_force(width, side_by_side, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 48)

    def check(spark, width):
        vectors, labels = make_clustered_vectors(width, width)
        df = table(spark, zip(range(len(labels)), vectors, labels))
        assert rows_of(
            group_near_embeddings(df, hashing=HIGH_RECALL_HASH)
        ) == reference_groups(vectors, labels)

    side_by_side(check)


def test_checkpoints_survive_executor_loss(forgetful_spark):
    vectors, labels = make_clustered_vectors(1, 64)
    df = table(forgetful_spark, zip(range(len(labels)), vectors, labels))
    result = group_near_embeddings(df, hashing=HIGH_RECALL_HASH, within=F.lit("all"))
    assert rows_of(result) == reference_groups(vectors, 0 * labels)


def test_query_matches_brute_force_on_sample_table(spark, sample_tables):
    sample = pq.read_table(sample_tables / "sf0.01/embeddings.parquet").sort_by(
        "vec_id"
    )
    expected = reference_groups(
        np.array(sample["embedding"].to_pylist()), sample["label"].to_numpy()
    )
    assert (
        rows_of(near_duplicate_embeddings(spark, str(sample_tables / "sf0.01")))
        == expected
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.array_equal(hadamard(np.eye(16)), matrix)


def test_pairs_at_threshold_collide_and_unrelated_vectors_do_not():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeHash()
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    buckets = lsh.buckets(vectors)
    near_buckets = lsh.buckets(rotate_randomly(rng, vectors, math.acos(0.98)))

    def collides(a, b):
        return (a == b[..., :1]).any(axis=2) | (b == a[..., :1]).any(axis=2)

    assert collides(buckets, near_buckets).any(axis=1).mean() > 0.999
    assert (
        collides(buckets, near_buckets).mean()
        > 1.8 * collides(buckets[..., :1], near_buckets[..., :1]).mean()
    )
    assert not collides(buckets[1:], buckets[:-1]).any()
    assert np.array_equal(lsh.buckets(vectors[7:8]), buckets[7:8])


def test_shuffle_is_linear_for_large_near_duplicate_cluster(spark):
    rng, count = np.random.default_rng(0), 6000
    cluster = rotate_randomly(
        rng, l2_normalize(rng.normal(size=(1, 64)))[[0] * count], np.full(count, 0.07)
    )
    with rows_moved(spark) as metrics:
        result = group_near_embeddings(
            table(spark, [(n, row, 0) for n, row in enumerate(cluster)])
        )
        assert rows_of(result) == [(n, count - 1, 0, n == 0) for n in range(count)]
    assert metrics["shuffled"] < 100 * count


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [(None, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1)]
    rows += [(-(2**63), [1e300, 2e300], 1), (2**63 - 1, [1e-310, 2e-310], 1)]
    rows += [(30, [0.0, -1.0], 1), (31, [-0.0, -1.0], 1)]
    df = table(spark, rows).withColumns(
        dict.fromkeys(["key", "node", "kept"], F.lit("mine"))
    )
    connected = [(vec_id, 3) for vec_id in (-(2**63), 30, 30, 2**63 - 1)] + [
        (30, 1),
        (31, 1),
    ]
    expected = singletons + [(*row, -(2**63), row[0] == -(2**63)) for row in connected]
    assert rows_of(group_near_embeddings(df)) == sort_rows(expected)
    assert rows_of(group_near_embeddings(table(spark, []))) == []


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="cosine"):
        group_near_embeddings(table(spark, []), min_cosine=1.5)
    with pytest.raises(ValueError, match="no hashing"):
        CrossPolytopeHash(polytopes=1, probes=2)
