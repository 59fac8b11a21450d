"""Group near-duplicate embeddings by cosine similarity and count the links for each row.

1. Deduplicate identical vectors into one *node* that represents all of its copies.
2. In each hash table, index every node in its home bucket and probe that bucket plus a few more
   (see `cross_polytope`). Only ids are shuffled to find the buckets where a probe collides with
   another indexed node.
3. Collapse dense clusters into *cliques*: the nodes within half the threshold angle of the cluster
   centroid. The triangle inequality links them all, so they need no pairwise comparison.
4. Verify all other candidate pairs in double precision, in tiles of bounded size. A pair is counted
   only in the first table where it collides, and a tile returns one row per node, not per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import runs
from shoppulse.llm.cross_polytope import CrossPolytopeHash
from shoppulse.llm.frames import arrow_schema, store
from shoppulse.operators.graphs import connected_components
from shoppulse.operators.joins import lookup_join
from shoppulse.session import shuffle_partitions

# Target number of vectors on each side of a tile. Shrinks as far as MIN_BLOCK_ROWS when a tile
# would otherwise be larger than an average partition.
BLOCK_ROWS, MIN_BLOCK_ROWS = 512, 32
# Clique detection runs only on buckets with more probes than this.
DENSE_BUCKET_THRESHOLD = 32
# Margin in radians subtracted from the clique radius to allow for rounding error.
CLIQUE_MARGIN = 1e-6

_LINKS_SCHEMA = "node long, n_links long, linked_to long"


def group_near_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    within: Column | str = "label",
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for every `(vec_id, embedding)` row.

    Two rows are linked if they have the same `within` value and vector dimension, and their cosine
    similarity is at least `min_cosine`. `component_id` is the smallest id in the connected
    component, and that row is `kept`. Pairs below the threshold are never linked. The default
    hashing misses about one in 10,000 pairs at exactly 0.98, and far fewer at higher similarity.
    A lower threshold needs more hash tables.

    A row has no links if its `within` is null, or its vector is null, empty, zero or has a null or
    non-finite element. A row with a null id also has no component, and is kept. Duplicate rows are
    linked to each other, and rows with the same id share a component. Empty input returns no rows,
    and other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"the least cosine lies between 0 and 1, got {min_cosine}")
    inputs = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        (F.col(within) if isinstance(within, str) else within).alias("label"),
    )
    key_cols = F.col("label"), F.size("vector"), F.col("vector")
    rows = inputs.withColumn(
        "key",
        F.when(_is_linkable(), F.struct(F.xxhash64(*key_cols), F.hash(*key_cols))),
    )
    unique_vectors = (
        rows.filter("key IS NOT NULL")
        .groupBy("key", "vector", F.xxhash64(*key_cols[:2]).alias("space"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    nodes = store(unique_vectors.withColumn("node", F.monotonically_increasing_id()))

    collisions = store(_find_bucket_collisions(nodes, hashing))
    cliques = store(_find_cliques(collisions, nodes, min_cosine))
    all_links = store(
        _verify_candidates(collisions, cliques, nodes, min_cosine, hashing)
    ).union(_intra_clique_links(cliques))

    ids = nodes.select("node", "first_id")
    other_ids = ids.toDF("linked_to", "other_id")
    links = all_links.filter("node != linked_to").select("node", "linked_to").distinct()
    similar_pairs = lookup_join(links.join(ids, "node"), other_ids, ["linked_to"])
    totals = all_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    counts_by_key = nodes.join(totals, "node", "left").select(
        "key", "first_id", n_links.alias("n_links")
    )
    link_counts = store(
        lookup_join(rows.select("vec_id", "key"), counts_by_key, ["key"], "left").drop(
            "key"
        )
    )
    edges = similar_pairs.select("first_id", "other_id").union(
        link_counts.select("first_id", "vec_id").dropna()
    )
    roots = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "vec_id"
    )
    return link_counts.join(roots, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _is_linkable() -> Column:
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.array_size(F.array_compact("vector")) == F.array_size("vector")
    is_valid_vector = has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_vector


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision. Zero vectors stay zero."""
    matrix = np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _split_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split the rows into one group per vector dimension."""
    dims = pc.list_value_length(rows["vector"])
    return (rows.filter(pc.equal(dims, dim)) for dim in dims.unique())


def _find_bucket_collisions(nodes: DataFrame, hashing: CrossPolytopeHash) -> DataFrame:
    """Return `(bucket, table, node, is_home, visitors)` for each probe of a bucket with collisions.

    A bucket qualifies if it is some node's home bucket and its probe count, `visitors`, exceeds 1.
    """
    schema = "bucket long, table int, node long, is_home boolean"
    output_schema = arrow_schema(schema)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _split_by_dimension(batch)
        ):
            buckets = hashing.buckets(_normalize_vectors(chunk["vector"]))
            row, table, probe = np.indices(buckets.shape, np.int32).reshape(3, -1)
            bucket = buckets.ravel() ^ chunk["space"].to_numpy()[row]
            yield pa.record_batch(
                [bucket, table, chunk["node"].take(row), probe == 0], output_schema
            )

    probes = store(
        nodes.select("node", "space", "vector").mapInArrow(generate_probes, schema)
    )
    shared_buckets = (
        probes.groupBy("bucket")
        .agg(F.count("*").alias("visitors"), F.bool_or("is_home").alias("is_inhabited"))
        .filter("visitors > 1 AND is_inhabited")
    )
    return lookup_join(probes, shared_buckets.drop("is_inhabited"), ["bucket"])


def _find_cliques(
    collisions: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return `(node, copies, clique)` for the nodes close to the centroid of their dense cluster.

    A cluster is identified by its most probed bucket. Nodes that do not probe that bucket receive
    its id by label propagation through their other dense buckets.
    """
    densest_bucket = F.max("crowd").alias("crowd")
    dense_probes = collisions.filter(F.col("visitors") > DENSE_BUCKET_THRESHOLD)
    initial_labels = dense_probes.groupBy("node").agg(
        F.max(F.struct("visitors", "bucket")).alias("crowd")
    )
    bucket_labels = (
        dense_probes.join(initial_labels, "node").groupBy("bucket").agg(densest_bucket)
    )
    node_labels = (
        lookup_join(dense_probes, bucket_labels, ["bucket"])
        .groupBy("node")
        .agg(densest_bucket)
    )
    members = store(
        node_labels.join(nodes, "node").select(
            "node", "copies", "vector", F.col("crowd.bucket").alias("clique")
        )
    )
    centroids = (
        members.select("clique", F.posexplode("vector"))
        .groupBy("clique", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("clique")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "mean"))).mean.alias("centre"))
    )
    min_centroid_cosine = math.cos(max(math.acos(min_cosine) / 2 - CLIQUE_MARGIN, 0))
    schema = members.drop("vector").schema

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _split_by_dimension(batch)
        ):
            cosines = (
                _normalize_vectors(chunk["vector"])
                * _normalize_vectors(chunk["centre"])
            ).sum(axis=1)
            yield chunk.select(schema.names).filter(cosines > min_centroid_cosine)

    return lookup_join(members, centroids, ["clique"]).mapInArrow(
        filter_near_centroid, schema
    )


def _intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Return the links within each clique, with the same schema as `_verify_candidates`."""
    clique_stats = cliques.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("linked_to")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return lookup_join(cliques, clique_stats, ["clique"]).select(
        "node", n_links, "linked_to"
    )


def _verify_candidates(
    collisions: DataFrame,
    cliques: DataFrame,
    nodes: DataFrame,
    min_cosine: float,
    hashing: CrossPolytopeHash,
) -> DataFrame:
    """Return `(node, n_links, linked_to)` rows with partial counts of the links between cliques.

    Each bucket needs two comparisons: probes from outside its largest clique against all indexed
    nodes, and probes from that clique against the indexed nodes outside it. Each comparison is
    split into tiles, and small tiles are packed together.
    """
    labelled_probes = collisions.join(cliques.drop("copies"), "node", "left")
    labelled_probes = labelled_probes.withColumn("clique", F.coalesce("clique", "node"))
    multi_clique_buckets = (
        labelled_probes.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "clique")).clique.alias("main"),
            (F.sum("count") - F.max("count")).alias("strangers"),
        )
        .filter("strangers > 0")
    )
    candidates = store(lookup_join(labelled_probes, multi_clique_buckets, ["bucket"]))
    n_candidates = candidates.count()
    n_partitions = shuffle_partitions(collisions.sparkSession)
    block_rows = min(
        BLOCK_ROWS, max(MIN_BLOCK_ROWS, n_candidates // (2 * n_partitions))
    )

    is_main = F.col("clique") == F.col("main")
    n_non_main = F.col("strangers")
    roles = F.array(
        _role_struct(is_main, True, F.lit(True)),
        _role_struct(F.lit(False), False, F.col("is_home")),
        _role_struct(F.lit(True), False, F.col("is_home") & ~is_main),
    )
    assignments = candidates.select("*", F.inline(roles)).filter("applies")
    by_main = F.col("by_main")
    is_probe = F.col("is_visitor")
    sides = {
        "row": (
            is_probe,
            F.when(by_main, F.col("visitors") - n_non_main).otherwise(n_non_main),
        ),
        "column": (~is_probe, F.when(by_main, n_non_main).otherwise(F.col("visitors"))),
    }
    for name, (is_own_side, size) in sides.items():
        n_blocks = F.ceil(size / block_rows)
        own_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        assignments = assignments.withColumn(
            name, F.when(is_own_side, own_block).otherwise(all_blocks)
        )
    tiles = (
        assignments.join(nodes.select("node", "copies", "vector"), "node")
        .withColumn("row", F.explode("row"))
        .withColumn("column", F.explode("column"))
        .withColumn("tile", F.xxhash64("bucket", "by_main", "row", "column"))
        .withColumn("pack", F.pmod("tile", F.lit(n_candidates // block_rows + 1)))
    )
    # Tiles after the first in a comparison are full, so each gets its own group.
    pack_id = F.when(F.col("row") + F.col("column") > 0, F.col("tile")).otherwise(
        F.col("pack")
    )
    packs = tiles.select(
        pack_id.alias("pack"),
        "tile",
        "table",
        "is_visitor",
        "node",
        "clique",
        "copies",
        "vector",
    )

    def verify_pack(pack: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _link_tiles(chunk, min_cosine, hashing)
            for chunk in _split_by_dimension(pack)
        )

    return packs.groupBy("pack").applyInArrow(verify_pack, _LINKS_SCHEMA)


def _role_struct(by_main: Column, is_probe: bool, condition: Column) -> Column:
    return F.struct(
        by_main.alias("by_main"),
        F.lit(is_probe).alias("is_visitor"),
        condition.alias("applies"),
    )


def _link_tiles(
    pack: pa.Table, min_cosine: float, hashing: CrossPolytopeHash
) -> pa.Table:
    """Return the link count and component representative for each linked node in these tiles."""
    pack = pack.sort_by([("tile", "ascending"), ("is_visitor", "descending")])
    fields = "tile", "table", "is_visitor", "node", "clique", "copies"
    tile, table, is_probe, node, clique, copies = (
        pack[name].to_numpy() for name in fields
    )
    unit_vectors = _normalize_vectors(pack["vector"])
    pairs = []
    for start, length in zip(*runs(tile)):
        probe_end = start + is_probe[start : start + length].sum()
        end = start + length
        is_match = (
            unit_vectors[start:probe_end] @ unit_vectors[probe_end:end].T >= min_cosine
        )
        is_match &= clique[start:probe_end, None] != clique[probe_end:end]
        pairs.append(np.argwhere(is_match) + (start, probe_end))
    endpoints = np.concatenate(pairs).T
    node_ids, first_idx, inverse_idx = np.unique(
        node[endpoints], return_index=True, return_inverse=True
    )
    rows, (probe_idx, home_idx) = endpoints.ravel()[first_idx], inverse_idx.reshape(
        2, -1
    )
    if len(node_ids):
        buckets = hashing.buckets(unit_vectors[rows])
        is_first = _is_first_collision(
            buckets, probe_idx, home_idx, table[endpoints[0]]
        )
        probe_idx = probe_idx[is_first]
        home_idx = home_idx[is_first]
    n_links = np.zeros(len(node_ids), np.int64)
    np.add.at(n_links, probe_idx, copies[rows][home_idx])
    np.add.at(n_links, home_idx, copies[rows][probe_idx])
    linked_to = node_ids[_label_components(len(node_ids), probe_idx, home_idx)]
    return pa.table(
        {"node": node_ids, "n_links": n_links, "linked_to": linked_to}
    ).filter(n_links > 0)


def _is_first_collision(
    buckets: np.ndarray, probe_idx: np.ndarray, home_idx: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that did not collide in an earlier hash table.

    If two nodes probe each other's home bucket in one table, only the lower node's probe counts.
    """
    remaining = np.arange(len(table))
    for table_idx, probes in enumerate(buckets.swapaxes(0, 1)):
        a = probe_idx[remaining]
        b = home_idx[remaining]
        pair_table = table[remaining]
        a_probes_b = (probes[a] == probes[b, :1]).any(axis=1)
        b_probes_a = (probes[b] == probes[a, :1]).any(axis=1)
        collided_earlier = (table_idx < pair_table) & (a_probes_b | b_probes_a)
        remaining = remaining[
            ~(collided_earlier | (table_idx == pair_table) & b_probes_a & (b < a))
        ]
    return np.isin(np.arange(len(table)), remaining, kind="table")


def _label_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the lowest node in its component, given edges `(a, b)`."""
    labels = np.arange(count)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels
