"""Iterative graph algorithms, checkpointed to limit recomputation after executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.joins import lookup_join
from shoppulse.session import materialize

# Number of PageRank iterations between checkpoints. These also reuse one shuffle of the edges.
CHECKPOINT_INTERVAL = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of `(a, b)` edges to the smallest node in its component, as `(node, root)`.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges and
    shorten paths geometrically.
    """
    oriented_edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_parents = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, root_parents, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("has_root")).union(
        edges.select("root", F.lit(False))
    )
    violates_star = (F.bool_or("has_root") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(violates_star).filter("tangled").isEmpty()


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Run a breadth-first search from `(node)` sources over `(node, hub)` memberships.

    Nodes that share a hub are one hop apart. Traversing the bipartite graph avoids expanding a
    high-degree hub into node pairs. Returns `(node, hops, source)` for the nearest source, breaking
    ties by the smallest ID.
    """
    memberships = materialize(memberships.distinct())
    frontier = visited = materialize(
        sources.select(
            "node", F.lit(0).cast("long").alias("hops"), F.col("node").alias("source")
        )
    )
    min_source = F.min("source").alias("source")
    for hops in range(1, max_hops + 1):
        hubs = (
            lookup_join(memberships, frontier, ["node"]).groupBy("hub").agg(min_source)
        )
        neighbours = (
            lookup_join(memberships, hubs, ["hub"]).groupBy("node").agg(min_source)
        )
        unvisited = neighbours.join(visited, "node", "left_anti")
        frontier = materialize(unvisited.withColumn("hops", F.lit(hops).cast("long")))
        visited = visited.unionByName(frontier)
    return visited


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank on `(node, target, weight)` edges, as `(node, score)` summing to 1.

    Probability mass that follows no edge, including all the mass of a dangling node, is distributed
    uniformly. It is held in a virtual teleport node with a null ID, which transitions like the
    average node and is redistributed only at the end. Each iteration therefore needs one join and
    no global aggregate.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(F.explode(F.array("node", "target")).alias("node")).distinct()
    )
    node_count = nodes.count()
    transitions = materialize(
        _transition_probabilities(edges, nodes, node_count, damping)
    )

    ranks = _teleport_node(nodes).withColumn("held", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        ranks = (
            lookup_join(transitions, ranks, ["node"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("held") * F.col("share")).alias("held"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_mass = ranks.filter("node IS NULL").agg(F.sum("held")).first()[0]
    score = F.coalesce("held", F.lit(0.0)) + F.try_divide(
        F.lit(teleport_mass), F.lit(node_count)
    )
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _teleport_node(nodes: DataFrame) -> DataFrame:
    null_id = F.lit(None).cast(nodes.schema["node"].dataType)
    return nodes.sparkSession.range(1, numPartitions=1).select(null_id.alias("node"))


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return node-to-`target` transition probabilities (`share`), including the teleport node."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    from_nodes = lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
    from_teleport = from_nodes.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    edge_transitions = from_nodes.unionByName(from_teleport, allowMissingColumns=True)
    to_teleport = (
        edge_transitions.unionByName(
            nodes.union(_teleport_node(nodes)), allowMissingColumns=True
        )
        .groupBy("node")
        .agg((1 - F.coalesce(F.sum("share"), F.lit(0.0))).alias("share"))
    )
    return edge_transitions.unionByName(to_teleport, allowMissingColumns=True)
