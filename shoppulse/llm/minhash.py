"""Group near-duplicate documents with MinHash, LSH banding and connected components.

1. Link documents with identical shingle sets, and pass one representative to the later steps.
2. Split signatures into bands and bucket them by band hash. The most central member of each bucket
   is its *pivot*, and the members of all of a pivot's buckets form its *neighbourhood*.
3. Compare every member with its pivot. This connects a group of duplicates in linear time.
4. Compare members outside their neighbourhood's largest component with all other members, so that
   no candidate link that could merge two components is missed. Each pair is considered at most
   once, and is compared only if its rarest shingles overlap enough (see `outsiders`).

Comparisons run in tiles of bounded size, first on signatures and then on the full shingle sets. A
tile emits only the links that merge two of its components, not all matching pairs. Connected
components are computed by alternating large-star and small-star steps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.arrays import distinct
from shoppulse.llm.bloom import BloomFilter
from shoppulse.llm.frames import ColumnMapping, map_slices, map_texts, store, text_key
from shoppulse.llm.outsiders import link_outsiders
from shoppulse.llm.similarity import SimilarityConfig
from shoppulse.operators.graphs import connected_components
from shoppulse.operators.joins import lookup_join
from shoppulse.session import shuffle_partitions

# Target text size on each side of a tile. Each document counts as at least MIN_DOCUMENT_BYTES.
# A pivot's blocks shrink as far as MIN_BLOCK_BYTES when one would exceed an average partition.
BLOCK_BYTES, MIN_BLOCK_BYTES = 1 << 21, 1 << 16
MIN_DOCUMENT_BYTES = 1 << 11


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, text_key, n_shingles, component_id, kept)` for every row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. `component_id` is the smallest
    id in the connected component, and that document is `kept`. The threshold is inclusive. Null or
    empty texts have no shingles or links, and long texts are not truncated. Rows with the same id
    are treated as one document with the links of all its texts. A row with a null id has no links
    or component, and is kept. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key(), _weight(), "text")
    schema = "n_shingles long, set_key binary, signature binary"
    signatures = store(map_texts(texts, similarity.sign, schema))

    linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sets = linkable.groupBy("set_key", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.max("weight").alias("weight")
    )
    members = store(_build_neighbourhoods(unique_sets, similarity))
    near_links = _link_neighbourhoods(
        members, _get_candidate_texts(members, docs, similarity), similarity
    )
    canonical_ids = linkable.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    exact_links = lookup_join(linkable, canonical_ids, ["set_key"]).select(
        "doc_id", "first"
    )

    links = near_links.union(exact_links)
    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `group_near_duplicates`, deduplicated on `doc_id` and `text`."""
    duplicates = (
        group_near_duplicates(docs, similarity).filter("NOT kept").alias("later")
    )
    canonical_docs = docs.alias("doc").join(
        duplicates, F.col("doc.doc_id") == F.col("later.doc_id"), "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def _weight() -> Column:
    return F.greatest(F.octet_length("text"), F.lit(MIN_DOCUMENT_BYTES)).alias("weight")


def _build_neighbourhoods(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(pivot, reach, doc_id, weight)` for all members of shared buckets, including pivots.

    `reach` is the total size of a document's shared buckets. The original of many edited copies
    has the highest reach, regardless of its id.
    """
    band_bytes = 2 * similarity.band_rows
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    )
    doc_buckets = signatures.select(
        "doc_id", "weight", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = doc_buckets.groupBy("bucket").count().filter("count > 1")
    collisions = store(lookup_join(doc_buckets, bucket_sizes, ["bucket"]))
    with_reach = collisions.withColumn(
        "reach", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    most_central = F.max(F.struct("reach", F.col("doc_id").alias("pivot"))).alias(
        "elected"
    )
    pivots = (
        with_reach.groupBy("bucket").agg(most_central).select("bucket", "elected.*")
    )
    members = lookup_join(collisions, pivots, ["bucket"])
    return members.select("pivot", "reach", "doc_id", "weight").distinct()


def _get_candidate_texts(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the text, shingle count and signature of every document in a neighbourhood.

    A Bloom filter on their ids keeps most other texts out of the join's shuffle.
    """
    fingerprint = F.xxhash64(F.col("doc_id").cast("long")).alias("fingerprint")
    bloom_filter = BloomFilter(members.select(fingerprint), members.count())

    def apply_bloom_filter(batch: pa.RecordBatch) -> ColumnMapping:
        indices = bloom_filter.passing(batch["fingerprint"].to_numpy())
        return {name: batch[name].take(indices) for name in ("doc_id", "text")}

    def add_signatures(texts: pa.Array) -> ColumnMapping:
        return {"text": texts, **similarity.sign(texts)}

    doc_texts = docs.select("doc_id", "text")
    prefiltered = map_slices(
        doc_texts.select("*", fingerprint), apply_bloom_filter, doc_texts.schema
    )
    candidates = prefiltered.join(members, "doc_id", "left_semi").distinct()
    schema = "text string, n_shingles long, signature binary"
    return store(map_texts(candidates.select("*", text_key()), add_signatures, schema))


def _link_neighbourhoods(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough `(a, b)` links to connect all similar documents within each neighbourhood."""
    pivot_links = store(_link_pivots(members, texts, similarity))

    # A document's hub is its linked pivot with the highest reach. Documents with the same hub are
    # already connected, so they need no pairwise comparison.
    hub = F.max(F.struct("reach", "a")).a.alias("hub")
    hubs = pivot_links.groupBy(F.col("b").alias("doc_id")).agg(hub)
    labelled_members = members.filter("doc_id != pivot").join(hubs, "doc_id", "left")
    labelled_members = labelled_members.withColumn(
        "component", F.coalesce("hub", "doc_id")
    )
    multi_component_pivots = (
        labelled_members.groupBy("pivot", "component")
        .agg(F.sum("weight").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("load", "component")).component.alias("main"),
            F.min("component").alias("family"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    is_outsider = (F.col("component") != F.col("main")).alias("is_outsider")
    candidates = lookup_join(labelled_members, multi_component_pivots, ["pivot"])
    candidates = store(
        candidates.select("pivot", "doc_id", "component", is_outsider, "family")
    )
    if candidates.isEmpty():
        return pivot_links.drop("reach")
    cross_component_links = link_outsiders(
        candidates, texts.select("*", _weight()), similarity, BLOCK_BYTES
    )
    return store(cross_component_links).union(pivot_links.drop("reach"))


def _link_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each pivot with its members in blocks and return `(a, b, reach)` for each match."""

    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        signatures = similarity.unpack(tile["signature"])
        is_pivot = ids == tile["pivot"].to_numpy()
        is_linked, shingle_sets = np.zeros(len(tile), bool), None
        for row in np.flatnonzero(is_pivot):
            candidates = similarity.agreeing(
                signatures, row, np.flatnonzero(~is_pivot & ~is_linked)
            )
            if len(candidates):
                shingle_sets = shingle_sets or similarity.shingle_sets(tile["text"])
                is_linked[candidates] = similarity.is_similar(
                    shingle_sets[row], [shingle_sets[i] for i in candidates]
                )
        linked_ids = distinct(ids[is_linked])
        pivot, reach = (
            pa.repeat(tile[name][0], len(linked_ids)) for name in ("pivot", "reach")
        )
        return pa.table({"a": pivot, "b": linked_ids, "reach": reach})

    total_bytes = members.agg(F.sum("weight")).first()[0] or 0
    target_bytes = total_bytes // (2 * shuffle_partitions(members.sparkSession))
    block_bytes = min(BLOCK_BYTES, max(MIN_BLOCK_BYTES, target_bytes))
    required_blocks = F.least(
        F.count("*"), F.ceil(F.sum("weight") / block_bytes)
    ).alias("blocks")
    multi_block_pivots = (
        members.filter("doc_id != pivot")
        .groupBy("pivot")
        .agg(required_blocks)
        .filter("blocks > 1")
    )

    n_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), n_blocks))
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    block = F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(own_block)
    )
    with_block_counts = lookup_join(members, multi_block_pivots, ["pivot"], "left")
    member_texts = with_block_counts.join(texts.filter("n_shingles > 0"), "doc_id")
    tiles = member_texts.select(
        "pivot", block.alias("block"), "reach", "doc_id", "signature", "text"
    )
    return tiles.groupBy("pivot", "block").applyInArrow(
        link_tile, "a long, b long, reach long"
    )
