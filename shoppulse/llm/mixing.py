"""Mix sources to target weights by Sainte-Laguë apportionment, in DataFrame operations only.

The mix is a sequence of fixed-size token blocks. Each source generates a claim for every block it
could fill, the k-th with quotient `weight / (2k - 1)`, and claims are accepted in descending
quotient order until the token budget is reached. Only the block containing a source's target is
split into partial claims, so the last block can be short and sources of any size meet their
targets. Shards are consecutive ranges of allocated blocks, so each has integer quotas and a
source's fractional remainder carries over to a later shard. The seed determines which of a source's
blocks are sampled to fill its quotas.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import let, store, text_key
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, sum_before
from shoppulse.session import shuffle_partitions

# Tokens are words delimited by ASCII whitespace.
TOKEN_PATTERN = r"\S+"
# Long sequences are generated in chunks of this size to distribute them across the cluster.
CHUNK_SIZE = 4096


@dataclass(frozen=True)
class MixConfig:
    """Size, layout and sampling settings for a data mix."""

    total_tokens: int | None = None
    """Token budget for the mix. None uses the input's token count."""
    max_epochs: int = 3
    """Maximum number of times a token can be sampled."""
    block_tokens: int = 1024
    """Tokens per block. Only a source's last block can be shorter."""
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Token allocations for a data mix, by source, shard, block and document."""

    sources: DataFrame
    """`(source, weight, source_size, target)`"""
    quotas: DataFrame
    """`(shard, source, blocks)`"""
    pieces: DataFrame
    """Document spans in each block: `(shard, slot, source, doc_id, text_key, copy, first_token,
    n_tokens)`, where `copy` indexes duplicate rows."""
    documents: DataFrame
    """`(doc_id, source, size, source_size, target, taken)`, for every input row."""


def token_sizes(docs: DataFrame) -> DataFrame:
    """Count tokens per row as `(doc_id, text_key, source, size)`. Null text has size 0."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN)).cast(
        "long"
    )
    return store(docs.select("doc_id", text_key(), "source", size.alias("size")))


def cyclic_weights(sizes: DataFrame, weight_cycle: tuple[float, ...]) -> DataFrame:
    """Return `(source, weight)`, assigned round-robin in source code point order, nulls last."""
    sort_keys = {"unnamed": F.isnull("source"), "name": F.coalesce("source", F.lit(""))}
    sources = store(sizes.select("source").distinct().withColumns(sort_keys))
    ranked = _with_prefix_sums(sources, [], list(sort_keys), place=F.lit(1))
    weight = F.get(
        F.lit(list(weight_cycle)), (F.col("place") % len(weight_cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Sample tokens from `token_sizes` so that each source's share follows `(source, weight)`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Null is treated as a separate source. Sources without a positive weight contribute no
    tokens, and a source with several weights uses the maximum. Quotient ties are broken by a seeded
    hash. Null or empty texts contribute no tokens, and very long texts span many blocks. Null ids
    and duplicate rows are included, with sampled tokens split evenly across duplicates. Empty input
    produces an empty plan, and extra columns are ignored. The plan is deterministic for the same
    rows and config, regardless of partitioning.
    """
    sources, total_tokens = _compute_token_targets(sizes, weights, config)
    allocations = store(_apportion(sources, total_tokens, config))
    doc_offsets = store(_assign_token_offsets(sizes, sources, config.seed))
    spans = store(
        _intersect_blocks_with_docs(
            doc_offsets, _select_blocks(allocations, sources, config), config
        )
    )

    doc_keys = ["source", "doc_id", "text_key"]
    sampled_counts = spans.groupBy(*doc_keys).agg(F.sum("n_tokens").alias("taken"))
    tokens_per_copy = _div(
        F.coalesce("taken", F.lit(0)) + F.col("copy"), F.col("copies")
    )
    documents = lookup_join(doc_offsets, sampled_counts, doc_keys, "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        tokens_per_copy.alias("taken"),
    )
    quotas = allocations.groupBy("shard", "source").agg(F.count("*").alias("blocks"))
    return MixPlan(sources, quotas, spans, documents)


def extract_mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Extract the text of each planned span, preserving whitespace.

    Returns `(doc_id, source, shard, slot, first_token, n_tokens, text)`.
    """
    span = F.struct("shard", "slot", "first_token", "n_tokens")
    spans_by_doc = plan.pieces.groupBy("doc_id", "text_key", "source", "copy").agg(
        F.collect_list(span).alias("pieces")
    )
    id_key = F.xxhash64("doc_id").alias("id_key")
    texts = docs.select(id_key, text_key(), "text").dropDuplicates(
        ["id_key", "text_key"]
    )

    def extract_spans(tokens: Column) -> Column:
        def with_text(span: Column) -> Column:
            # Inside a lambda, `slice` would copy all of a document's tokens for each span.
            positions = F.sequence(
                span.first_token, span.first_token + span.n_tokens - 1
            )
            span_tokens = F.transform(
                positions, lambda pos: F.get(tokens, pos.cast("int"))
            )
            return span.withField("text", F.array_join(span_tokens, ""))

        return F.transform("pieces", with_text)

    spans = let(
        F.regexp_extract_all("text", F.lit(TOKEN_PATTERN + r"\s*"), 0), extract_spans
    )
    joined = spans_by_doc.select("*", id_key).join(texts, ["id_key", "text_key"])
    return joined.select("doc_id", "source", F.inline(spans))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_prefix_sums(
    df: DataFrame, keys: list[str], order_by: list[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value, partitioned by `keys`."""
    sums = {name: sum_before(value) for name, value in values.items()}
    return Timeline.of(df, keys, order_by).scan(**sums).rows


def _repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, with a zero-based index in `index_col`."""
    chunks = F.sequence(F.lit(0), _div(count - 1, CHUNK_SIZE))
    chunked = df.filter(count > 0).withColumn("chunk", F.explode(chunks))
    chunked = chunked.repartition(shuffle_partitions(df.sparkSession), *chunked.columns)
    chunk_start = F.col("chunk") * CHUNK_SIZE
    indices = F.sequence(chunk_start, F.least(chunk_start + CHUNK_SIZE, count) - 1)
    return chunked.withColumn(index_col, F.explode(indices)).drop("chunk")


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return the sources with their token targets, and the total of those targets."""
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight")
    cap = config.max_epochs * F.col("source_size")
    sources = store(
        lookup_join(source_sizes, max_weights, ["source"], "left").select(
            "source", F.greatest(weight, F.lit(0.0)).alias("weight"), "source_size"
        )
    )
    size, capacity = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, cap))
    ).first()
    total = min(
        (size or 0) if config.total_tokens is None else config.total_tokens,
        capacity or 0,
    )

    # Water-filling: raise the tokens per unit of weight until uncapped sources absorb the excess.
    # Sum weights as decimals so the result does not depend on row order.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 20)"))),
        ).first()
        next_scale = (
            (total - (capped_tokens or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)), total
        scale = next_scale


def _count_blocks(tokens: Column, block_size: int) -> Column:
    return _div(tokens + block_size - 1, block_size)


def _build_claims(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(source, claim, length, opens_block, falling_quotient, lot)`, up to the epoch limit.

    A claim on the tokens from `start` to `end` has quotient `weight / (start + end)`, equivalent to
    the Sainte-Laguë quotient for full blocks. The block containing the target is split before and
    after the token at the target, so that token is also allocated by its own quotient.
    """
    block_size = config.block_tokens
    capacity = config.max_epochs * F.col("source_size")
    blocks = _repeat_rows(
        sources.filter("weight > 0"), _count_blocks(capacity, block_size), "claim"
    )
    block_start = F.col("claim") * block_size
    block_end = F.least(block_start + block_size, capacity)
    splits = (
        F.least(F.greatest(round_fn("target"), block_start), block_end)
        for round_fn in (F.floor, F.ceil)
    )
    bounds = [block_start, *splits, block_end]
    ranges = (
        F.struct(start.alias("start"), end.alias("end"))
        for start, end in pairwise(bounds)
    )
    start, end = F.col("start"), F.col("end")
    claims = blocks.select("*", F.inline(F.array(*ranges))).filter(end > start)
    return claims.select(
        "source",
        "claim",
        (end - start).alias("length"),
        (start == block_start).alias("opens_block"),
        (-F.col("weight") / (start + end)).alias("falling_quotient"),
        F.xxhash64("source", F.lit(config.seed)).alias("lot"),
    )


def _apportion(sources: DataFrame, total_tokens: int, config: MixConfig) -> DataFrame:
    """Return `(source, claim, length, shard, slot)` for the top claims, up to `total_tokens`."""
    claims = store(_build_claims(sources, config))
    length = F.col("length")
    opens_block = F.col("opens_block").cast("long")
    ranked = _with_prefix_sums(
        claims, [], ["falling_quotient", "lot"], ahead=length, place=opens_block
    )
    allocated_length = F.sum(F.least(length, total_tokens - F.col("ahead"))).alias(
        "length"
    )
    accepted_claims = ranked.filter(F.col("ahead") < total_tokens).groupBy(
        "source", "claim"
    )
    return accepted_claims.agg(allocated_length, F.min("place").alias("place")).select(
        "source",
        "claim",
        "length",
        _div(F.col("place"), config.shard_blocks).alias("shard"),
        (F.col("place") % config.shard_blocks).alias("slot"),
    )


def _assign_token_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each row's `offset` in its source's token stream (rows concatenated in seeded order)."""
    deduped = sizes.groupBy("source", "doc_id", "text_key", "size").agg(
        F.count("*").alias("copies")
    )
    shuffled = store(
        deduped.withColumn("lot", F.xxhash64("doc_id", "text_key", F.lit(seed)))
    )
    size, copies = F.col("size"), F.col("copies")
    offsets = _with_prefix_sums(
        shuffled, ["source"], ["lot", "text_key"], offset=size * copies
    )
    expanded = _repeat_rows(lookup_join(offsets, sources, ["source"]), copies, "copy")
    return expanded.withColumn("offset", F.col("offset") + F.col("copy") * size).drop(
        "lot"
    )


def _select_blocks(
    allocations: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each allocation a `block` of its source's token stream, repeated once per epoch.

    Blocks are sampled in seeded order, one epoch at a time. A block that crosses an epoch boundary
    sorts between the two epochs, so only a final, partial allocation gets the end of the stream.
    """
    totals = allocations.groupBy("source").agg(F.sum("length").alias("allotted"))
    totals = lookup_join(totals, sources, ["source"])
    size = F.greatest(F.col("source_size"), F.lit(1))
    block_size = config.block_tokens
    epochs = _div(F.col("allotted") + size - 1, size)
    start = F.col("block") * block_size
    blocks = _repeat_rows(
        totals, _count_blocks(epochs * size, block_size), "block"
    ).select(
        "source",
        "block",
        (_div(start, size) + _div(start + block_size - 1, size)).alias("turn"),
        F.xxhash64("source", "block", F.lit(config.seed)).alias("lot"),
    )
    ranked = _with_prefix_sums(
        store(blocks), ["source"], ["turn", "lot", "block"], claim=F.lit(1)
    )
    selected = lookup_join(allocations, ranked, ["source", "claim"])
    return selected.select("source", "block", "length", "shard", "slot")


def _intersect_blocks_with_docs(
    doc_offsets: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the token spans where the selected blocks overlap documents."""
    size = F.col("size")
    source_size = F.col("source_size")
    block_size = config.block_tokens
    epoch = F.explode(F.lit(list(range(config.max_epochs))))
    doc_epochs = doc_offsets.filter((size > 0) & (F.col("target") > 0)).withColumn(
        "epoch", epoch
    )
    doc_start = F.col("epoch") * source_size + F.col("offset")
    block_ids = F.sequence(
        _div(doc_start, block_size), _div(doc_start + size - 1, block_size)
    )
    span_start = F.greatest("start", F.col("block") * block_size)
    span_end = F.least(
        F.col("start") + size, F.col("block") * block_size + F.col("length")
    )
    doc_keys = ["source", "doc_id", "text_key", "copy"]
    doc_blocks = doc_epochs.select(
        *doc_keys, "size", doc_start.alias("start"), F.explode(block_ids).alias("block")
    )
    overlaps = lookup_join(doc_blocks, blocks, ["source", "block"]).filter(
        span_end > span_start
    )
    span_cols = (span_start - F.col("start")).alias("first_token"), (
        span_end - span_start
    ).alias("n_tokens")
    return overlaps.select("shard", "slot", *doc_keys, *span_cols)
