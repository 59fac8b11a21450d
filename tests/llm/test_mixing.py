"""Test source mixing against a reference apportionment on synthetic texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import mixing
from tests.llm.corpus import frame, random_words, split
from tests.support import executed_plan, rows_of

RECIPE = mixing.MixConfig(block_tokens=10, shard_blocks=50)
# In code point order, these sources get weights 1, 2, 3, 1, 2; the null source gets 3.
DOCUMENT_COUNTS = {"B": 60, "a": 20, "b": 1, "é": 9, "😀": 4, None: 12}


def corpus(spark):
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (n, " ".join(random_words(n, 5 + n * 7 % 50)), "en", name)
        for n, name in enumerate(sources)
    ]
    return frame(
        spark, "documents", [*rows, rows[0], rows[0], (None, "no id", "en", "B"), (-1,)]
    )


def build_mix_plan(docs, config=RECIPE):
    sizes = mixing.token_sizes(docs)
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, (1, 2, 3)), config)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(corpus(spark))


def test_targets_are_proportional_to_weights_and_capped_at_three_epochs(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    assert [sources[name].weight for name in DOCUMENT_COUNTS] == [1, 2, 3, 1, 2, 3]
    tokens_per_weight = sources["B"].target
    assert sources["b"].target < 3 * tokens_per_weight
    for row in sources.values():
        assert row.target == pytest.approx(
            min(row.weight * tokens_per_weight, 3 * row.source_size)
        )
    assert sum(
        row.target - row.source_size for row in sources.values()
    ) == pytest.approx(0)


def reference_block_allocation(sources, total_tokens, block_size):
    """Return `(source, tokens)` per block, allocating to the highest quotient at each step."""
    allocated, blocks = Counter(), {}

    def get_next_end(row):
        start = allocated[row.source]
        ends = (
            (start // block_size + 1) * block_size,
            math.floor(row.target),
            math.ceil(row.target),
        )
        return min(3 * row.source_size, *(end for end in ends if end > start))

    while allocated.total() < total_tokens:
        eligible = (
            row for row in sources if allocated[row.source] < 3 * row.source_size
        )
        row = max(
            eligible,
            key=lambda r: (r.weight / (allocated[r.source] + get_next_end(r)), -r.lot),
        )
        n_tokens = min(
            get_next_end(row) - allocated[row.source], total_tokens - allocated.total()
        )
        block_key = row.source, allocated[row.source] // block_size
        blocks[block_key] = blocks.get(block_key, 0) + n_tokens
        allocated[row.source] += n_tokens
    return [(source, tokens) for (source, _), tokens in blocks.items()]


def test_quotas_and_token_counts_match_reference_allocation(mix):
    sources = mix.sources.withColumn(
        "lot", F.xxhash64("source", F.lit(RECIPE.seed))
    ).collect()
    allocation = reference_block_allocation(
        sources, sum(row.source_size for row in sources), RECIPE.block_tokens
    )
    expected = [
        (*divmod(i, RECIPE.shard_blocks), *block) for i, block in enumerate(allocation)
    ]
    assert (
        rows_of(mix.pieces.groupBy("shard", "slot", "source").sum("n_tokens"))
        == expected
    )
    quotas = Counter((shard, source) for shard, _, source, _ in expected)
    assert {
        (shard, source): blocks for shard, source, blocks in rows_of(mix.quotas)
    } == quotas
    for source, n_selected in rows_of(mix.documents.groupBy("source").sum("taken")):
        assert n_selected == sum(
            tokens for block_source, tokens in allocation if block_source == source
        )


def test_blocks_contain_planned_words_and_are_full_except_for_remainders(spark, mix):
    words = {doc_id: split(text) for doc_id, text, *_ in rows_of(corpus(spark))}
    texts = mixing.extract_mixed_texts(corpus(spark), mix)
    block_sizes = Counter()
    tokens_by_doc = Counter()
    assert "Python" not in executed_plan(texts)
    for chunk in texts.collect():
        assert (
            split(chunk.text)
            == words[chunk.doc_id][chunk.first_token :][: chunk.n_tokens]
        )
        block_sizes[chunk.shard, chunk.slot, chunk.source] += chunk.n_tokens
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
    for source in DOCUMENT_COUNTS:
        *full_sizes, last_size = (
            block_sizes[key]
            for key in sorted(key for key in block_sizes if key[2] == source)
        )
        assert set(full_sizes) == {10} and 0 < last_size <= 10

    documents = mix.documents.collect()
    assert len(documents) == corpus(spark).count()
    for row in documents:
        tokens_by_doc[row.doc_id] -= row.taken
        assert row.taken <= 3 * row.size
        source_tokens = sum(doc.taken for doc in documents if doc.source == row.source)
        assert abs(source_tokens - row.target) < 1
    assert set(tokens_by_doc.values()) == {0}


def test_small_sources_meet_targets_despite_size_skew(spark):
    rows = [(n, n, "large", 20_000) for n in range(1000)]
    rows += [(-size, size, f"of {size}", size) for size in (1, 341, 600)] + [
        (-2, 2, "light", 900)
    ]
    sizes = spark.createDataFrame(
        rows, "doc_id long, text_key long, source string, size long"
    )
    weight = F.when(F.col("source") == "light", 1e-5).otherwise(1.0).alias("weight")
    mix = mixing.plan_mix(sizes, sizes.select("source", weight))
    source_tokens = dict(rows_of(mix.documents.groupBy("source").sum("taken")))
    assert [source_tokens[name] for name in ("of 1", "of 341", "of 600", "light")] == [
        3,
        1023,
        1800,
        200,
    ]
    assert sum(source_tokens.values()) == sum(row[-1] for row in rows)
    blocks = dict(rows_of(mix.quotas.groupBy("source").sum("blocks")))
    assert blocks == {
        source: math.ceil(tokens / 1024) for source, tokens in source_tokens.items()
    }


def test_single_epoch_mix_selects_every_token_once(spark):
    documents = build_mix_plan(
        corpus(spark).filter("source = '😀'")
    ).documents.collect()
    assert documents[0].source_size % RECIPE.block_tokens
    assert all(row.taken == row.size for row in documents)


def test_selection_is_deterministic_regardless_of_partitioning(spark, mix, tiny_pieces):
    assert rows_of(build_mix_plan(corpus(spark).repartition(5)).pieces) == rows_of(
        mix.pieces
    )


def test_sources_without_weight_are_excluded_and_small_mix_is_one_partial_block(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("B", 0.0), ("é", None)], ["source", "weight"]
    )
    config = mixing.MixConfig(total_tokens=77, seed=5)
    mix = mixing.plan_mix(mixing.token_sizes(corpus(spark)), weights, config)
    assert rows_of(mix.pieces.groupBy("source").sum("n_tokens")) == [("a", 77)]
    assert rows_of(mix.quotas) == [(0, "a", 1)]
