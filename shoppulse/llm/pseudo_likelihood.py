"""Score documents by masked pseudo-likelihood: how well each word is predicted from its context.

Words are hashed into buckets (*cells*), the leaves of a hierarchical softmax, and a window network
predicts each word's bucket from both sides. On a hash collision, the bucket's probability is split
among its words using a table of all word counts; nearly always, at most one of them is frequent.
Both the network and the counts are trained on every word.
See Salazar et al., "Masked Language Model Scoring" (2020).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import Adam, lists_by_row, runs
from shoppulse.llm.frames import (
    ColumnMapping,
    arrow_schema,
    map_slices,
    map_texts,
    slice_batches,
    store,
    sum_vectors,
)
from shoppulse.llm.window_network import WindowNetwork
from shoppulse.llm.word_tree import WordTree
from shoppulse.llm.words import CASE_SENSITIVE, Words
from shoppulse.operators.joins import lookup_join

# Each partition's weight delta is split into this many chunks, which are averaged independently.
WEIGHT_PARTS = 64
# Deltas are quantized to integer multiples of this step so that their sum is order-independent.
WEIGHT_STEP = 2.0**-16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters."""

    network: WindowNetwork = WindowNetwork()
    cells: int = 1 << 20
    """Number of hash buckets. Each occupied bucket adds about 30 bytes to the task payload."""
    epochs: int = 1
    rounds_per_epoch: int = 8
    """Each round trains per partition on a subset of the documents, then averages the weights."""
    group_words: int = 1 << 20
    batch_words: int = 8192
    layer_rate: float = 0.02
    vector_rate: float = 0.3
    seed: int = 0


class Vocabulary:
    """Occupied hash buckets ranked by descending count, plus a final out-of-vocabulary rank."""

    def __init__(self, bucket_counts: pa.Table, config: TrainingConfig):
        ranked = bucket_counts.sort_by([("n", "descending"), ("cell", "ascending")])
        self.network = config.network
        self.counts = np.append(ranked["n"].to_numpy(), 1).astype(np.float32)
        self.tree = WordTree(self.counts.astype(np.float64))
        self._ranks = np.full(config.cells, len(ranked), np.int32)
        self._ranks[ranked["cell"].to_numpy()] = np.arange(len(ranked))

    def ranks(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the rank of each word's bucket."""
        return self._ranks[fingerprints % len(self._ranks)]

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's context embedding indices (excluding itself) and its target rank."""
        fingerprints = words.hashes.view(np.int64)
        radius = self.network.radius
        ranks = self.ranks(fingerprints)
        positions = np.arange(len(words)) + radius * (words.rows + 1)
        padded = np.zeros(len(words) + radius * (len(words.counts) + 1), np.int64)
        padded[positions] = self.network.word_rows(ranks, fingerprints)
        return (
            padded[
                positions[:, None] + np.delete(np.arange(-radius, radius + 1), radius)
            ],
            ranks,
        )

    def row_uses(self) -> np.ndarray:
        """Estimate how often each embedding table row is used per prediction."""
        network = self.network
        freqs = self.counts[::-1] / self.counts.sum()
        ranks = np.arange(len(freqs))[::-1]
        context_freqs = 2 * network.radius * freqs
        usage = np.bincount(
            network.word_rows(ranks, ranks), context_freqs, network.table_rows
        )
        for nodes, _ in self.tree.decisions(ranks):
            usage += np.bincount(
                network.node_rows(nodes), freqs[: len(nodes)], network.table_rows
            )
        return usage


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model."""

    vocabulary: Vocabulary
    weights: np.ndarray
    leaders: np.ndarray
    """Fingerprint of each bucket's most frequent word, indexed by rank."""
    leader_counts: np.ndarray
    word_counts: DataFrame
    """Materialized `(word, n)` table, joined to look up counts for a bucket's other words."""


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on every word in `text`. Words are case-sensitive and split on ASCII whitespace.

    A hash of `doc_id` and `text` determines each row's round, partition and sort order, so the
    model does not depend on input partitioning. Duplicate rows are counted separately, bucket
    frequency ties are broken by bucket id, and empty input produces an untrained model.
    """
    partial_counts = map_slices(docs.select("text"), _count_words, "word long, n long")
    word_counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    buckets = (
        word_counts.groupBy(
            F.pmod("word", F.lit(config.cells)).cast("int").alias("cell")
        )
        .agg(
            F.sum("n").alias("n"),
            F.max_by("word", "n").alias("leader"),
            F.max("n").alias("most"),
        )
        .toArrow()
    )
    vocabulary = Vocabulary(buckets, config)
    by_rank = np.argsort(vocabulary.ranks(buckets["cell"].to_numpy()))
    top_words, top_counts = (
        np.append(buckets[name].to_numpy()[by_rank], 1) for name in ("leader", "most")
    )

    n_splits = config.rounds_per_epoch
    n_words = int(buckets["n"].to_numpy().sum())
    n_rounds = config.epochs * n_splits if n_words else 0
    n_partitions = math.ceil(n_words / n_splits / config.group_words)
    row_hash = F.xxhash64("doc_id", "text", F.lit(config.seed))
    # Frequently used embeddings accumulate many gradients per batch, so reduce their step size.
    damping = 1 / (
        1 + config.batch_words / 8 * vocabulary.row_uses().astype(np.float32)
    )
    weights = config.network.initial_weights(vocabulary.tree, config.seed)
    for round_idx in range(n_rounds):
        split = docs.select("doc_id", "text").filter(
            F.pmod(row_hash, F.lit(n_splits)) == round_idx % n_splits
        )
        partitioned = split.repartitionById(
            n_partitions, F.shiftrightunsigned(row_hash, 33).cast("int") % n_partitions
        )
        training_round = _TrainingRound(
            vocabulary, config, weights, damping, 1 - round_idx / n_rounds
        )
        weights = training_round.average(
            partitioned.sortWithinPartitions(row_hash),
            n_words / n_splits / n_partitions,
        )
    return MaskedModel(
        vocabulary, weights, top_words, top_counts.astype(np.float32), word_counts
    )


def score_documents(
    docs: DataFrame, model: MaskedModel, batch_words: int = 8192
) -> DataFrame:
    """Return `(doc_id, n_words, log_likelihood, pseudo_perplexity)` per row, using all its words.

    `log_likelihood` sums the natural log probability of each word given its context. Words unseen
    in training get a count of 1. Null or empty text has no words, a log likelihood of 0 and null
    perplexity. Very long texts are scored in batches. Duplicate rows and null ids are scored
    normally, empty input produces no rows, and extra columns are ignored.
    """
    vocabulary = model.vocabulary
    weights = model.weights
    network = model.vocabulary.network
    top_words = model.leaders
    top_counts = model.leader_counts

    def score_texts(texts: pa.Array) -> ColumnMapping:
        words = Words(texts, CASE_SENSITIVE)
        fingerprints, (contexts, ranks) = words.hashes.view(
            np.int64
        ), vocabulary.examples(words)
        is_top_word = top_words[ranks] == fingerprints
        log_probs = np.log(
            np.where(is_top_word, top_counts[ranks], 1) / vocabulary.counts[ranks]
        )
        for start in range(0, len(words), batch_words):
            batch = slice(start, start + batch_words)
            log_probs[batch] += network.log_probabilities(
                weights, vocabulary.tree, contexts[batch], ranks[batch]
            )
        return {
            "n_words": words.counts,
            "main_part": np.bincount(words.rows, log_probs, len(texts)),
            "others": lists_by_row(
                words.rows[~is_top_word], len(texts), fingerprints[~is_top_word]
            ),
        }

    schema = "n_words long, main_part double, others array<long>"
    scored = map_texts(docs.select("doc_id", "text"), score_texts, schema)
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    other_words = scored.select("row", F.explode("others").alias("word"))
    corrections = (
        lookup_join(other_words, model.word_counts.filter("n > 1"), ["word"])
        .groupBy("row")
        .agg(F.sum(F.log("n")).alias("other_part"))
    )
    log_likelihood = F.col("main_part") + F.coalesce("other_part", F.lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, F.col("n_words"))).alias(
            "pseudo_perplexity"
        ),
    )


def _count_words(piece: pa.RecordBatch) -> ColumnMapping:
    hashes = np.sort(Words(piece["text"], CASE_SENSITIVE).hashes.view(np.int64))
    starts, counts = runs(hashes)
    return {"word": hashes[starts], "n": counts}


@dataclass(frozen=True)
class _TrainingRound:
    """One training round starting from `weights`, with initial learning rates scaled by `pace`."""

    vocabulary: Vocabulary
    training: TrainingConfig
    weights: np.ndarray
    damping: np.ndarray
    pace: float

    def average(self, docs: DataFrame, expected_words: float) -> np.ndarray:
        """Train a copy of the weights on each partition and average them, weighted by word count."""
        schema = "key long, vector array<long>"
        output_schema = arrow_schema(schema)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_weights, n_words = self._learn(
                batch["text"] for batch in slice_batches(batches)
            )
            if n_words:
                delta = np.append(local_weights - self.weights, 1.0) * (
                    n_words / expected_words / WEIGHT_STEP
                )
                chunks = np.array_split(np.rint(delta).astype(np.int64), WEIGHT_PARTS)
                yield pa.record_batch(
                    [range(WEIGHT_PARTS), chunks], schema=output_schema
                )

        sums = sum_vectors(docs.select("text").mapInArrow(train_partition, schema))
        if not sums:
            return self.weights
        total = np.concatenate([sums[chunk_id] for chunk_id in range(WEIGHT_PARTS)])
        return self.weights + (total[:-1] / max(total[-1], 1)).astype(np.float32)

    def _learn(self, text_slices: Iterable[pa.Array]) -> tuple[np.ndarray, int]:
        """Train layers with Adam and embeddings with SGD; return the weights and word count."""
        config = self.training
        network = self.training.network
        weights = self.weights.copy()
        embeddings, n_words = network.parts(weights)[0], 0
        optimizer = Adam(weights[embeddings.size :])
        learning_rates = self.damping * config.vector_rate * self.pace

        def update_embeddings(rows: np.ndarray, gradients: np.ndarray) -> None:
            # View as complex numbers to scatter-update two columns at a time.
            gradients *= np.repeat(
                learning_rates.take(rows), network.embedding
            ).reshape(gradients.shape)
            for column, updates in zip(
                embeddings.view(np.complex64).T, gradients.view(np.complex64).T
            ):
                np.subtract.at(column, rows, updates)

        for texts in text_slices:
            contexts, ranks = self.vocabulary.examples(Words(texts, CASE_SENSITIVE))
            # Take every n-th word so that each batch samples across all documents in the slice.
            stride = math.ceil(len(ranks) / config.batch_words)
            for offset in range(stride):
                batch = contexts[offset::stride], ranks[offset::stride]
                layer_gradients = network.backward(
                    weights, self.vocabulary.tree, *batch, update_embeddings
                )
                optimizer.step(layer_gradients, config.layer_rate * self.pace)
            n_words += len(ranks)
        return weights, n_words
