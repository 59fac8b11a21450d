"""Tests for the window network and pseudo-likelihood scoring. All texts are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from shoppulse.llm.queries import read_table
from shoppulse.llm.window_network import WindowNetwork
from shoppulse.llm.word_tree import WordTree
from shoppulse.llm.words import CASE_SENSITIVE, Words
from tests.llm.corpus import collect_by_doc_id, documents, split

NETWORK = WindowNetwork(own_vectors=16, hashed_vectors=61, embedding=6, hidden=24)
TRAINING = TrainingConfig(
    NETWORK, cells=512, rounds_per_epoch=3, group_words=15_000, batch_words=256
)
TREE = WordTree(np.arange(77.0, 0, -1))


def random_weights(rng):
    return rng.normal(0, 0.5, len(NETWORK.initial_weights(TREE, 0)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights(rng)
    examples = rng.integers(77, size=(9, 4)), rng.integers(77, size=9)
    embedding_grads = np.zeros_like(NETWORK.parts(weights)[0])
    layer_grads = NETWORK.backward(
        weights, TREE, *examples, lambda *args: np.add.at(embedding_grads, *args)
    )
    for step in 1e-7 * rng.normal(size=(10, len(weights))):
        logp_plus = NETWORK.log_probabilities(weights + step, TREE, *examples)
        logp_minus = NETWORK.log_probabilities(weights - step, TREE, *examples)
        assert np.append(embedding_grads, layer_grads) @ step == pytest.approx(
            (logp_minus - logp_plus).sum() / 2, rel=1e-4
        )


def test_probabilities_sum_to_one_and_initialize_to_word_frequencies():
    examples = np.tile([3, 0, 40, 7], (77, 1)), np.arange(77)
    random_logp = NETWORK.log_probabilities(
        random_weights(np.random.default_rng(1)), TREE, *examples
    )
    assert np.exp(random_logp).sum() == pytest.approx(1)
    initial_logp = NETWORK.log_probabilities(
        NETWORK.initial_weights(TREE, 0), TREE, *examples
    )
    assert np.exp(initial_logp) == pytest.approx(np.arange(77, 0, -1) / 3003, rel=1e-4)


def make_cyclic_words(seed: int, length: int = 200) -> list[str]:
    """Generate a repeating ten-word cycle with occasional rare words substituted in."""
    rng = random.Random(seed)
    cycle = (f"n{(seed + i) % 10}" for i in range(length))
    return [
        f"rare{rng.randrange(300)}" if rng.random() < 0.03 else word for word in cycle
    ]


@pytest.fixture(scope="module")
def corpus():
    return [*(" ".join(make_cyclic_words(seed)) for seed in range(600)), None]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_masked_model(documents(spark, corpus).coalesce(1), TRAINING)


def reference_score(words: list[str], corpus: list[str], weights: np.ndarray) -> float:
    """Compute the log-likelihood by traversing the tree per word, recomputing ranks and odds."""

    def hash_word(word):
        return int(Words(pa.array([word]), CASE_SENSITIVE).hashes.view(np.int64)[0])

    word_counts = Counter(word for text in corpus for word in split(text))
    bucket_counts = Counter()
    for word, count in word_counts.items():
        bucket_counts[hash_word(word) % TRAINING.cells] += count
    ranked = sorted(bucket_counts, key=lambda bucket: (-bucket_counts[bucket], bucket))
    masses = [0, 0, *(bucket_counts[bucket] for bucket in ranked), 1]
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        NETWORK.parts(weights.astype(float))
    )

    def get_rank(word):
        bucket = hash_word(word) % TRAINING.cells
        return ranked.index(bucket) if bucket in bucket_counts else len(ranked)

    def get_embedding(position):
        if not 0 <= position < len(words):
            return embeddings[0]
        word = words[position]
        return embeddings[
            get_rank(word) + 1 if get_rank(word) < 15 else 16 + hash_word(word) % 61
        ]

    log_likelihood = 0.0
    for position, word in enumerate(words):
        context = np.concatenate(
            [get_embedding(position + offset) for offset in (-2, -1, 1, 2)]
        )
        hidden = np.maximum(hidden_weights @ context + hidden_bias[:, 0], 0)
        outputs = output_weights @ hidden + output_bias[:, 0]
        query = np.tanh(outputs[:6])
        class_scores = np.exp(outputs[6:])
        leaf = get_rank(word) + 2
        depth = leaf.bit_length() - 2
        probability = class_scores[2 * depth + (leaf >> depth) - 2] / class_scores.sum()
        low = leaf >> depth << depth
        for half in (1 << level for level in reversed(range(depth))):
            node = low + half
            node_vector = embeddings[77 + (node if node < 16 else 16 + node % 61)]
            left = sum(masses[low:node])
            right = sum(masses[node : node + half]) * math.exp(node_vector @ query)
            probability *= (right if leaf >= node else left) / (right + left)
            low = node if leaf >= node else low
        log_likelihood += math.log(
            probability * max(word_counts[word], 1) / masses[leaf]
        )
    return log_likelihood


def test_score_matches_reference_implementation(spark, corpus, model):
    words = [
        *make_cyclic_words(7, 80),
        *(f"rare{n}" for n in range(300)),
        *(f"unseen{n}" for n in range(9)),
    ]
    scores = collect_by_doc_id(
        score_documents(documents(spark, ["n1 n2", " ".join(words)]), model, 50)
    )
    assert scores[1]["log_likelihood"] == pytest.approx(
        reference_score(words, corpus, model.weights)
    )


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = make_cyclic_words(1000)
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        None,
        " ",
    ]
    scores = collect_by_doc_id(score_documents(documents(spark, texts), model))
    assert scores[0]["pseudo_perplexity"] < 2 and scores[1]["pseudo_perplexity"] > 10
    for empty_row in (scores[2], scores[3]):
        assert list(empty_row.values())[1:] == [0, 0, None]


def test_training_is_independent_of_partitioning(spark, corpus, model):
    repartitioned_model = train_masked_model(
        documents(spark, corpus).repartition(64), TRAINING
    )
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_model_beats_unigram_baseline_on_holdout_and_distinguishes_rare_words(
    spark, sample_tables
):
    docs = read_table(spark, str(sample_tables / "sf0.01"), "documents")
    model = train_masked_model(docs.filter("doc_id % 10 > 0"))
    unigram_model = replace(
        model, weights=WindowNetwork().initial_weights(model.vocabulary.tree, 0)
    )

    def mean_log_likelihood(scorer):
        scores = score_documents(docs.filter("doc_id % 10 = 0"), scorer)
        return scores.selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]

    assert mean_log_likelihood(model) > mean_log_likelihood(unigram_model) + 0.3

    texts = list(
        map(split, docs.filter("doc_id % 10 > 0").toArrow()["text"].to_pylist())
    )
    counts = Counter(word for text in texts for word in text)
    words = next(text for text in texts if sum(counts[word] == 1 for word in text) > 6)
    rare_positions = [i for i, word in enumerate(words) if counts[word] == 1][:6]
    swaps = [{i: j, j: i} for i, j in zip(rare_positions, rare_positions[1:])]
    variants = [
        [words[swap.get(i, i)] for i in range(len(words))] for swap in [{}, *swaps]
    ]
    scores = score_documents(documents(spark, list(map(" ".join, variants))), model)
    assert len({row.log_likelihood for row in scores.collect()}) == 6
