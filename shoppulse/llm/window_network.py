"""A small neural network that predicts a masked word from its surrounding context window."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shoppulse.llm.word_tree import WordTree

RowUpdate = Callable[[np.ndarray, np.ndarray], None]
"""Callback taking embedding table row indices (duplicates allowed) and a gradient for each."""


@dataclass(frozen=True)
class WindowNetwork:
    """Context embeddings, one hidden layer, and a hierarchical softmax over a `WordTree`.

    The hidden layer produces the class logits and a *query* vector. Each binary decision below the
    class adds the dot product of the query and the node's embedding to the node's prior log-odds,
    so every level is conditioned on the context. Weights are stored in one flat array: the word and
    node embedding table, followed by the dense layers.
    """

    radius: int = 2
    """Number of context words on each side."""
    own_vectors: int = 1 << 14
    """Number of most frequent words and nodes that get a dedicated embedding."""
    hashed_vectors: int = 8191
    """Number of hash buckets for the remaining words, and separately for the remaining nodes."""
    embedding: int = 4
    """Embedding dimension. Must be even."""
    hidden: int = 16

    @property
    def table_rows(self) -> int:
        """Total number of word and node embeddings."""
        return 2 * (self.own_vectors + self.hashed_vectors)

    def word_rows(self, ranks: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
        """Return each context word's embedding row. Row 0 is padding at text boundaries."""
        hashed_rows = self.own_vectors + word_hashes % self.hashed_vectors
        return np.where(ranks + 1 < self.own_vectors, ranks + 1, hashed_rows)

    def node_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return each tree node's embedding row."""
        hashed_rows = self.own_vectors + nodes % self.hashed_vectors
        return self.table_rows // 2 + np.where(
            nodes < self.own_vectors, nodes, hashed_rows
        )

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split `weights` into views: the embedding table, then each layer's matrix and bias."""
        input_dim = 2 * self.radius * self.embedding
        shapes = [
            (self.table_rows, self.embedding),
            (self.hidden, input_dim),
            (self.hidden, 1),
        ]
        output_dim = (len(weights) - sum(map(np.prod, shapes))) // (self.hidden + 1)
        shapes += [(output_dim, self.hidden), (output_dim, 1)]
        offsets = np.cumsum([rows * columns for rows, columns in shapes])[:-1]
        return [
            param.reshape(shape)
            for param, shape in zip(np.split(weights, offsets), shapes)
        ]

    def initial_weights(self, tree: WordTree, seed: int) -> np.ndarray:
        """Initialize weights so that the network predicts the unigram distribution."""
        rng = np.random.default_rng(seed)
        input_dim = 2 * self.radius * self.embedding
        output_dim = self.embedding + len(tree.class_shares)
        n_dense_params = self.hidden * (input_dim + 1) + output_dim * (self.hidden + 1)
        weights = np.zeros(
            self.table_rows * self.embedding + n_dense_params, np.float32
        )
        table, w_hidden, _, w_output, b_output = self.parts(weights)
        table[: len(table) // 2] = rng.normal(0, 0.1, (len(table) // 2, self.embedding))
        w_hidden[:] = rng.normal(0, (2 / input_dim) ** 0.5, w_hidden.shape)
        w_output[: self.embedding] = rng.normal(0, 0.3, (self.embedding, self.hidden))
        b_output[self.embedding :, 0] = np.log(tree.class_shares)
        return weights

    def _forward(
        self, params: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the inputs, queries, hidden activations and class logits.

        Inputs and queries have one row per example; activations and logits have one column each.
        """
        table, w_hidden, b_hidden, w_output, b_output = params
        inputs = table.take(contexts, axis=0).reshape(len(contexts), w_hidden.shape[1])
        hidden = w_hidden @ inputs.T
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)
        outputs = w_output @ hidden
        outputs += b_output
        logits = outputs[self.embedding :]
        logits -= logits.max(axis=0)
        return inputs, np.tanh(outputs[: self.embedding]).T.copy(), hidden, logits

    def log_probabilities(
        self,
        weights: np.ndarray,
        tree: WordTree,
        contexts: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return each rank's natural log-probability, given its context words' embedding rows."""
        params = self.parts(weights)
        order = np.argsort(-ranks)
        _, queries, _, logits = self._forward(params, contexts.take(order, axis=0))
        target_logits = logits[tree.classes(ranks[order]), np.arange(len(ranks))]
        normalizers = np.exp(logits, out=logits).sum(axis=0).astype(np.float64)
        for nodes, labels in tree.decisions(ranks[order]):
            vectors = params[0].take(self.node_rows(nodes), axis=0)
            log_odds = tree.log_odds.take(nodes) + _row_dot_products(vectors, queries)
            normalizers[: len(nodes)] *= 1 + np.exp(log_odds * (1 - 2 * labels))
        log_probs = np.empty_like(normalizers)
        log_probs[order] = target_logits - np.log(normalizers)
        return log_probs

    def backward(
        self,
        weights: np.ndarray,
        tree: WordTree,
        contexts: np.ndarray,
        ranks: np.ndarray,
        update_rows: RowUpdate,
    ) -> np.ndarray:
        """Return the dense layers' gradient of the summed negative log-likelihood of `ranks`.

        The embedding table's gradient is sparse and is passed to `update_rows` incrementally.
        """
        params = self.parts(weights)
        order = np.argsort(-ranks)
        table, w_hidden, _, w_output, _ = params
        contexts = contexts.take(order, axis=0)
        ranks = ranks[order]
        inputs, queries, hidden, logits = self._forward(params, contexts)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= 1 / grad_logits.sum(axis=0)
        grad_logits[tree.classes(ranks), np.arange(len(ranks))] -= 1
        grad_query = np.zeros_like(queries)
        for nodes, labels in tree.decisions(ranks):
            rows = self.node_rows(nodes)
            vectors = table.take(rows, axis=0)
            log_odds = tree.log_odds.take(nodes) + _row_dot_products(vectors, queries)
            errors = np.repeat(1 / (1 + np.exp(-log_odds)) - labels, self.embedding)
            errors = errors.reshape(vectors.shape)
            grad_query[: len(nodes)] += errors * vectors
            update_rows(rows, errors * queries[: len(nodes)])
        grad_output = np.vstack([(grad_query * (1 - queries * queries)).T, grad_logits])
        grad_hidden = w_output.T @ grad_output
        grad_hidden *= hidden > 0
        update_rows(
            contexts.ravel(), (grad_hidden.T @ w_hidden).reshape(-1, self.embedding)
        )
        grads = (
            grad_hidden @ inputs,
            grad_hidden.sum(1),
            grad_output @ hidden.T,
            grad_output.sum(1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)


def _row_dot_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors * queries[: len(vectors)]) @ np.ones(
        vectors.shape[1], vectors.dtype
    )
