"""Hierarchical softmax tree over word frequency ranks, based on Morin and Bengio, "Hierarchical
Probabilistic Neural Network Language Model" (2005).

A word's path is the binary representation of its rank plus two. The bit length and second bit
select a *class*, and each remaining bit is a binary decision, so frequent words have short paths.
"""

from collections.abc import Iterator

import numpy as np

_FIRST_LEAF = 2


class WordTree:
    """Softmax tree built from word counts by rank, with prior log-odds at each node."""

    def __init__(self, counts: np.ndarray):
        classes = self.classes(np.arange(len(counts)))
        self.class_shares = np.bincount(classes, counts) / counts.sum()
        # A node's id is the id of the first leaf in its right (bit 1) subtree.
        nodes = np.arange(
            _FIRST_LEAF + len(counts) + (1 << int(self.depths(len(counts))))
        )
        prefix_sums = np.cumsum(np.concatenate([np.zeros(_FIRST_LEAF + 1), counts]))
        span = nodes & -nodes
        start, middle, end = (
            prefix_sums.take(nodes + step * span, mode="clip") for step in (-1, 0, 1)
        )
        self.log_odds = np.log(
            (end - middle + 1e-12) / (middle - start + 1e-12)
        ).astype(np.float32)

    @staticmethod
    def depths(ranks: np.ndarray) -> np.ndarray:
        """Return the number of binary decisions below each rank's class."""
        return np.frexp(ranks + _FIRST_LEAF)[1] - 2

    @classmethod
    def classes(cls, ranks: np.ndarray) -> np.ndarray:
        """Return each rank's class. There are two classes per depth."""
        depths = cls.depths(ranks)
        return 2 * depths + ((ranks + _FIRST_LEAF) >> depths & 1)

    @classmethod
    def decisions(
        cls, descending_ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield node ids and binary labels for each level, from the leaves up.

        Each level covers the prefix of `descending_ranks` whose paths are long enough to reach it.
        """
        leaves = descending_ranks + _FIRST_LEAF
        level_counts = (
            len(leaves) - np.cumsum(np.bincount(cls.depths(descending_ranks)))[:-1]
        )
        for level, count in enumerate(level_counts.tolist()):
            shifted = leaves[:count] >> level
            yield (shifted | 1) << level, (shifted & 1).astype(np.float32)
