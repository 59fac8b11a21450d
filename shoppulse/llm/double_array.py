"""A double-array trie, based on Aoe, "An efficient digital search algorithm by using a double-array
structure" (1989).

The child of state `s` for code `c` is `t = base[s] + c`, and it exists if `check[t] == s`. The trie
is built level by level, so all children of a state are inserted together and never need relocation.
"""

import numpy as np

from shoppulse.llm.arrays import runs

ROOT, FREE = 0, -1
# Number of candidate slots checked at once for a state with multiple children.
SEARCH_WIDTH = 256


class DoubleArrayTrie:
    """A trie over sequences of small non-negative codes. `check` stores each state's parent."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, ROOT)
        self._search_from = 1

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each state's child for the given code, or `FREE` if there is none."""
        targets = self.base[states] + codes
        in_bounds = (targets > ROOT) & (targets < len(self.check))
        is_child = in_bounds & (self.check.take(targets, mode="clip") == states)
        return np.where(is_child, targets, FREE)

    def branch(self, states: np.ndarray, codes: np.ndarray) -> None:
        """Insert all children of the given leaf states. Duplicate (state, code) pairs are allowed."""
        order = np.lexsort((codes, states))
        unique_indices = order[runs(states[order], codes[order])[0]]
        states = states[unique_indices]
        codes = codes[unique_indices]
        starts, counts = runs(states)
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            siblings = codes[start : start + count]
            self._settle(
                states[start], self._fit(siblings - siblings[0]) - siblings[0], siblings
            )
        # A node without siblings fits in any free slot, so use these nodes to fill the gaps.
        singletons = starts[counts == 1]
        self._reserve(np.count_nonzero(self.check != FREE) + len(singletons))
        free_slots = np.flatnonzero(self.check == FREE)[: len(singletons)]
        self._settle(
            states[singletons], free_slots - codes[singletons], codes[singletons]
        )

    def _settle(self, states: np.ndarray, bases: np.ndarray, codes: np.ndarray) -> None:
        self.base[states] = bases
        self.check[bases + codes] = states

    def _fit(self, offsets: np.ndarray) -> int:
        """Find the next slot where every `slot + offset` is free. `offsets` must be ascending."""
        while True:
            slots = np.arange(self._search_from, self._search_from + SEARCH_WIDTH)
            self._reserve(slots[-1] + offsets[-1] + 1)
            for chunk in np.split(
                offsets, range(SEARCH_WIDTH, len(offsets), SEARCH_WIDTH)
            ):
                slots = slots[(self.check[slots[:, None] + chunk] == FREE).all(axis=1)]
            if len(slots):
                return slots[0]
            self._search_from += SEARCH_WIDTH

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            extra = max(size - len(self.check), len(self.check) // 2)
            self.base = np.pad(self.base, (0, extra))
            self.check = np.pad(self.check, (0, extra), constant_values=FREE)
