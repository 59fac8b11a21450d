"""A word-level suffix automaton, based on Blumer et al., "The smallest automaton recognizing the
subwords of a text" (1985)."""

from collections.abc import Hashable, Iterable

import numpy as np


class SuffixAutomaton:
    """Recognises every substring of a word sequence, using at most two states per word."""

    def __init__(self, words: Iterable[Hashable]):
        edges: list[dict] = [{}]
        link, longest, first_end = [-1], [0], [-1]
        last = 0
        for position, word in enumerate(words):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            longest.append(position + 1)
            first_end.append(position)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state < 0:
                continue
            next_state = edges[state][word]
            if longest[next_state] == longest[state] + 1:
                link[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            longest.append(longest[state] + 1)
            first_end.append(first_end[next_state])
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = link[state]
            link[next_state] = link[last] = clone
        self.edges = edges
        self.link = link
        self.longest = longest
        self.first_end = np.array(first_end, np.int32)

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each word."""
        edges = self.edges
        link = self.link
        longest = self.longest
        lengths, states = [], []
        state = length = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            lengths.append(length)
            states.append(state)
        return np.array(lengths, np.int64), np.array(states, np.int64)

    def first_starts(self, length: int) -> np.ndarray:
        """Return where each state's suffix of `length` words first occurs, if it has one."""
        link = np.maximum(self.link, 0)
        longest = np.array(self.longest)
        ancestor = np.where(longest[link] >= length, link, np.arange(len(link)))
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return self.first_end[ancestor] - length + 1
