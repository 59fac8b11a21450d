"""Vectorized word splitting and n-gram hashing for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from shoppulse.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64


def _splitting(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table: ASCII `separators` to spaces and, optionally, A-Z to a-z."""
    uppercase = string.ascii_uppercase if fold_case else ""
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


CASE_SENSITIVE = _splitting(string.whitespace, fold_case=False)
"""Split on ASCII whitespace."""
LOWER_CASE = _splitting(string.whitespace, fold_case=True)
"""Split on ASCII whitespace and convert A-Z to lowercase."""
ALPHANUMERIC = _splitting(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)
"""Split on non-alphanumeric ASCII characters and convert A-Z to lowercase."""


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Null texts have no words. Hashes are 64-bit and deterministic across processes.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that any word can be read in full eight-byte chunks.
        self.original = b" ".join([b"", *encoded, b" " * 8])
        self.normal = self.original.translate(translation_table)
        in_word = np.frombuffer(self.normal, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of each word, computed by summing the hashes of its eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._chunks(self.starts, lengths) + GOLDEN_GAMMA * lengths.view(np.uint64)
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        chunks = self._chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        chunk_hashes = mix64(chunks - GOLDEN_GAMMA * offsets.view(np.uint64))
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(n_extra)[:-1])
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `length` bytes and the hashes of their prefixes.

        `length` is the prefix size in bytes and must be at most 8.
        """
        long_idx = np.flatnonzero(self.ends - self.starts > length)
        return long_idx, mix64(
            self._chunks(self.starts[long_idx], np.full(len(long_idx), length))
        )

    def _chunks(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read `lengths` bytes, capped at eight, from each offset as a uint64."""
        unaligned = np.ndarray(len(self.normal) - 7, "<u8", self.normal, strides=(1,))
        return unaligned[offsets] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. See `gram_starts` for the valid positions."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += self.hashes[offset:]
        return mix64(ngram_hashes)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the first word index of each n-gram that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def passages(self, first_words: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return spans of one or more words as strings, with separators normalized to spaces."""
        spans = zip(
            self.starts[first_words].tolist(),
            self.ends[first_words + lengths - 1].tolist(),
        )
        return pa.array([self.normal[start:end] for start, end in spans], pa.string())
