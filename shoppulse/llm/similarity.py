"""Shingle sets, MinHash signatures and Jaccard similarity checks for near-duplicate detection."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shoppulse.llm.arrays import lengths_to_offsets, distinct
from shoppulse.llm.frames import ColumnMapping
from shoppulse.llm.words import LOWER_CASE, Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for matching near-duplicate documents."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity for two sets to match, as a percentage."""
    band_rows: int = 6
    miss_rate: float = 1e-6
    """False negative rate at exactly `percent`, for banding and the signature filter separately."""
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = (
            min(self.shingle_words, self.band_rows) >= 1 and 0 < self.percent <= 100
        )
        if not (sizes_valid and 0 < self.miss_rate < 1):
            raise ValueError(f"{self} describes no similarity")

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands required to achieve `miss_rate`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def least_agreement(self) -> int:
        """Required number of equal MinHash values, keeping false negatives within `miss_rate`."""
        n = self.bands * self.band_rows
        p = min(self.percent / 100, 1 - 1e-12)
        log_coeffs = accumulate(
            (math.log((n - k) / (k + 1)) for k in range(n)), initial=0.0
        )
        log_pmf = (
            c + k * math.log(p) + (n - k) * math.log1p(-p)
            for k, c in enumerate(log_coeffs)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = Words(texts, LOWER_CASE)
        widths = np.clip(words.counts, 1, self.shingle_words).tolist()
        hashes = {width: words.gram_hashes(width) for width in set(widths)}
        return [
            distinct(hashes[width][start : end - width + 1])
            for start, end, width in zip(words.bounds, words.bounds[1:], widths)
        ]

    def sign(self, texts: pa.Array) -> ColumnMapping:
        """Compute each text's shingle count, shingle set digest and MinHash signature.

        The hash functions are Dietzfelbinger's universal family `a * x + b` modulo 2^32, with odd
        `a`. Each MinHash value is truncated to 16 bits, which can only increase agreement.
        """
        rng = np.random.default_rng(self.seed)
        n_hashes = self.bands * self.band_rows
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        hash_params = rng.integers(1 << 32, size=(n_hashes, 2), dtype=np.uint32)
        min_hashes = [
            np.minimum.reduceat((a | 1) * keys + b, starts) for a, b in hash_params
        ]
        signatures = np.zeros((len(sets), n_hashes), np.uint16)
        signatures[sizes > 0] = np.transpose(min_hashes)
        return {
            "n_shingles": sizes,
            "set_key": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "signature": [row.tobytes() for row in signatures],
        }

    @staticmethod
    def unpack(signatures: pa.ChunkedArray) -> np.ndarray:
        """Unpack binary signatures into a matrix with one row per signature."""
        packed = b"".join(signatures.to_pylist())
        return np.frombuffer(packed, np.uint16).reshape(len(signatures), -1)

    def agreeing(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that match `row` in at least `least_agreement` MinHash values."""
        n_matches = (signatures[candidates] == signatures[row]).sum(
            axis=1, dtype=np.int32
        )
        return candidates[n_matches >= self.least_agreement]

    def suffices(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given each pair's intersection size and sum of set sizes."""
        return 100 * n_shared >= self.percent * (size_sums - n_shared)

    def is_similar(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check which candidates meet the Jaccard threshold against `query`.

        All shingle sets must be sorted and non-empty.
        """
        sizes = np.array([len(c) for c in candidates])
        shingles = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self.suffices(n_shared, len(query) + sizes)
