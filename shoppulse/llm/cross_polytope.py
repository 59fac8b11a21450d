"""Multiprobe cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for
Angular Distance" (2015).

Each vector is randomly rotated and hashed to the nearest signed axis. Three rounds of sign flips
and fast Hadamard transforms approximate the rotation in `O(d log d)` time instead of `O(d^2)`.
"""

from dataclasses import dataclass

import numpy as np

from shoppulse.llm.arrays import mix64

ROTATION_ROUNDS = 3
# Shorter vectors are zero-padded to allow enough distinct rotations.
MIN_DIMENSIONS = 64
# Number of rotated components processed per chunk, sized to fit in the CPU cache.
CHUNK_COMPONENTS = 1 << 17


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose length must be a power of 2."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(columns)
        np.add(columns[:half], columns[half:], out=transformed[0::2])
        np.subtract(columns[:half], columns[half:], out=transformed[1::2])
        columns = transformed
    return columns


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes a vector to a primary bucket and additional probe buckets in each hash table."""

    tables: int = 10
    """Number of hash tables. More tables improve recall."""
    polytopes: int = 4
    """Polytopes per table, each adding one vertex to the bucket key. More reduce false positives."""
    probes: int = 2
    """Extra buckets to probe. Each uses the second-nearest vertex of one low-margin polytope."""
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.polytopes) < 1
            or not 0 <= self.probes <= self.polytopes
        ):
            raise ValueError(f"{self} describes no hashing")

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by row, table and probe. Probe 0 is the primary bucket."""
        width = max(MIN_DIMENSIONS, 1 << (unit_vectors.shape[1] - 1).bit_length())
        shape = (ROTATION_ROUNDS, width, 1, self.tables, self.polytopes)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        padded = np.zeros((width, len(unit_vectors), 1, 1), np.float32)
        padded[: unit_vectors.shape[1], :, 0, 0] = unit_vectors.T
        chunk_size = max(1, CHUNK_COMPONENTS // signs[0].size)
        bucket_chunks = []
        for start in range(0, len(unit_vectors), chunk_size):
            rotated = padded[:, start : start + chunk_size]
            for flips in signs:
                rotated = hadamard(rotated * flips)
            bucket_chunks.append(self._visits(np.moveaxis(rotated, 0, -1).copy()))
        return np.concatenate(bucket_chunks).view(np.int64)

    def _visits(self, rotated: np.ndarray) -> np.ndarray:
        """Compute primary and probe buckets from components indexed by row, table, polytope, axis."""
        magnitudes = np.abs(rotated)
        polytope = np.arange(self.tables * self.polytopes).reshape(self.tables, -1, 1)

        def pop_nearest_vertex() -> tuple[np.ndarray, np.ndarray]:
            axis = magnitudes.argmax(axis=-1, keepdims=True)
            np.put_along_axis(magnitudes, axis, -1, axis=-1)
            component = np.take_along_axis(rotated, axis, axis=-1)
            vertex = 2 * (polytope * rotated.shape[-1] + axis) + (component < 0)
            return mix64(vertex[..., 0].astype(np.uint64) + 1), np.abs(
                component[..., 0]
            )

        (best_hash, best_score), (second_hash, second_score) = (
            pop_nearest_vertex(),
            pop_nearest_vertex(),
        )
        probe_indices = np.argsort(best_score - second_score, axis=-1, kind="stable")[
            ..., : self.probes
        ]
        primary_bucket = best_hash.sum(axis=-1, keepdims=True)
        probe_deltas = np.take_along_axis(
            second_hash - best_hash, probe_indices, axis=-1
        )
        return np.concatenate([primary_bucket, primary_bucket + probe_deltas], axis=-1)
