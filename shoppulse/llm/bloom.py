"""A Bloom filter built with Spark and probed in tasks to drop non-matching text before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size scales with the member count up to 32 MB. Beyond that, the false positive rate rises.
BITS_PER_MEMBER = 256
MAX_BITS = 1 << 28
# Each 32-bit half of a fingerprint selects one bit.
PROBE_SHIFTS = (0, 32)


class BloomFilter:
    """A Bloom filter over the `fingerprint` column of `members`, sized for about `count` values."""

    def __init__(self, members: DataFrame, count: int):
        self.size = min(1 << max(BITS_PER_MEMBER * count, 64).bit_length(), MAX_BITS)
        probes = (
            F.shiftright("fingerprint", shift).bitwiseAND(self.size - 1)
            for shift in PROBE_SHIFTS
        )
        bits = members.select(F.explode(F.array(*probes)).alias("bit"))
        cells = bits.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(1L << int(bit % 64))")
        )
        cell_indices, bitmasks = (
            column.to_numpy() for column in cells.toArrow().columns
        )
        self.cells = np.zeros(self.size // 64, np.int64)
        self.cells[cell_indices] = bitmasks

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of possible members: all true members and a few false positives."""
        indices = np.arange(len(fingerprints))
        for shift in PROBE_SHIFTS:
            bits = (fingerprints[indices].view(np.int64) >> shift) & (self.size - 1)
            indices = indices[(self.cells[bits >> 6] >> (bits & 63)) & 1 == 1]
        return indices
