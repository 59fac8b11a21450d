"""Align two tokenizations of the same bytes by merging their end offsets in equal-sized segments.

Merging two sorted lists traces a path through their merge grid. A binary search along a diagonal
finds where the path crosses it, which partitions the path into independent segments (Odeh et al.,
"Merge Path - Parallel Merging Made Simple", 2012). All segments advance in lockstep using
vectorized operations, so one long text takes no more steps than many short ones.
"""

from dataclasses import dataclass

import numpy as np

# Number of token end offsets merged per segment.
PIECE_STEPS = 64


@dataclass(frozen=True)
class Overlaps:
    """The byte spans where one A token overlaps one B token, ordered by offset."""

    a: np.ndarray
    """The index of the A token."""
    b: np.ndarray
    end: np.ndarray
    """The offset at which the span ends and the next begins."""
    closes: np.ndarray
    """Whether both tokens end at this offset, which links them and closes an alignment group."""
    group: np.ndarray
    """The number of groups closed before the span."""


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal `d`, count A's offsets among the first `d` merged. Ties take A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        a_precedes_b = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[a_precedes_b]] = middle[a_precedes_b] + 1
        high[active[~a_precedes_b]] = middle[~a_precedes_b]
    return low


def merge_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_size: int = PIECE_STEPS
) -> Overlaps:
    """Align two strictly increasing arrays of positive token end offsets with equal last values."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_size)
    a = split_diagonals(a_ends, b_ends, diagonals)
    b = diagonals - a

    # An exhausted array is clamped to its last offset, so it produces no further overlaps.
    a_offsets = np.append(0, a_ends)
    b_offsets = np.append(0, b_ends)
    start = np.maximum(a_offsets[a], b_offsets[b])
    n_closed = np.zeros(len(diagonals), np.int32)
    steps = []
    for _ in range(segment_size):
        a_end = a_offsets.take(a + 1, mode="clip")
        b_end = b_offsets.take(b + 1, mode="clip")
        end = np.minimum(a_end, b_end)
        has_overlap = end > start
        closes_group = has_overlap & (a_end == b_end)
        steps.append(
            (
                has_overlap,
                a.astype(np.int32),
                b.astype(np.int32),
                end,
                closes_group,
                n_closed,
            )
        )
        advance_a = a_end <= b_end
        a = a + advance_a
        b = b + ~advance_a
        start = end
        n_closed = n_closed + closes_group

    # Make group ids global: a segment's group 0 continues the group left open by earlier segments.
    has_overlap, *fields, groups = (np.stack(field).T for field in zip(*steps))
    groups += (np.cumsum(n_closed) - n_closed)[:, None]
    return Overlaps(*(field[has_overlap] for field in (*fields, groups)))
