"""A hierarchical index for Hamming distance over 64-bit fingerprints (Tang et al., 2015).

Neighbours in Gray code order differ in few bits, so consecutive fingerprints share most of their
bits. The shared bits are stored in the parent node as a mask and a pattern, recursively up to one
root per tree. A search accumulates the distance as it descends, and prunes a pair of subtrees as
soon as the distance between their shared bits exceeds the search radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourcast.llm.arrays import concat_ranges, find_runs

FAN_OUT = 4
_PAIRS_PER_STEP = 1 << 14


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class GrayForest:
    """One tree per run of equal ids in `trees`. Each run's `fingerprints` must be in Gray order."""

    def __init__(self, fingerprints: np.ndarray, trees: np.ndarray) -> None:
        ones, zeros = fingerprints, ~fingerprints
        self.levels = [_Level(ones | zeros, ones)]
        self.comparisons = 0
        while (runs := find_runs(trees))[1].max(initial=1) > 1:
            positions = np.arange(len(trees)) - np.repeat(*runs)
            first_child = np.flatnonzero(positions % FAN_OUT == 0)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, first_child) for bits in (ones, zeros)
            )
            n_children = np.diff(first_child, append=len(trees))
            self.levels.append(_Level(ones | zeros, ones, first_child, n_children))
            trees = trees[first_child]

    def near_pairs(
        self, left: np.ndarray, right: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of fingerprints within `radius`, for tree index pairs `left <= right`.

        The search is depth-first and yields matches in batches to bound memory usage.
        """
        zeros = np.zeros(len(left), np.uint64)
        yield from self._descend(
            len(self.levels) - 1, left, right, zeros, zeros, radius
        )

    def _descend(
        self,
        depth: int,
        left: np.ndarray,
        right: np.ndarray,
        parent_mask: np.ndarray,
        distance: np.ndarray,
        radius: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        level = self.levels[depth]
        self.comparisons += len(left)
        mask = level.mask[left] & level.mask[right]
        diff_bits = (level.pattern[left] ^ level.pattern[right]) & mask & ~parent_mask
        distance = distance + np.bitwise_count(diff_bits)
        if depth == 0:
            is_match = (distance <= radius) & (left != right)
            yield left[is_match], right[is_match]
            return
        candidates = np.flatnonzero(distance <= radius)
        for start in range(0, len(candidates), _PAIRS_PER_STEP):
            parents = candidates[start : start + _PAIRS_PER_STEP]
            n_left = level.n_children[left[parents]]
            left_ids = concat_ranges(level.first_child[left[parents]], n_left)
            parents = parents.repeat(n_left)
            n_right = level.n_children[right[parents]]
            right_ids = concat_ranges(level.first_child[right[parents]], n_right)
            left_ids = left_ids.repeat(n_right)
            parents = parents.repeat(n_right)
            is_ordered = left_ids <= right_ids
            parents = parents[is_ordered]
            yield from self._descend(
                depth - 1,
                left_ids[is_ordered],
                right_ids[is_ordered],
                mask[parents],
                distance[parents],
                radius,
            )
