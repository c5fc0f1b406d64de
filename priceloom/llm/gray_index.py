"""A hierarchical index over 64-bit codes in Gray order, for Hamming distance joins (Tang et al., EDBT 2015).

Adjacent codes in Gray order share most of their bits. Each node covers a contiguous range of codes and stores their
common bits, so the distance between two nodes is a lower bound on the distance between their descendant codes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 1 << 16


class _Level(NamedTuple):
    """One tree level. Stores each node's group range and masks of the bits that are set or clear in all its codes."""

    ones: np.ndarray
    zeros: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.ones), 2)
        right = np.minimum(left + 1, len(self.ones) - 1)
        ones = self.ones[left] & self.ones[right]
        zeros = self.zeros[left] & self.zeros[right]
        return _Level(ones, zeros, self.first_group[left], self.last_group[right])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Hamming distance index that only compares codes with the same group ID."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self._order = np.lexsort((gray_rank(codes), groups))
        codes = codes[self._order]
        groups = groups[self._order]
        self._levels = [_Level(codes, ~codes, groups, groups)]
        while len(self._levels[-1].ones) > 2:
            self._levels.append(self._levels[-1].parents())

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input indices of all pairs within `max_distance`, in batches of bounded size."""
        for height, level in enumerate(self._levels):
            # Any two codes diverge at exactly one pair of siblings: the children of their lowest common ancestor.
            right = np.arange(1, len(level.ones), 2)
            yield from self._descend(height, right - 1, right, max_distance)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple]:
        ones, zeros, first_group, last_group = self._levels[height]
        lower_bounds = np.bitwise_count(
            (ones[left] & zeros[right]) | (zeros[left] & ones[right])
        )
        is_candidate = (lower_bounds <= max_distance) & (
            last_group[left] == first_group[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if height == 0:
            yield self._order[left], self._order[right]
            return
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            left_children = (
                2 * left[start : start + _PAIRS_PER_BATCH, None] + (0, 0, 1, 1)
            ).ravel()
            right_children = (
                2 * right[start : start + _PAIRS_PER_BATCH, None] + (0, 1, 0, 1)
            ).ravel()
            in_bounds = right_children < len(self._levels[height - 1].ones)
            yield from self._descend(
                height - 1,
                left_children[in_bounds],
                right_children[in_bounds],
                max_distance,
            )
