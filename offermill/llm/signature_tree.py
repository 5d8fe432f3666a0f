"""A signature tree over sets, and a similarity join between two such trees.

Each leaf stores one set as a token bitmap. Each internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound
on the overlap of any two sets beneath them, so whole pairs of subtrees can be pruned at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

FAN_OUT = 4

_LONGS_PER_BATCH = 2**19


@dataclass(frozen=True)
class _Level:
    """The nodes at one height. Node ``n``'s children start at ``n * FAN_OUT`` one level down."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> Self:
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.most_bits, child_starts),
        )


class SignatureTree:
    """A tree over one or more sets, bulk-loaded in size order to keep size ranges narrow.

    A bitmap may omit tokens that appear in no join partner; ``sizes`` still counts them.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self._order = np.argsort(sizes, kind="stable")
        bitmaps = bitmaps[self._order]
        sizes = sizes[self._order]
        self._levels = [_Level(bitmaps, sizes, sizes, _popcount(bitmaps))]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def join(
        self, other: Self, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all pairs of sets with a Jaccard similarity of at least ``percent``.

        Both trees are traversed in lockstep. The overlap bound is exact for two leaves, so the
        pruning check also verifies the final pairs. A self-join yields each pair of distinct sets
        once.
        """
        root = np.zeros(1, np.int64)
        stack = [(max(len(self._levels), len(other._levels)) - 1, root, root)]
        batch_size = max(
            _LONGS_PER_BATCH // FAN_OUT**2 // self._levels[0].bitmaps.shape[1], 1
        )
        left_child_offsets, right_child_offsets = np.divmod(
            np.arange(FAN_OUT**2), FAN_OUT
        )
        while stack:
            height, left_nodes, right_nodes = stack.pop()
            left, right = self._at(height), other._at(height)
            is_valid = (left_nodes < len(left.bitmaps)) & (
                right_nodes < len(right.bitmaps)
            )
            if other is self:
                is_valid &= (
                    left_nodes <= right_nodes if height else left_nodes < right_nodes
                )
            left_nodes = left_nodes[is_valid]
            right_nodes = right_nodes[is_valid]
            is_candidate = _may_meet_threshold(
                left, left_nodes, right, right_nodes, percent
            )
            left_nodes = left_nodes[is_candidate]
            right_nodes = right_nodes[is_candidate]
            if height == 0:
                yield self._order[left_nodes], other._order[right_nodes]
                continue
            for start in range(0, len(left_nodes), batch_size):
                left_children = (
                    left_nodes[start : start + batch_size, None] * FAN_OUT
                    + left_child_offsets
                )
                right_children = (
                    right_nodes[start : start + batch_size, None] * FAN_OUT
                    + right_child_offsets
                )
                stack.append(
                    (height - 1, left_children.ravel(), right_children.ravel())
                )

    def _at(self, height: int) -> _Level:
        return self._levels[min(height, len(self._levels) - 1)]


def build_bitmaps(
    set_indices: np.ndarray, bit_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of 64-bit words per set, turning on each given (set, bit) position."""
    bitmaps = np.zeros((num_sets, bit_indices.max(initial=0) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.add.at(
        bitmaps.ravel(), set_indices * bitmaps.shape[1] + bit_indices // 64, bit_masks
    )
    return bitmaps


def _may_meet_threshold(
    left: _Level,
    left_nodes: np.ndarray,
    right: _Level,
    right_nodes: np.ndarray,
    percent: int,
) -> np.ndarray:
    max_overlap = np.minimum(left.most_bits[left_nodes], right.most_bits[right_nodes])
    max_overlap = np.minimum(
        max_overlap, _popcount(left.bitmaps[left_nodes] & right.bitmaps[right_nodes])
    )
    min_union = left.smallest[left_nodes] + right.smallest[right_nodes] - max_overlap
    return (
        (100 * max_overlap >= percent * min_union)
        & (100 * left.largest[left_nodes] >= percent * right.smallest[right_nodes])
        & (100 * right.largest[right_nodes] >= percent * left.smallest[left_nodes])
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
