"""Per-task signature tree over token sets, with a dual-tree traversal that finds candidate similar pairs.

Each leaf is one set, represented by a bitmap in which each token sets a bit. An internal node stores the OR of its
children's bitmaps and the range of their set sizes. The bits shared by two nodes bound the overlap between any set
under one and any set under the other, so a node pair that cannot reach the threshold is pruned with all its descendants.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_WORDS_PER_BATCH = 1 << 17
_MIXED_GROUP = -1


class Nodes(NamedTuple):
    """One level of the tree. `hidden` is the maximum number of bit collisions within any single set under a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    @classmethod
    def leaves(cls, token_sets: Sequence[np.ndarray]) -> "Nodes":
        sizes = np.array([len(tokens) for tokens in token_sets])
        bits = np.zeros(
            (len(token_sets), 64 * math.ceil(_BITS_PER_TOKEN * sizes.mean() / 64)), bool
        )
        bits[
            np.repeat(np.arange(len(token_sets)), sizes),
            np.concatenate(token_sets) % bits.shape[1],
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        return cls(bitmaps, sizes, sizes, sizes - _popcount_rows(bitmaps))

    def parents(self) -> "Nodes":
        child_offsets = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Nodes(
            *(
                reducer.reduceat(values, child_offsets)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_be_similar(
        self, left: np.ndarray, right: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return a mask of the node pairs whose Jaccard upper bound (max overlap / min union) meets the threshold."""
        common_bits = _popcount_rows(self.bitmaps[left] & self.bitmaps[right])
        max_overlap = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.largest[left], self.largest[right])
        )
        min_union = (
            np.maximum(self.smallest[left], max_overlap)
            + np.maximum(self.smallest[right], max_overlap)
            - max_overlap
        )
        return 100 * max_overlap >= threshold_percent * min_union


def _popcount_rows(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


class LeafGroups:
    """Tracks disjoint groups of leaves that need no pairwise comparison, and the nodes contained in a single group."""

    def __init__(self, labels: np.ndarray):
        self.labels = np.unique(labels, return_inverse=True)[1]
        self._by_level = [self.labels]

    def unite(self, left: int, right: int) -> None:
        self.labels[self.labels == self.labels[left]] = self.labels[right]
        self._by_level = [self.labels]

    def differ(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the node pairs that span more than one group."""
        while len(self._by_level) <= level:
            child_labels = self._by_level[-1]
            min_labels, max_labels = (
                reducer.reduceat(
                    child_labels, np.arange(0, len(child_labels), _FAN_OUT)
                )
                for reducer in (np.minimum, np.maximum)
            )
            self._by_level.append(
                np.where(min_labels == max_labels, min_labels, _MIXED_GROUP)
            )
        labels = self._by_level[level]
        return (labels[left] != labels[right]) | (labels[left] == _MIXED_GROUP)


def iter_candidate_pairs(
    token_sets: Sequence[np.ndarray], threshold_percent: int, *groupings: LeafGroups
) -> Iterator[tuple[int, int]]:
    """Yield each candidate pair of non-empty sets once, skipping pairs that share a group in any of `groupings`.

    The tree is traversed against itself depth first, in batches of node pairs. Groups that the caller merges during
    iteration prune the remaining search, so a tree of near duplicates finishes after about one pair per set.
    """
    levels = [Nodes.leaves(token_sets)]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    batch_size = max(_FAN_OUT**2, _WORDS_PER_BATCH // levels[0].bitmaps.shape[1])
    child_pairs = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(levels) - 1, np.zeros((2, 1), np.intp))]
    while stack:
        level, pairs = stack.pop()
        for groups in groupings:
            pairs = pairs[:, groups.differ(level, *pairs)]
        pairs = pairs[:, levels[level].may_be_similar(*pairs, threshold_percent)]
        if level:
            left, right = pairs = (_FAN_OUT * pairs[:, :, None] + child_pairs).reshape(
                2, -1
            )
            pairs = pairs[:, (left <= right) & (right < len(levels[level - 1].bitmaps))]
            stack += [
                (level - 1, pairs[:, start : start + batch_size])
                for start in range(0, pairs.shape[1], batch_size)
            ]
        else:
            yield from zip(*pairs[:, pairs[0] < pairs[1]].tolist())
