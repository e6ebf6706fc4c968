"""Deep-shallow suffix sorting within a single task, based on Manzini and Ferragina (2004).

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied tend to share much longer
prefixes, so they are sorted with blind tries, which scan a long common prefix only once per suffix. Both phases are
vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pressvault.llm.arrays import sliding_uint64_view, run_start_mask

SHALLOW_BYTES = 24

_LEAF = np.iinfo(np.int32).max
_COMPARISON_BATCH_SIZE = 4096


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank when sorted by bucket ID, then by its first `depth` bytes.

    Tied suffixes share the lowest rank. Every suffix must be at least `depth` bytes long, and `depth` at least 8.
    """
    bucket_sizes = np.bincount(bucket_ids)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[bucket_ids]
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    tied = _multikey_quicksort(
        data, starts, ranks, np.flatnonzero(bucket_sizes[bucket_ids] > 1), shallow_depth
    )
    if len(tied) and depth > shallow_depth:
        tied = tied[np.argsort(ranks[tied])]
        tries = _BlindTries(
            data,
            starts[tied] + shallow_depth,
            run_start_mask(ranks[tied]),
            depth - shallow_depth,
        )
        ranks[tied] += tries.places()
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    unsorted: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Refine `ranks` in place by the first `limit` bytes, eight at a time, and return the indices still tied.

    Suffixes of equal rank form a group. Each group is three-way partitioned around a pivot, and only the suffixes
    equal to the pivot advance to the next eight bytes.
    """
    words = sliding_uint64_view(data, ">")
    pivots = np.empty(len(ranks), np.uint64)
    counts = np.empty(len(ranks), np.int64)

    def count_per_group(groups: np.ndarray, mask: np.ndarray) -> np.ndarray:
        counts[groups] = 0
        np.add.at(counts, groups, mask.astype(np.int64))
        return counts[groups]

    tied = [unsorted[:0]]
    depths = np.zeros(len(unsorted), np.int64)
    while len(unsorted):
        groups, keys = ranks[unsorted], words[starts[unsorted] + depths].astype(
            np.uint64
        )
        pivots[groups] = keys
        pivot = pivots[groups]
        is_less, is_equal = keys < pivot, keys == pivot
        groups = (
            groups
            + ~is_less * count_per_group(groups, is_less)
            + (keys > pivot) * count_per_group(groups, is_equal)
        )
        ranks[unsorted] = groups
        depths += 8 * is_equal
        is_tied = count_per_group(groups, np.ones(len(groups), bool)) > 1
        tied.append(unsorted[is_tied & (depths == limit)])
        is_active = is_tied & (depths < limit)
        unsorted = unsorted[is_active]
        depths = depths[is_active]
    return np.concatenate(tied)


class _BlindTries:
    """One binary blind trie per group of strings. A branch node stores only the index of the bit it tests.

    String `i` is leaf `i`, and inserting it may add branch node `len(starts) + i`. A branch node's children are stored
    in slots `2 * node` and `2 * node + 1`. Each trie's root is stored in the otherwise unused slot of its first leaf.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        length: int,
    ):
        self._data = data
        self._starts = starts
        self._strings = sliding_window_view(data, length)
        self._bits = np.full(2 * len(starts), _LEAF, np.int32)
        self._sizes = np.ones(2 * len(starts), np.int32)
        self._slots = np.empty(4 * len(starts), np.int64)

        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=len(starts))
        self._roots = np.repeat(2 * group_starts, group_sizes)
        self._slots[2 * group_starts] = group_starts
        for offset in range(1, group_sizes.max()):
            group_starts = group_starts[group_sizes > offset]
            group_sizes = group_sizes[group_sizes > offset]
            self._insert(group_starts + offset)

    def places(self) -> np.ndarray:
        """Return each string's rank within its group, i.e. the number of strings that sort before it."""
        string_ids = np.arange(len(self._starts))
        ranks = np.zeros(len(string_ids), np.int64)
        nodes = self._slots[self._roots]
        while (is_branch := self._bits[nodes] != _LEAF).any():
            string_ids = string_ids[is_branch]
            nodes = nodes[is_branch]
            sides = self._side(string_ids, nodes)
            ranks[string_ids] += sides * self._sizes[self._slots[2 * nodes]]
            nodes = self._slots[2 * nodes + sides]
        return ranks

    def _side(self, string_ids: np.ndarray, branch_nodes: np.ndarray) -> np.ndarray:
        bit_indices = self._bits[branch_nodes]
        return (
            self._data[self._starts[string_ids] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
            & 1
        )

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert at most one string per trie: descend to a leaf, compare, and branch at the first differing bit."""
        slots = self._roots[string_ids]
        leaves = self._slots[slots]
        active = np.arange(len(string_ids))
        path = []
        while len(active := active[self._bits[leaves[active]] != _LEAF]):
            child_slots = 2 * leaves[active] + self._side(
                string_ids[active], leaves[active]
            )
            leaves[active] = self._slots[child_slots]
            path.append((active, child_slots))
        split_bits = self._first_differing_bits(string_ids, leaves)

        for indices, child_slots in path:
            is_ancestor = self._bits[child_slots >> 1] < split_bits[indices]
            self._sizes[child_slots >> 1] += is_ancestor
            slots[indices[is_ancestor]] = child_slots[is_ancestor]

        is_new = split_bits != _LEAF
        self._sizes[leaves[~is_new]] += 1
        string_ids = string_ids[is_new]
        slots = slots[is_new]
        branch_nodes = len(self._starts) + string_ids
        siblings = self._slots[slots]
        self._bits[branch_nodes], self._sizes[branch_nodes] = (
            split_bits[is_new],
            self._sizes[siblings] + 1,
        )
        sides = self._side(string_ids, branch_nodes)
        (
            self._slots[2 * branch_nodes + sides],
            self._slots[2 * branch_nodes + 1 - sides],
        ) = (string_ids, siblings)
        self._slots[slots] = branch_nodes

    def _first_differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = self._starts[left], self._starts[right]
        chunks = [
            slice(i, i + _COMPARISON_BATCH_SIZE)
            for i in range(0, len(left), _COMPARISON_BATCH_SIZE)
        ]
        byte_offsets = np.concatenate(
            [
                (self._strings[left[c]] != self._strings[right[c]]).argmax(axis=1)
                for c in chunks
            ]
        )
        diff_bits = self._data[left + byte_offsets] ^ self._data[right + byte_offsets]
        bit_length = np.frexp(diff_bits.astype(np.float32))[1]
        return np.where(diff_bits, 8 * byte_offsets + 8 - bit_length, _LEAF)
