"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all groups.

Multikey quicksort orders suffixes by their leading bytes, which resolves most of them. It is slow on long common
prefixes, so groups that are still tied at the shallow depth are sorted with a blind trie instead.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keywharf.llm.arrays import (
    RaggedArray,
    run_start_mask,
    byte_windows,
    sizes_to_offsets,
)

SHALLOW_BYTES = 32

# Number of bytes the quicksort compares as a single symbol.
LETTER_BYTES = 8

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def _multikey_quicksort(
    data: np.ndarray, buckets: RaggedArray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first ``depth`` bytes. Ties share the minimum rank.

    Each pass does a three-way partition of every active group around a pivot symbol. The partition equal to the pivot
    advances to the next symbol.
    """
    symbols = byte_windows(data, ">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(buckets.values), np.int64)
    indices = np.arange(len(buckets.values))
    sizes = buckets.sizes
    min_ranks = buckets.offsets[:-1]
    depths = np.zeros(len(buckets.sizes), np.int64)
    while len(indices):
        offsets = sizes_to_offsets(sizes)[:-1]
        group = np.repeat(np.arange(len(sizes)), sizes)
        symbol = symbols[buckets.values[indices] + depths[group]]
        pivot = symbol[offsets + rng.integers(sizes)][group]
        packed = np.sort(
            (3 * group + (symbol >= pivot) + (symbol > pivot)) << 32 | indices
        )
        partition = packed >> 32
        indices = packed & 0xFFFFFFFF

        starts = np.flatnonzero(run_start_mask(partition))
        parent, side = np.divmod(partition[starts], 3)
        sizes = np.diff(starts, append=len(indices))
        min_ranks = min_ranks[parent] + starts - offsets[parent]
        depths = depths[parent] + LETTER_BYTES * (side == 1)
        ranks[indices] = np.repeat(min_ranks, sizes)
        active = (sizes > 1) & (depths < depth)
        indices = indices[np.repeat(active, sizes)]
        sizes = sizes[active]
        min_ranks = min_ranks[active]
        depths = depths[active]
    return ranks


class _BlindTries:
    """One binary Patricia trie per group of equal-length keys.

    An internal node stores only the position of its branching bit. Insertion follows those bits down to a leaf,
    compares the key with that leaf once, and adds a node at the first differing bit. ``_links`` stores the roots
    followed by two children per node. Each entry is a node index or, for a leaf, the bitwise complement of a key index.
    """

    def __init__(self, keys: np.ndarray, groups: np.ndarray):
        _, first_keys, self._roots = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._keys = keys
        self._first_child = len(first_keys)
        self._nodes = 0
        self._links = np.concatenate([~first_keys, np.empty(2 * len(keys), np.int64)])
        self._branch_bit = np.zeros(len(keys), np.int64)
        pending = np.delete(np.arange(len(keys)), first_keys)
        slots = self._roots[pending]
        while len(pending):
            pending, slots = self._insert_some(pending, slots)

    def _bit(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._keys[keys, positions >> 3] >> (7 - (positions & 7)) & 1

    def _walk(
        self, keys: np.ndarray, slots: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Descend from each key's slot and return the slot of the first leaf or node branching at or after ``stop_bit``."""
        slots, active = slots.copy(), np.arange(len(keys))
        while len(active):
            nodes = self._links[slots[active]]
            can_descend = (nodes >= 0) & (self._branch_bit[nodes] < stop_bit[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = (
                self._first_child
                + 2 * nodes
                + self._bit(keys[active], self._branch_bit[nodes])
            )
        return slots

    def _insert_some(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one key per target edge. Return the keys still pending and the slots they reached."""
        leaves = ~self._links[
            self._walk(keys, slots, np.full(len(keys), 8 * self._keys.shape[1]))
        ]
        diffs = self._keys[keys] ^ self._keys[leaves]
        byte_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(keys)), byte_idx]
        is_new = first_diff != 0
        keys = keys[is_new]
        bits = (8 * byte_idx + _LEADING_ZEROS[first_diff])[is_new]
        slots = self._walk(keys, slots[is_new], bits)

        edges, selected = np.unique(slots, return_index=True)
        nodes = self._nodes + np.arange(len(edges))
        side = self._bit(keys[selected], bits[selected])
        self._branch_bit[nodes] = bits[selected]
        self._links[self._first_child + 2 * nodes + side] = ~keys[selected]
        self._links[self._first_child + 2 * nodes + 1 - side] = self._links[edges]
        self._links[edges] = nodes
        self._nodes += len(edges)
        return np.delete(keys, selected), np.delete(slots, selected)

    def smaller_keys(self) -> np.ndarray:
        """Count the smaller keys in each key's group by summing left subtree sizes wherever its path branches right."""
        keys = np.arange(len(self._keys))
        ranks = np.zeros(len(self._keys), np.int64)
        nodes = self._links[self._roots]
        left_counts = np.zeros(self._nodes, np.int64)
        while len(keys := keys[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            side = self._bit(keys, self._branch_bit[nodes])
            np.add.at(left_counts, nodes, 1 - side)
            ranks[keys] += side * left_counts[nodes]
            nodes = self._links[self._first_child + 2 * nodes + side]
        return ranks


def suffix_array(
    data: np.ndarray, buckets: RaggedArray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each non-empty bucket, given as offsets into ``data``, by their first ``depth`` bytes.

    Returns the stable sort order as indices into ``buckets.values``, and a mask of the sorted suffixes that tie with
    their predecessor. Every suffix must have at least ``depth`` bytes, and ``depth`` must exceed ``LETTER_BYTES``.
    """
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // LETTER_BYTES * LETTER_BYTES)
    ranks = _multikey_quicksort(data, buckets, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    # Randomize the insertion order to avoid the worst case, where a trie grows by only one node per step.
    tied = np.random.default_rng(0).permutation(tied)
    tails = sliding_window_view(data, depth - shallow_depth)[
        buckets.values[tied] + shallow_depth
    ]
    ranks[tied] += _BlindTries(tails, ranks[tied]).smaller_keys()
    packed = np.sort(ranks << 32 | np.arange(len(ranks)))
    return packed & 0xFFFFFFFF, ~run_start_mask(packed >> 32)
