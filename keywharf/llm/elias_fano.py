"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017), queried in place.

All lookups are vectorized and read directly from a buffer, such as a memory-mapped file. Nothing is decompressed;
loading a sequence only computes popcounts over its upper bit vector.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from keywharf.llm.arrays import run_start_mask, sizes_to_offsets

# For each byte value, the positions of its set bits followed by those of its unset bits.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def join_sections(sections: Sequence[bytes]) -> bytes:
    """Pack byte strings into one buffer, each eight-byte aligned and padded with at least eight zero bytes."""
    padded = [section + bytes(8 + -len(section) % 8) for section in sections]
    offsets = sizes_to_offsets(np.array([len(section) for section in padded])) + 8 * (
        len(padded) + 1
    )
    return offsets.astype("<i8").tobytes() + b"".join(padded)


def split_sections(buffer: np.ndarray) -> list[np.ndarray]:
    """Return views of the padded sections in a buffer built by :func:`join_sections`."""
    offsets = buffer[: buffer[:8].view("<i8")[0]].view("<i8")
    return [buffer[start:end] for start, end in pairwise(offsets.tolist())]


class EliasFano:
    """A non-decreasing integer sequence stored in about ``2 + log2(range / count)`` bits per value.

    The low bits of each value are stored verbatim. The high bits are unary encoded: value ``i`` sets bit
    ``(value >> low_bits) + i`` of the upper bit vector.
    """

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        count, max_value = len(values), int(values[-1])
        low_bits = min(max((max_value // count).bit_length() - 1, 0), 56)
        upper = np.zeros(count + (max_value >> low_bits) + 1, bool)
        upper[(values >> low_bits) + np.arange(count)] = True
        lower = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        packed = [
            np.packbits(bits, bitorder="little").tobytes() for bits in (lower, upper)
        ]
        return join_sections([bytes([low_bits]), *packed])

    def __init__(self, buffer: np.ndarray):
        header, lower, upper = split_sections(buffer)
        self._low_bits = int(header[0])
        self._lower = np.ndarray(len(lower) - 7, "<i8", lower, strides=(1,))
        self._upper = upper.view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._upper))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._lower[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in the upper bit vector of the occurrence of ``bit`` with each zero-based rank."""
        cumulative_counts = self._ones_before if bit else self._zeros_before
        word_indices = np.searchsorted(cumulative_counts, ranks, "right") - 1
        words = self._upper[word_indices] if bit else ~self._upper[word_indices]
        local_ranks = (ranks - cumulative_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            low_half_counts = np.bitwise_count(words >> bit_offsets & (1 << width) - 1)
            in_high_half = local_ranks >= low_half_counts
            local_ranks -= low_half_counts * in_high_half
            bit_offsets += np.uint8(width) * in_high_half
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BIT_POSITIONS[(words >> bit_offsets).astype(np.uint8), local_ranks]
        )

    def _select_from(
        self, starts: np.ndarray, ranks: np.ndarray, bit: int
    ) -> np.ndarray:
        """Find the first occurrence of ``bit`` at or after each start, given the rank of that occurrence.

        Most are in the same 64-bit word as their start; the rest fall back to :meth:`_select`.
        """
        words = self._upper[starts >> 6] if bit else ~self._upper[starts >> 6]
        words >>= (starts & 63).astype(np.uint8)
        positions = starts + np.bitwise_count(~words & words - 1)
        fallback_indices = np.flatnonzero(words == 0)
        positions[fallback_indices] = self._select(ranks[fallback_indices], bit)
        return positions

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        return (self._select(indices, 1) - indices) << self._low_bits | self._low(
            indices
        )

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and at ``indices + 1``."""
        positions = self._select(indices, 1)
        next_indices = indices + 1
        high = positions - indices
        next_high = self._select_from(positions + 1, next_indices, 1) - next_indices
        return high << self._low_bits | self._low(
            indices
        ), next_high << self._low_bits | self._low(next_indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._low_bits, self._zeros_before[-1] - 1)
        low = targets & (1 << self._low_bits) - 1
        lower_bound = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), 0) + 1 - high, 0
        )
        bucket_end = self._select_from(lower_bound + high, high, 0) - high
        active = np.flatnonzero(lower_bound < bucket_end)
        remaining = (bucket_end - lower_bound)[active]
        while len(active):
            start, half = lower_bound[active], remaining >> 1
            is_below = self._low(start + half) < low[active]
            lower_bound[active] = start + (half + 1) * is_below
            remaining = (remaining - is_below) >> 1
            still_active = np.flatnonzero(remaining > 0)
            active = active[still_active]
            remaining = remaining[still_active]
        return lower_bound, (lower_bound < bucket_end) & (self._low(lower_bound) == low)


class TrieLevel:
    """One trie level: the ordered children of the previous level's nodes, stored as two Elias-Fano sequences.

    The first holds a pointer to each parent's first child. The second holds the children's word IDs, each offset by
    the last value before its sibling group so that the sequence stays monotonic across parents. Word lookups are
    therefore relative to the parent's base offset.
    """

    @staticmethod
    def encode(parents: np.ndarray, word_ids: np.ndarray, n_parents: int) -> bytes:
        """Encode distinct (parent, word ID) pairs, which must be sorted in ascending order."""
        gaps = np.where(
            run_start_mask(parents), word_ids + 1, np.diff(word_ids, prepend=0)
        )
        pointers = np.searchsorted(parents, np.arange(n_parents + 1))
        return join_sections(
            [EliasFano.encode(pointers), EliasFano.encode(sizes_to_offsets(gaps))]
        )

    def __init__(self, buffer: np.ndarray):
        self._pointers, self._words = map(EliasFano, split_sections(buffer))

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, word ID), or -1 if either is absent. Adjacent duplicates share a lookup."""
        is_run_start = run_start_mask(parents) | run_start_mask(word_ids)
        query_indices = np.flatnonzero(is_run_start & (parents >= 0))
        is_new_parent = run_start_mask(parents[query_indices])
        contexts = parents[query_indices][is_new_parent]
        context_indices = np.cumsum(is_new_parent) - 1
        start, end = self._pointers.with_next(contexts)
        successors, is_exact = self._words.successor(
            self._words.at(start)[context_indices] + word_ids[query_indices] + 1
        )
        nodes = np.full(len(parents), -1)
        nodes[query_indices] = np.where(
            is_exact & (successors <= end[context_indices]), successors - 1, -1
        )
        return nodes[is_run_start][np.cumsum(is_run_start) - 1]
