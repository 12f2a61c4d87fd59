"""Executor-side steps of the Jaccard join: shingling, generating blocking keys, and comparing the sets in a tile."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keywharf.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    ngram_hashes,
    split_words,
)
from keywharf.llm.hashed_keys import KeyFilter

BAND_BITS = 6

_RARITY_BITS = 4

# About one key in this many is redundant. More would prune more false positives, but every key must be emitted.
_SPARE_SHARE = 10

_BITMAP_BITS_PER_SHINGLE = 8


class JaccardSimilarity(NamedTuple):
    """Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard index >= ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def most_different(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match. The bound is exact."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of this size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the smallest set that can match a set of this size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def spare_keys(self, band: np.ndarray) -> np.ndarray:
        """Return how many of a set's keys in a size band can be pruned without missing a match."""
        band_min = 2**band // 2
        return self.most_different(band_min, band_min) // _SPARE_SHARE

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one shingle."""
        words = split_words(texts).hashed()
        padding = self.shingle_words - 1
        positions = np.arange(len(words.values)) + words.owners() * padding
        padded = np.zeros(len(words.values) + len(texts) * padding, np.uint64)
        padded[positions] = words.values
        is_shingle_start = words.places() <= words.spread(
            np.maximum(words.sizes - self.shingle_words, 0)
        )
        return (
            RaggedArray(
                ngram_hashes(padded, self.shingle_words)[positions], words.offsets
            )
            .where(is_shingle_start)
            .as_sets()
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _keys_in_band(
    sets: RaggedArray,
    bands: np.ndarray,
    similarity: JaccardSimilarity,
    common: KeyFilter,
) -> tuple[np.ndarray, np.ndarray]:
    sizes, band_max = sets.sizes, 2**bands - 1
    n_partitions = (
        similarity.most_different(band_max, similarity.largest_partner(band_max))
        * 3
        // 2
        + 16
    )
    max_match_size = np.where(
        sizes > band_max, band_max, similarity.largest_partner(sizes)
    )
    prefix_length = (
        similarity.most_different(sizes, max_match_size)
        + 2 * similarity.spare_keys(bands)
        + 1
    )

    row_indices = sets.owners()
    partition_ids = (sets.values >> 32).view(np.int64) * sets.spread(n_partitions) >> 32
    starts = np.flatnonzero(run_start_mask(partition_ids) | run_start_mask(row_indices))
    signatures = mix64(np.add.reduceat(sets.values, starts)) >> (
        _RARITY_BITS + BAND_BITS
    )
    n_rare = np.add.reduceat(~common.admits(sets.values), starts, dtype=np.int64)
    rarity_rank = np.maximum(2**_RARITY_BITS - 1 - n_rare, 0).view(np.uint64)
    keys = (
        rarity_rank << (64 - _RARITY_BITS)
        | signatures << BAND_BITS
        | bands[row_indices[starts]].view(np.uint64)
    )

    sorted_keys = RaggedArray(keys, np.searchsorted(starts, sets.offsets)).as_sets()
    prefix = sorted_keys.where(sorted_keys.places() < sorted_keys.spread(prefix_length))
    # Matching sets share fewer partitions only if both have too few. Such sets emit the band number as a fallback key.
    fallback_rows = np.flatnonzero((sizes > 0) & (sorted_keys.sizes < prefix_length))
    return np.append(prefix.owners(), fallback_rows), np.append(
        prefix.values.view(np.int64), bands[fallback_rows]
    )


def blocking_keys(
    sets: RaggedArray, similarity: JaccardSimilarity, common: KeyFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and blocking keys such that matching sets always share a key and unrelated sets rarely do.

    A pair shares a key in the size band of its smaller set, which is stored in the key's low bits. All sets in a band
    are partitioned at the same hash boundaries. If at most ``d`` shingles differ, at most ``d`` partitions do, so
    under any fixed partition order the two prefixes of length ``d + n`` share ``n`` partitions (prefix filtering).
    Partitions with the most shingles outside ``common`` sort first, which avoids candidates caused by boilerplate.

    ``n`` is large enough that any :meth:`~JaccardSimilarity.spare_keys` of a set's keys in a band can be pruned,
    except the fallback key, which is the band number alone.
    """
    bands = _size_band(sets.sizes)
    min_bands = _size_band(similarity.smallest_partner(sets.sizes))
    same_band_keys = _keys_in_band(sets, bands, similarity, common)
    lower_band_keys = _keys_in_band(
        sets.where(sets.spread(min_bands < bands)), min_bands, similarity, common
    )
    return np.append(same_band_keys[0], lower_band_keys[0]), np.append(
        same_band_keys[1], lower_band_keys[1]
    )


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build a bitmap signature per set: a row of 64-bit words in which each shingle hash sets one bit."""
    width = int(sets.sizes.max()) * _BITMAP_BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.zeros(len(sets.sizes) * width, np.uint64)
    slots = sets.owners() * width + ((sets.values >> 6) % width).view(np.int64)
    np.bitwise_or.at(bitmaps, slots, np.uint64(1) << (sets.values & 63))
    return bitmaps.reshape(-1, width)


def find_similar_pairs_in_tile(
    sets: RaggedArray, similarity: JaccardSimilarity, groups: np.ndarray | None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row indices of each similar pair in a tile, with its intersection and union sizes.

    Each bit that differs between two bitmaps implies at least one shingle in the symmetric difference, so the Hamming
    distance gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2017). Only pairs that pass this filter
    are intersected.

    If ``groups`` labels the sets already known to be connected, only pairs that merge two groups are returned. A
    cluster of near-duplicates then costs about one intersection per set.
    """
    order = np.argsort(sets.sizes, kind="stable")
    sizes = sets.sizes[order]
    bitmaps = _build_bitmaps(sets)[order]
    labels = np.arange(len(order)) if groups is None else groups[order]
    ends = np.searchsorted(sizes, similarity.largest_partner(sizes), "right")
    for i, end in enumerate(ends[:-1].tolist()):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 : end] != labels[i])
        max_diffs = similarity.most_different(sizes[i], sizes[candidates])
        passes_filter = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            <= max_diffs
        )
        left = sets.row(order[i])
        for j, max_diff in zip(
            candidates[passes_filter].tolist(),
            max_diffs[passes_filter].tolist(),
            strict=True,
        ):
            if labels[j] == labels[i]:
                continue
            right = sets.row(order[j])
            n_shared = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            n_union = len(left) + len(right) - n_shared
            if n_shared and n_union - n_shared <= max_diff:
                yield order[i], order[j], n_shared, n_union
                if groups is not None:
                    labels[labels == labels[j]] = labels[i]
