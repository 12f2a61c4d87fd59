"""NumPy utilities for Arrow text batches: chunking, word tokenization, and word and n-gram hashing.

Words and n-grams are represented by 64-bit hashes, so two distinct values collide in about one in 2e19
comparisons. Memory usage is a small multiple of the chunk size, or of the longest text if that is larger.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20

SPACE = ord(" ")

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_LONG_WORD_BYTES = 32


def build_translation_table(separators: Iterable[int], lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte
        for byte in (table.lower() if lower else table)
    )


WHITE_SPACE = b" \t\n\v\f\r"
CASED_WORD_TABLE = build_translation_table(WHITE_SPACE, lower=False)
LOWERCASE_WORD_TABLE = build_translation_table(WHITE_SPACE)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once per value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self.offsets) - 1))

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value``, which is aligned with ``values``, by row."""
        return np.bincount(self.owners(), per_value, len(self.offsets) - 1).astype(
            np.float64
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> Self:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.offsets).where(is_run_start)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow array holding the raw bytes of each row."""
        byte_offsets = pa.py_buffer(
            (self.offsets * self.values.itemsize).astype(np.int32)
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.offsets) - 1,
            [None, byte_offsets, pa.py_buffer(self.values)],
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = 0,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` in ``column``, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + row_bytes
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def encode_utf8(
    texts: pa.Array, before: bytes = b"", after: bytes = b"", table: bytes | None = None
) -> RaggedArray:
    """Encode each text as UTF-8, wrap it in ``before`` and ``after``, and translate it with ``table`` if given."""
    prefix, suffix, separator = (
        pa.scalar(literal, pa.large_binary()) for literal in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix,
        texts.cast(pa.large_binary()),
        suffix,
        separator,
        null_handling="replace",
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    data = joined.buffers()[2].to_pybytes()
    return RaggedArray(
        np.frombuffer(data.translate(table) if table else data, np.uint8, offsets[-1]),
        offsets,
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from UTF-8 data and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight-byte window at each position as one integer, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class TokenizedTexts(NamedTuple):
    """Words stored as byte ranges of ``data``. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> RaggedArray:
        """Return the word hashes, with one row per text."""
        lengths = self.ends - self.starts
        windows = byte_windows(self.data)
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes ^ lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    windows[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return RaggedArray(hashes, self.offsets)


def split_words(texts: pa.Array, table: bytes = LOWERCASE_WORD_TABLE) -> TokenizedTexts:
    """Tokenize texts by translating their bytes with ``table`` and splitting on spaces."""
    data, offsets = encode_utf8(texts, after=b" ", table=table)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    return TokenizedTexts(
        data, starts, boundaries[1::2], np.searchsorted(starts, offsets)
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of ``hashes``."""
    combined = hashes.copy()
    for step in range(1, n):
        combined *= HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return mix64(combined)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & ~LOW_BYTE_MASKS[4]
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & LOW_BYTE_MASKS[4]).view(np.int64)
