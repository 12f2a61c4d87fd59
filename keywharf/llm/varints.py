"""Varint (LEB128) encoding for rows of small non-negative integers, used to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from keywharf.llm.arrays import RaggedArray, encode_utf8

_MAX_VARINT_BYTES = 9


def pack(rows: RaggedArray) -> pa.Array:
    """Encode each row as a byte string: seven bits per byte, least significant first, plus a continuation bit."""
    values = rows.values.astype(
        np.min_scalar_type(max_value := int(rows.values.max(initial=1)))
    )
    digits = np.empty((len(values), (max_value.bit_length() + 6) // 7), np.uint8)
    is_used = np.empty(digits.shape, bool)
    has_more = True
    for byte_index in range(digits.shape[1]):
        is_used[:, byte_index] = has_more
        has_more = values > 127
        digits[:, byte_index] = values.astype(np.uint8) | has_more * np.uint8(128)
        values >>= 7
    return (
        RaggedArray(digits.ravel(), rows.offsets * digits.shape[1])
        .where(is_used.ravel())
        .to_binary()
    )


def unpack(packed: pa.Array) -> RaggedArray:
    """Decode the output of :func:`pack` into rows of integers."""
    data, offsets = encode_utf8(packed)
    end_positions = np.flatnonzero(data < 128)
    padded = np.concatenate([np.zeros(_MAX_VARINT_BYTES, np.uint8), data])
    values, has_more = data.take(end_positions), True
    for lookback in range(1, _MAX_VARINT_BYTES):
        digits = padded[_MAX_VARINT_BYTES - lookback :].take(end_positions)
        has_more &= digits > 127
        if not has_more.any():
            break
        values = values.astype(
            np.min_scalar_type(2 ** (7 * lookback + 7) - 1), copy=False
        )
        values *= has_more * np.uint8(127) + 1
        values |= (digits & 127) * has_more
    return RaggedArray(values.astype(np.int64), np.searchsorted(end_positions, offsets))
