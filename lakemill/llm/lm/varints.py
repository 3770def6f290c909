"""Varint encoding of non-negative integers (7 bits per byte), so frequent word ids take one byte in a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lakemill.llm.ragged import to_binary_array, get_byte_buffers, lengths_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value. The high bit of each byte is the continuation bit."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into flat values and list offsets."""
    data, offsets = get_byte_buffers(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.searchsorted(ends, offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` lists, which must be non-empty and non-decreasing."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending`` into flat values and list offsets."""
    deltas, offsets = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_signed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """ZigZag-encode and ``pack`` lists of signed integers."""
    return pack(values << 1 ^ values >> 63, offsets)


def unpack_signed(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_signed`` into flat values and list offsets."""
    values, offsets = unpack(packed)
    return values >> 1 ^ -(values & 1), offsets
