"""Elias-Fano encoding: n sorted integers below u in about n * (2 + log2(u / n)) bits, searchable without decoding."""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np

from lakemill.llm.ragged import bisect_ranges, lengths_to_offsets

_CHUNK_BITS = 16
# Low bits are fetched with an unaligned 8-byte read, which guarantees 56 usable bits at any bit offset.
_MAX_LOW_BITS = 56


class EliasFano:
    """An Elias-Fano encoded sequence. Lookups are vectorised and never decode the whole sequence.

    ``low`` packs the ``low_bits`` least significant bits of each value. ``high`` stores the rest in unary: a 0 starts
    each bucket of values with the same high bits, followed by a 1 for each value in the bucket.
    """

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.low_bits = low_bits
        self.low = low
        self.high = high
        self._low_mask = (1 << low_bits) - 1
        self._from_any_byte = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of non-negative 64-bit integers."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = min(
            max((int(values[-1]) // len(values)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        set_bit_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        high = np.zeros((set_bit_positions[-1] // _CHUNK_BITS + 2) * _CHUNK_BITS, bool)
        high[set_bit_positions] = True
        packed_low, packed_high = (
            np.packbits(bits, bitorder="little") for bits in (low, high)
        )
        return cls(low_bits, np.pad(packed_low, (0, 8)), packed_high.view("<u2"))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (
            self._ones.select(places) - places - 1
        ) << self.low_bits | self._low_part(places)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low_bits, self._zeros.count - 2)
        target_low = targets & self._low_mask
        starts, stops = (
            self._zeros.select(bucket) - bucket for bucket in (buckets, buckets + 1)
        )
        indices = bisect_ranges(self._low_part, starts, stops, target_low)
        return indices, (indices < stops) & (self._low_part(indices) == target_low)

    def _low_part(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.low_bits
        return (
            self._from_any_byte[bit_offsets >> 3] >> (bit_offsets & 7) & self._low_mask
        )

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self.high)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self.high)


class _SelectIndex:
    """Finds the n-th set bit using the cumulative popcount before each chunk."""

    def __init__(self, chunks: np.ndarray):
        self._chunks = chunks
        self._before = lengths_to_offsets(np.bitwise_count(chunks))
        self.count = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        chunk_idx = np.searchsorted(self._before, ranks, side="right") - 1
        table_idx = self._chunks[chunk_idx].astype(np.int64) * _CHUNK_BITS + (
            ranks - self._before[chunk_idx]
        )
        return chunk_idx * _CHUNK_BITS + _build_select_table()[table_idx]


@cache
def _build_select_table() -> np.ndarray:
    """Build a lookup table of bit positions for every possible chunk value, with the set bits listed first."""
    is_clear = (
        ~np.arange(1 << _CHUNK_BITS, dtype=np.uint16)[:, None]
        >> np.arange(_CHUNK_BITS, dtype=np.uint16)
        & 1
    )
    return np.argsort(is_clear, axis=1, kind="stable").astype(np.uint8).ravel()
