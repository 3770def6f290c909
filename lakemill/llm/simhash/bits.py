"""Compute and compare SimHash fingerprints, which Spark stores as signed ``bigint`` values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemill.llm.ragged import concat_ranges
from lakemill.llm.words import Words

BITS = 64
# Lookup table from byte value to per-bit signs: +1 for a set bit, -1 for an unset bit.
_SIGNS = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def build_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and length of each ``width``-word shingle.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    word_counts = np.diff(words.firsts)
    num_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_idx = np.repeat(np.arange(len(word_counts)), num_shingles)
    return (
        text_idx,
        concat_ranges(words.firsts[:-1], num_shingles),
        np.repeat(np.minimum(word_counts, width), num_shingles),
    )


def compute_simhash(
    hashes: np.ndarray,
    text_idx: np.ndarray,
    text_count: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each text's SimHash by a weighted majority vote on each bit of its hashes. Ties give a 0 bit."""
    fingerprints = np.zeros((text_count, 8), np.uint8)
    bin_offsets = text_idx * 256
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + byte_values, weights, text_count * 256
        ).reshape(-1, 256)
        fingerprints[:, byte_idx] = np.packbits(
            histogram @ _SIGNS > 0, bitorder="little"
        )
    return fingerprints.view(np.int64).ravel()


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS
