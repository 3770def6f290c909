"""Permuted block tables: group fingerprints into size-bounded buckets so that every close pair shares a bucket.

By the pigeonhole principle, two fingerprints that differ in at most r bits match on at least one of r + 1 disjoint
blocks of bits. Each block gets a table, keyed by the fingerprint rotated to make that block the prefix. Keys with
the same prefix form a bucket. Oversized buckets are split recursively in the same way, using the bits after the
prefix. Because the keys are distinct, splitting ends after a few levels regardless of skew, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.simhash.bits import BITS
from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import union_all

_BUCKET_KEYS = ("table", "front")


def build_buckets(entries: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Return the ``table`` and sorted ``entries`` of each bucket that has at least two entries.

    The input must have one row per distinct ``fingerprint``, which must be its first column. It is scanned
    multiple times.
    """
    if radius < 0 or max_size < 2**radius:
        raise ValueError(
            "The radius must not be negative, and a bucket must hold at least 2 ** radius fingerprints"
        )
    rows = entries.select(
        F.struct("*").alias("entry"),
        F.col("fingerprint").alias("key"),
        F.lit(0).cast("bigint").alias("table"),
    )
    suffix_bits, finalized = BITS, []
    while True:
        rows = _explode_blocks(rows, suffix_bits, radius + 1)
        suffix_bits -= suffix_bits // (radius + 1)
        bucket_sizes = rows.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_size).select(*_BUCKET_KEYS),
            "crowded",
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup(rows, oversized, _BUCKET_KEYS, "left_anti"))
        rows = materialize(lookup(rows, oversized, _BUCKET_KEYS, "left_semi"), "crowd")
    buckets = (
        union_all([*finalized, rows])
        .groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("entry").alias("entries"))
    )
    return buckets.filter(F.size("entries") > 1).select(
        "table", F.sort_array("entries").alias("entries")
    )


def get_earlier_block_masks(table: int, radius: int) -> list[int]:
    """Return the bit masks of the blocks whose tables precede ``table``.

    A pair that matches on one of these blocks also shares a bucket in an earlier table.
    """
    rotations = []
    while table:
        table, rotation = divmod(table - 1, radius + 1)
        rotations.append(rotation)
    suffix_masks, masks = [1 << bit for bit in reversed(range(BITS))], []
    for rotation in reversed(rotations):
        width = len(suffix_masks) // (radius + 1)
        masks += [
            sum(suffix_masks[block * width : (block + 1) * width])
            for block in range(rotation)
        ]
        suffix_masks = (
            suffix_masks[(rotation + 1) * width :] + suffix_masks[: rotation * width]
        )
    return masks


def _explode_blocks(rows: DataFrame, suffix_bits: int, num_blocks: int) -> DataFrame:
    """Emit one row per block of each key's lowest ``suffix_bits`` bits, assigned to that block's table."""
    width = suffix_bits // num_blocks
    keys = F.array(
        *(
            _rotate_low_bits(F.col("key"), suffix_bits, rotation * width)
            for rotation in range(num_blocks)
        )
    )
    return rows.select(
        "entry", "table", F.posexplode(keys).alias("turn", "key")
    ).select(
        "entry",
        "key",
        (F.col("table") * num_blocks + F.col("turn") + 1).alias("table"),
        F.shiftrightunsigned("key", suffix_bits - width).alias("front"),
    )


def _rotate_low_bits(key: Column, length: int, shift: int) -> Column:
    """Rotate the lowest ``length`` bits of ``key`` left by ``shift``."""
    if not shift:
        return key
    mask = -1 if length == BITS else (1 << length) - 1
    low_bits = key.bitwiseAND(mask)
    rotated = F.shiftleft(low_bits, shift).bitwiseOR(
        F.shiftrightunsigned(low_bits, length - shift)
    )
    return key.bitwiseXOR(low_bits).bitwiseOR(rotated.bitwiseAND(mask))
