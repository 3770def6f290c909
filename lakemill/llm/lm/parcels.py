"""Batch trigrams and scores for shuffling. Each row (a parcel) holds the packed records for one destination.

The per-row overhead is about a dozen records, so parcels must stay large regardless of the destination count.
Each task therefore has a bounded fan-out. When there are more destinations than that, records are partitioned
by destination range first and then repartitioned within each range, as in a radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemill.llm.lm import varints
from lakemill.llm.ragged import lengths_to_offsets, find_run_starts, stable_argsort
from lakemill.llm.tasks import Batches, Columns, map_batches, portions
from lakemill.llm.words import hash_uint64

FAN_OUT = 2048
# Size of roughly one million varint-encoded token ids.
CHUNK_BYTES = 2 << 20
# Trigram words in trie order. The first two form the shard key.
TRIGRAM_COLUMNS = ("previous", "word", "earlier")

# A parcel is flagged as skewed (``crowded``) above this multiple of the mean size, plus a margin for random variation.
_CROWDING_FACTOR, _CROWDING_MARGIN = 2, 16
# Consecutive documents share a destination, which keeps their row id deltas small.
_ROWS_PER_GROUP = 64
# Sort key width that leaves room to pack the record index into the same integer.
_KEY_BITS = 40


@dataclass(frozen=True)
class TrigramCounts:
    """Trigrams and their counts, to be shuffled to their shards."""

    paths: Sequence[np.ndarray]
    counts: np.ndarray

    columns: ClassVar[str] = (
        "crowded boolean, previous binary, word binary, earlier binary, counts binary"
    )
    measured_by: ClassVar[str] = "word"

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> TrigramCounts:
        """Deserialize the records in a batch of parcels."""
        return cls(
            [varints.unpack(batch[name])[0] for name in TRIGRAM_COLUMNS],
            varints.unpack(batch["counts"])[0],
        )

    @classmethod
    def joined(cls, parts: Sequence[TrigramCounts]) -> TrigramCounts:
        """Concatenate the records of one or more parts."""
        *paths, counts = map(
            np.concatenate, zip(*((*part.paths, part.counts) for part in parts))
        )
        return cls(paths, counts)

    def summed(self, shards: int = 1) -> TrigramCounts:
        """Sort by shard and hash, then sum the counts of adjacent identical trigrams."""
        hashes = _hash_bigrams(self.paths)
        hash_bits = _KEY_BITS - shards.bit_length()
        trigram_hashes = (
            hash_uint64(hashes + self.paths[2].view(np.uint64)) >> 64 - hash_bits
        ).view(np.int64)
        order = stable_argsort(
            _hashes_to_buckets(hashes, shards) << hash_bits | trigram_hashes
        )
        paths = [words[order] for words in self.paths]
        runs = _get_run_offsets(*paths)
        return TrigramCounts(
            [words[runs[:-1]] for words in paths],
            np.diff(lengths_to_offsets(self.counts[order])[runs]),
        )

    def parcels(self, shards: int, span: int) -> Columns:
        """Serialize the records into one parcel per non-empty range of ``span`` shards."""
        summed = self.summed(shards)
        keys = _hashes_to_buckets(_hash_bigrams(summed.paths), shards) // span
        offsets = _get_run_offsets(keys)
        is_skewed = (
            np.diff(offsets)
            > _CROWDING_FACTOR * len(keys) / max(len(offsets) - 1, 1) + _CROWDING_MARGIN
        )
        packed = (
            varints.pack(values, offsets) for values in (*summed.paths, summed.counts)
        )
        return keys[offsets[:-1]], is_skewed, *packed


@dataclass(frozen=True)
class ScoreRequests:
    """Trigrams and their document row ids (``rows``), to be shuffled to the shards that score them."""

    paths: Sequence[np.ndarray]
    rows: np.ndarray

    columns: ClassVar[str] = (
        "rows binary, repeats binary, previous binary, word binary, earlier binary"
    )
    measured_by: ClassVar[str] = "word"

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> ScoreRequests:
        """Deserialize the records in a batch of parcels."""
        rows = np.repeat(
            varints.unpack_ascending(batch["rows"])[0],
            varints.unpack(batch["repeats"])[0],
        )
        return cls([varints.unpack(batch[name])[0] for name in TRIGRAM_COLUMNS], rows)

    def parcels(self, shards: int, span: int) -> Columns:
        """Serialize the records into one parcel per non-empty range of ``span`` shards."""
        keys = _hashes_to_buckets(_hash_bigrams(self.paths), shards) // span
        order, runs, key_offsets, key_columns = _group_by_key_and_row(keys, self.rows)
        packed_words = (
            varints.pack(words[order], runs[key_offsets]) for words in self.paths
        )
        return *key_columns, varints.pack(np.diff(runs), key_offsets), *packed_words


@dataclass(frozen=True)
class PartialScores:
    """Integer-valued partial scores for ``rows``, to be shuffled for the final aggregation."""

    rows: np.ndarray
    sums: np.ndarray

    columns: ClassVar[str] = "rows binary, sums binary"
    measured_by: ClassVar[str] = "sums"

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> PartialScores:
        """Deserialize the records in a batch of parcels."""
        return cls(
            varints.unpack_ascending(batch["rows"])[0],
            varints.unpack_signed(batch["sums"])[0],
        )

    def parcels(self, num_groups: int, span: int) -> Columns:
        """Sum the scores per row and serialize them into one parcel per non-empty range of ``span`` groups."""
        row_runs = _get_run_offsets(self.rows)
        rows = self.rows[row_runs[:-1]]
        sums = np.diff(lengths_to_offsets(self.sums)[row_runs])
        keys = (
            _hashes_to_buckets(
                hash_uint64(rows.view(np.uint64) // _ROWS_PER_GROUP), num_groups
            )
            // span
        )
        order, runs, key_offsets, key_columns = _group_by_key_and_row(keys, rows)
        return *key_columns, varints.pack_signed(
            np.diff(lengths_to_offsets(sums[order])[runs]), key_offsets
        )


Records = TrigramCounts | ScoreRequests | PartialScores
Producer = Callable[[Batches], Iterable[Records]]


def partition_records(
    rows: DataFrame, producer: Producer, kind: type[Records], num_destinations: int
) -> DataFrame:
    """Run ``producer`` on each partition and pack its records into parcels with a single ``destination`` each."""

    def deserialize(batches: Batches) -> Iterator[Records]:
        return map(kind.unpack, portions(batches, kind.measured_by, CHUNK_BYTES))

    def serialize(
        read_records: Producer, span: int, batches: Batches
    ) -> Iterator[Columns]:
        return (
            records.parcels(num_destinations, span) for records in read_records(batches)
        )

    num_passes = max(math.ceil(math.log(num_destinations, FAN_OUT)), 1)
    radix = math.ceil(num_destinations ** (1 / num_passes))
    schema = f"destination bigint, {kind.columns}"
    packed_df = map_batches(
        rows, partial(serialize, producer, radix ** (num_passes - 1)), schema
    )
    for level in reversed(range(num_passes - 1)):
        packed_df = map_batches(
            shuffle_by_destination(packed_df),
            partial(serialize, deserialize, radix**level),
            schema,
        )
    return packed_df


def shuffle_by_destination(packed_df: DataFrame) -> DataFrame:
    """Repartition and sort parcels by destination, splitting skewed destinations across tasks.

    Parcels are also sorted by content, so a retried task repacks them exactly as the first attempt did.
    """
    return packed_df.hint("rebalance", "destination").sortWithinPartitions(
        *packed_df.columns
    )


def _hash_bigrams(paths: Sequence[np.ndarray]) -> np.ndarray:
    return hash_uint64((paths[0] << 32 ^ paths[1]).view(np.uint64))


def _hashes_to_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map hashes to bucket ids in ``[0, count)``."""
    return ((hashes >> 32) * count >> 32).view(np.int64)


def _get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    return np.append(find_run_starts(*columns), len(columns[0]))


def _group_by_key_and_row(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Columns]:
    """Return the sort order, (key, row) run offsets, per-key offsets into the runs, and keys with packed row ids."""
    order = np.argsort(rows, kind="stable")
    order = order[stable_argsort(keys[order])]
    runs = _get_run_offsets(keys[order], rows[order])
    keys = keys[order[runs[:-1]]]
    rows = rows[order[runs[:-1]]]
    key_offsets = _get_run_offsets(keys)
    return (
        order,
        runs,
        key_offsets,
        (keys[key_offsets[:-1]], varints.pack_ascending(rows, key_offsets)),
    )
