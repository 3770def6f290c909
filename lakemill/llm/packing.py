"""Pack documents into training sequences with minimal padding and balanced compute cost.

Attention does not cross document boundaries, so a segment's cost is linear plus quadratic in its token count.
Assigning segments longest first, each to the lowest-cost sequence with enough space, balances training step times.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.ragged import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
)
from lakemill.llm.tasks import Batches, Columns, map_batches, portions, select_texts
from lakemill.llm.tokenizing import TokenizerConfig

POOL_TEXT_BYTES = 4 << 20
ID_BYTES = 4
_SEGMENT_FIELDS = ("doc_id", "doc_row", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"n_tokens bigint, cost double, ids binary, pieces array<struct<{':bigint,'.join(_SEGMENT_FIELDS)}:bigint>>"


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for a segment. The defaults suit a transformer with hidden size 1,024."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the cost of a segment of ``length`` tokens."""
        return length * (self.linear + self.quadratic * length)


def pack_documents(
    documents: DataFrame,
    tokenization: TokenizerConfig,
    capacity: int = 1024,
    *,
    cost: AttentionCost = AttentionCost(),
    slack: float = 0.01,
    pool_text_bytes: int = POOL_TEXT_BYTES,
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``cost``, ``ids`` and ``pieces``.

    ``ids`` holds ``capacity`` little-endian uint32 values, padded with the end token id. ``pieces`` lists the segments:
    ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, at ``offset`` in the sequence.
    ``doc_row`` distinguishes rows that share a ``doc_id``, such as documents repeated by a mix.

    Each task packs its own documents in pools of ``pool_text_bytes``, so there is no shuffle and no key skew.
    Padding per pool is at most the fraction ``slack`` plus one sequence; more slack means fewer document splits.
    Sequence ids are unique and stable across task retries, but not consecutive.

    Duplicate rows are separate documents. Null or empty text yields only the end token id, and long text is split
    into full sequences and a remainder. Segments of equal length are placed in ascending ``doc_id`` order.
    """
    if capacity < 1 or slack < 0:
        raise ValueError(
            "The capacity must be positive, and the slack must not be negative"
        )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for pool in portions(batches, "text", pool_text_bytes):
            ids, offsets = tokenization.encode(pool["text"])
            plan = assign_segments(np.diff(offsets).tolist(), capacity, cost, slack)
            yield _fill_sequences(
                plan, pool, ids, offsets, capacity, cost, tokenization.end_id
            )

    sorted_df = select_texts(documents).sortWithinPartitions("doc_id", "text")
    sequences = map_batches(
        sorted_df.withColumn("doc_row", F.monotonically_increasing_id()),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def build_segment_report(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its token ``ids`` and their CRC-32."""
    ids = F.substring(
        "ids",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    segments = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_row",
        "ids",
    )


def assign_segments(
    lengths: list[int], capacity: int, cost: AttentionCost, slack: float
) -> np.ndarray:
    """Bin-pack documents by length and return (sequence, document, start, length) rows sorted by sequence.

    A segment that fits in no sequence is split: it fills the one with the most space and its remainder is requeued.
    """
    remainders = [
        (length % capacity, document, length - length % capacity)
        for document, length in enumerate(lengths)
    ]
    pending = sorted(
        (-length, document, start) for length, document, start in remainders if length
    )
    num_shared = math.ceil(
        sum(length for length, _, _ in remainders) * (1 + slack) / capacity
    )
    full_segments = (
        (document, start)
        for _, document, end in remainders
        for start in range(0, end, capacity)
    )
    plan = [
        (sequence, document, start, capacity)
        for sequence, (document, start) in enumerate(full_segments, num_shared)
    ]

    # Segment lengths never increase, so a sequence with enough space stays eligible until it is assigned a segment.
    cost_heap = []
    space_heap = [(-capacity, 0.0, sequence) for sequence in range(num_shared)]
    while pending:
        priority, document, start = heapq.heappop(pending)
        length = -priority
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            priority, total_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, -priority))
        total_cost, sequence, free_space = heapq.heappop(cost_heap)
        assigned = min(length, free_space)
        plan.append((sequence, document, start, assigned))
        if assigned < free_space:
            heapq.heappush(
                space_heap,
                (assigned - free_space, total_cost + cost.of(assigned), sequence),
            )
        if assigned < length:
            heapq.heappush(pending, (assigned - length, document, start + assigned))
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _fill_sequences(
    plan: np.ndarray,
    pool: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    cost: AttentionCost,
    padding_id: int,
) -> Columns:
    sequences, documents, starts, lengths = plan.T
    sequence_offsets = np.append(find_run_starts(sequences), len(plan))
    rows = get_parent_indices(sequence_offsets)
    token_offsets = lengths_to_offsets(lengths)
    positions = token_offsets[:-1] - token_offsets[sequence_offsets[rows]]

    packed_ids = np.full((len(sequence_offsets) - 1) * capacity, padding_id, "<u4")
    copy_ranges = np.column_stack(
        [rows * capacity + positions, offsets[documents] + starts, lengths]
    )
    for target, source, length in copy_ranges.tolist():
        packed_ids[target : target + length] = ids[source : source + length]

    doc_columns = pool.select(["doc_id", "doc_row"]).take(documents).columns
    fields = [*doc_columns, starts, lengths, np.diff(offsets)[documents], positions]
    return (
        np.diff(token_offsets[sequence_offsets]),
        np.add.reduceat(cost.of(lengths.astype(float)), sequence_offsets[:-1]),
        to_binary_array(packed_ids, np.arange(len(sequence_offsets)) * capacity),
        to_list_array(
            pa.StructArray.from_arrays(fields, _SEGMENT_FIELDS), sequence_offsets
        ),
    )
