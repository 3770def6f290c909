"""Split an ordered table into consecutive, size-limited batches.

Each batch boundary depends on the previous one, which would normally force a single task. However, the only
state a range partition needs from earlier ranges is the size of the open batch. Each range therefore first
computes, in parallel, its final state for every possible initial size. A sequential scan of these summaries gives
each range its actual initial state, and the ranges then assign batch numbers, again in parallel.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from lakemill.operators.ordering import with_range_id
from lakemill.sources.scratch import materialize


def assign_batches(
    rows: DataFrame, order_by: Sequence[str], size: str, limit: int, batch_col: str
) -> DataFrame:
    """Add a 1-based batch number, ``batch_col``, to narrow rows taken in ascending ``order_by`` order.

    A batch always includes its first row, regardless of ``size``, and adds subsequent rows while its total is at
    most ``limit``. The ``order_by`` columns must form a unique key, and neither they nor ``size`` may be null.
    """
    ranged_df = materialize(with_range_id(rows, order_by), "ranged")
    sort_keys = [(column, "ascending") for column in order_by]

    # The next three functions run on the executors. They are nested so that they are serialized with the job.
    def compute_boundaries(sorted_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's running total, and the next batch's start index if a batch starts at that row."""
        sizes = sorted_rows[size].to_numpy().astype(np.int64)
        totals = sizes.cumsum()
        overflow_indices = totals.searchsorted(totals - sizes + limit, side="right")
        return totals, np.maximum(overflow_indices, np.arange(1, len(sizes) + 1))

    def summarize_range(key: tuple, unsorted_rows: pa.Table) -> pa.Table:
        """Return the batch count and last batch size for each row that could start the range's first new batch."""
        totals, next_start = compute_boundaries(unsorted_rows.sort_by(sort_keys))
        offsets = np.concatenate([[0], totals[:-1]])
        last_start = np.flatnonzero(offsets <= limit)
        thresholds = totals[last_start]
        batch_counts = np.ones_like(last_start)
        while (has_next := next_start[last_start] < len(totals)).any():
            last_start = np.where(has_next, next_start[last_start], last_start)
            batch_counts += has_next
        differs_from_next = np.append(
            (np.diff(last_start) != 0) | (np.diff(batch_counts) != 0), True
        )
        columns = {
            "reach": thresholds,
            "started": batch_counts,
            "fill": totals[-1] - offsets[last_start],
        }
        array_columns = {
            name: [values[differs_from_next]] for name, values in columns.items()
        }
        return pa.table(
            {"range": [key[0].as_py()], "total": [totals[-1]], **array_columns}
        )

    def assign_batch_numbers(key: tuple, unsorted_rows: pa.Table) -> pa.Table:
        sorted_rows = unsorted_rows.sort_by(sort_keys)
        totals, next_start = compute_boundaries(sorted_rows)
        open_batch, open_batch_size = initial_states[key[0].as_py()]
        start_flags = np.zeros(len(totals), np.int64)
        start = totals.searchsorted(limit - open_batch_size, side="right")
        while start < len(totals):
            start_flags[start] = 1
            start = next_start[start]
        return sorted_rows.append_column(
            batch_col, pa.array(open_batch + start_flags.cumsum())
        )

    ranges = ranged_df.groupBy("_range")
    summary_schema = "range long, total long, reach array<long>, started array<long>, fill array<long>"
    # One summary per range, bounded in length by one batch's row count. Stream them rather than collecting them.
    summaries = (
        materialize(ranges.applyInArrow(summarize_range, summary_schema), "outcomes")
        .orderBy("range")
        .toLocalIterator()
    )
    initial_states = dict(_chain(summaries, limit))
    return ranges.applyInArrow(
        assign_batch_numbers, StructType(list(ranged_df.schema)).add(batch_col, "long")
    ).drop("_range")


def _chain(
    summaries: Iterable[Row], limit: int
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield each range ID with the number and size of the batch that is open at the start of that range."""
    open_batch, open_batch_size = 0, limit + 1
    for summary in summaries:
        yield summary.range, (open_batch, open_batch_size)
        overflow_index = bisect_right(summary.reach, limit - open_batch_size)
        if overflow_index == len(summary.reach):
            open_batch_size += summary.total
        else:
            open_batch = open_batch + summary.started[overflow_index]
            open_batch_size = summary.fill[overflow_index]
