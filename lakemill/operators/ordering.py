"""Row numbers, ranks and running totals that avoid shuffling a whole table or group to a single task.

Spark processes each window partition in one task. Where a partition can be very large, these operators
range-partition the rows, process each range independently, and then apply a per-range offset.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import create_literal_table

Order = Sequence[Column | str]

# Spark computes a top-n by sending n rows from every task to a single task, which only scales for small n.
MAX_TOP_N_PER_TASK = 1000


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``int`` rank in ``rank_col``.

    For small ``n``, Spark applies the group limit before the shuffle, so skewed groups add no extra cost.
    """
    if n > MAX_TOP_N_PER_TASK:
        ranked = rank_in_group(rows, keys, order_by, rank_col)
    else:
        ranked = rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``recency_cols``, compared in order."""
    return top_per_group(
        rows, keys, [F.desc(column) for column in recency_cols], 1, "_place"
    ).drop("_place")


def top_n_rows(rows: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows of the whole table, with a 1-based rank in ``rank_col``."""
    if n > MAX_TOP_N_PER_TASK:
        return number_rows(rows, order_by, rank_col).filter(F.col(rank_col) <= n)
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def number_rows(rows: DataFrame, order_by: Order, position_col: str) -> DataFrame:
    """Assign consecutive 1-based row numbers in the given sort order."""
    return with_stored_position(
        materialize(rows.orderBy(*order_by), "sorted"), position_col
    )


def with_stored_position(df: DataFrame, position_col: str) -> DataFrame:
    """Assign 1-based row numbers in file order to a DataFrame read from the output of a single Parquet write.

    Row numbers are derived from the file name and row index, so they are deterministic across task retries.
    Only one count per file is collected to the driver.
    """
    indexed = df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            position_col: F.col("_metadata.row_index"),
        }
    )
    file_counts = sorted(
        indexed.groupBy("_file").count().collect(),
        key=lambda row: _parse_part_file_index(row[0]),
    )
    starts = accumulate((count for _, count in file_counts), initial=1)
    offsets = create_literal_table(
        df.sparkSession,
        zip((name for name, _ in file_counts), starts),
        "_file string, _first long",
    )
    return indexed.join(offsets, "_file").select(
        *df.columns, (F.col("_first") + F.col(position_col)).alias(position_col)
    )


def _parse_part_file_index(file_name: str) -> tuple[int, int]:
    partition_id, file_counter = re.match(
        r"part-(\d+)-.*[-.]c(\d+)\.", file_name
    ).groups()
    return int(partition_id), int(file_counter)


def rank_in_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group in the given sort order. Scales to groups of any size."""
    numbered = number_rows(rows, [*keys, *order_by], rank_col)
    offsets = numbered.groupBy(*keys).agg(F.min(rank_col).alias("_start"))
    joined = lookup(numbered, offsets, keys, match_nulls=True)
    return joined.withColumn(rank_col, F.col(rank_col) - F.col("_start") + 1).drop(
        "_start"
    )


def with_range_id(rows: DataFrame, order_by: Order) -> DataFrame:
    """Split the rows into similarly sized range partitions and add their IDs, in sort order, as ``_range``.

    Range boundaries are sampled, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    total_col: str,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value_col`` within each group, including the current row."""
    partitioned = materialize(with_range_id(rows, [*keys, *order_by]), "ranged")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*keys, "_range").agg(
        F.sum(F.sum(value_col)).over(offset_window).alias("_carried")
    )
    sum_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = lookup(
        partitioned.withColumn(total_col, F.sum(value_col).over(sum_window)),
        offsets,
        [*keys, "_range"],
        match_nulls=True,
    )
    return joined.withColumn(
        total_col, F.col(total_col) + F.zeroifnull("_carried")
    ).drop("_range", "_carried")
