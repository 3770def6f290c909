"""Exact distinct counts and modes over multiple columns, for high-cardinality keys and groups of any size.

For multiple distinct counts in one aggregation, Spark expands each row once per column and shuffles every copy.
When most groups are small, it is much cheaper to use ``collect_list`` and aggregate within the array. Large groups
do not fit in an array, so the strategy is chosen per group from its known size. Both give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.evaluation import evaluate_once
from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize

MAX_COLLECT_LIST_ROWS = 2_000


def distinct_counts_and_modes(
    rows: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame,
    distinct_cols: Mapping[str, str],
    mode_cols: Mapping[str, str],
    max_collect_list_rows: int = MAX_COLLECT_LIST_ROWS,
) -> DataFrame:
    """Compute distinct counts and modes, returning one row per group.

    ``distinct_cols`` and ``mode_cols`` map output names to source columns. Nulls are ignored, and ties resolve
    to the lowest value. ``group_sizes`` contains the keys and each group's exact row count in a ``rows`` column;
    it should be materialized because it is read more than once.
    """
    large_keys = group_sizes.filter(F.col("rows") > max_collect_list_rows).select(*keys)
    if large_keys.isEmpty():
        return _aggregate_from_lists(rows, keys, distinct_cols, mode_cols)
    large_keys = materialize(large_keys, "large-groups")
    small_groups, large_groups = (
        lookup(rows, large_keys, keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return _aggregate_from_lists(
        small_groups, keys, distinct_cols, mode_cols
    ).unionByName(
        _aggregate_from_frequencies(large_groups, keys, distinct_cols, mode_cols)
    )


def _aggregate_from_lists(
    rows: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str],
    mode_cols: Mapping[str, str],
) -> DataFrame:
    columns = _source_columns(distinct_cols, mode_cols)
    grouped = rows.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias("_rows"))
    value_arrays = grouped.select(
        *keys, evaluate_once(**{column: F.col("_rows")[column] for column in columns})
    )
    distinct_exprs = {
        f"_distinct_{column}": F.array_except(column, F.array(F.lit(None)))
        for column in columns
    }

    def compute_mode(column: str) -> Column:
        def build_sort_key(value: Column) -> Column:
            return F.struct(
                F.size(F.array_remove(column, value)).alias("others"),
                value.alias("value"),
            )

        return F.array_min(F.transform(f"_distinct_{column}", build_sort_key))["value"]

    return value_arrays.select("*", evaluate_once(**distinct_exprs)).select(
        *keys,
        *(
            F.size(f"_distinct_{column}").cast("bigint").alias(name)
            for name, column in distinct_cols.items()
        ),
        *(compute_mode(column).alias(name) for name, column in mode_cols.items()),
    )


def _aggregate_from_frequencies(
    rows: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str],
    mode_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate from per-value counts. Shuffling by both key and value spreads large groups across partitions."""
    columns = _source_columns(distinct_cols, mode_cols)
    frequencies = rows.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).count()

    def compute_mode(column: str) -> Column:
        return F.min(F.when(F.isnotnull(column), F.struct(-F.col("count"), column)))[
            column
        ]

    return frequencies.groupBy(*keys).agg(
        *(F.count(column).alias(name) for name, column in distinct_cols.items()),
        *(compute_mode(column).alias(name) for name, column in mode_cols.items()),
    )


def _source_columns(*mappings: Mapping[str, str]) -> list[str]:
    return list(
        dict.fromkeys(column for mapping in mappings for column in mapping.values())
    )
