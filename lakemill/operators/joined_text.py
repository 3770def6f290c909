"""Ordered string aggregation per group, as a single value or paginated.

Both operators return the keys, the concatenated text under its original column name, the number of strings as
``items``, and the sum of each column in ``summed``. Null strings are skipped, and ``order`` is ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.ordering import with_range_id, rank_in_group
from lakemill.sources.scratch import materialize


def join_texts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text: str,
    separator: str,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the ``text`` values in order, returning one row per group.

    Sorting and most of the concatenation run per range partition. The final aggregation only combines one partial
    result per range, but the output is still a single value and must stay below Spark's 2 GB limit.
    """
    ranged_df = with_range_id(
        rows.select(*keys, *order, text, *summed), [*keys, *order]
    )
    partial_text = F.when(
        F.count(text) > 0, _concat_ordered(text, order, separator)
    ).alias(text)
    partials_df = ranged_df.groupBy(*keys, "_range").agg(
        partial_text, F.count(text).alias("items"), *_sum_columns(summed)
    )
    return partials_df.groupBy(*keys).agg(
        _concat_ordered(text, ["_range"], separator).alias(text),
        *_sum_columns(["items", *summed]),
    )


def join_texts_in_pages(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text: str,
    separator: str,
    summed: Sequence[str] = (),
    *,
    page_size: int,
) -> DataFrame:
    """Concatenate up to ``page_size`` strings per group and 1-based ``page_no``. Groups may be of any size."""
    non_null_df = rows.filter(F.isnotnull(text)).select(*keys, *order, text, *summed)
    # Tied rows may appear in any order. A unique tiebreaker lets a large run of ties be split across tasks.
    with_tiebreaker_df = materialize(
        non_null_df.withColumn("_copy", F.monotonically_increasing_id()), "texts"
    )
    ranked_df = rank_in_group(with_tiebreaker_df, keys, [*order, "_copy"], "_place")
    return ranked_df.groupBy(
        *keys, F.ceil(F.col("_place") / page_size).alias("page_no")
    ).agg(
        _concat_ordered(text, ["_place"], separator).alias(text),
        F.count("*").alias("items"),
        *_sum_columns(summed),
    )


def _concat_ordered(text: str, order: Sequence[str], separator: str) -> Column:
    sorted_structs = F.sort_array(
        F.collect_list(F.when(F.isnotnull(text), F.struct(*order, text)))
    )
    return F.array_join(sorted_structs[text], separator)


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
