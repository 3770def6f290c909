"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``table``, which must have at most one row per join key.

    ``keys`` lists shared column names, or maps columns of ``rows`` to those of ``table``. Null keys never match
    unless ``match_nulls`` is set. ``how`` may also be ``inner``, ``left_semi`` or ``left_anti``.

    Spark broadcasts ``table`` if its measured size is small enough. Otherwise adaptive query execution splits a
    skewed key of ``rows`` across tasks, but only if each side reads directly from its own shuffle and the next
    operator does not rely on the partitioning. A plain join loses this optimization when ``table`` is aggregated
    by the join key, the usual case here. A null-safe comparison hashes differently from the raw key columns,
    which preserves it.
    """
    key_pairs = (
        keys.items() if isinstance(keys, Mapping) else [(key, key) for key in keys]
    )
    if not match_nulls:
        table = table.dropna(subset=[right_key for _, right_key in key_pairs])
    key_aliases = {right_key: f"_lookup_{right_key}" for _, right_key in key_pairs}
    condition = [
        F.col(left_key).eqNullSafe(F.col(key_aliases[right_key]))
        for left_key, right_key in key_pairs
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_on_any(
    rows: DataFrame, candidate_cols: Sequence[str], table: DataFrame, key: str
) -> DataFrame:
    """Inner join where ``table``'s ``key`` equals any of ``candidate_cols``; each matching pair appears once.

    An OR condition would require a nested loop join. Exploding the distinct candidate values makes it
    an equi-join.
    """
    exploded_key = F.explode(F.array_distinct(F.array(*candidate_cols))).alias(key)
    return rows.select("*", exploded_key).join(table, key)
