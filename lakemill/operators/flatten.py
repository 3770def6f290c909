"""Explode nested values into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_array(
    rows: DataFrame,
    array_col: Column | str,
    position_col: str,
    element_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its 1-based position in ``position_col``.

    Rows with a null or empty array are dropped. With ``outer``, each is kept once, with nulls in the new columns.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return rows.select(
        "*", explode(array_col).alias(position_col, element_col)
    ).withColumn(position_col, F.col(position_col) + 1)


def flatten_object(
    rows: DataFrame,
    map_col: Column | str,
    position_col: str,
    key_col: str,
    value_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode a map (an object with dynamic keys) into one row per key-value pair; see ``flatten_array``."""
    explode = F.posexplode_outer if outer else F.posexplode
    return rows.select(
        "*", explode(map_col).alias(position_col, key_col, value_col)
    ).withColumn(position_col, F.col(position_col) + 1)
