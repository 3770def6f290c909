"""Named views and parameterized table functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import scalar_at
from lakemill.sources.tables import TableLoader, union_all

ALL_TABLES = "all"


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as the temporary view ``name`` and return a DataFrame that reads from it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def select_allowed_columns(
    rows: DataFrame, columns: Sequence[str], json_fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select allowlisted columns, plus string fields of variant columns specified as ``(column, path)`` pairs.

    Columns added to the source later are excluded until they are allowlisted. A field that holds an object or
    array returns null, because its nested values are not on the allowlist.
    """
    fields = (
        scalar_at(F.col(column), path).alias(name)
        for name, (column, path) in json_fields.items()
    )
    return rows.select(*columns, *fields)


def matching_or_all(
    load_table: TableLoader, name: str, key: str, value: object
) -> DataFrame:
    """Return the rows of the named table where ``key`` equals ``value``, or all rows if none match.

    The existence check is a pushed-down filter that stops at the first match. To use the result in SQL, pass it
    to ``spark.sql`` as an argument or register it as a view.
    """
    table = load_table(name)
    matching = table.filter(F.col(key) == F.lit(value))
    return table if matching.isEmpty() else matching


def sum_across_tables(
    load_table: TableLoader, names: Sequence[str], column: str
) -> DataFrame:
    """Return ``row_count`` and ``total_amount`` (the sum of ``column``) per table, plus an ``all`` grand total."""
    aggs = F.count("*").alias("rows"), F.sum(column).alias("sum")
    totals = union_all(
        load_table(name).agg(F.lit([name, ALL_TABLES]).alias("counts_for"), *aggs)
        for name in names
    )
    return (
        totals.withColumn("table_name", F.explode("counts_for"))
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.zeroifnull(F.sum("sum")).alias("total_amount"),
        )
    )
