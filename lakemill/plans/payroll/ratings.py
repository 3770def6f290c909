"""Run a sequence of DML statements against a ratings table and report metrics for each."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.changes import update_where
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Transaction, Warehouse

# A DML operation that runs in a transaction and returns the affected row count, or None if it was skipped.
Statement = Callable[[Transaction], int | None]


def lift_low_values(draft: Transaction, table: str, below: int, to: int) -> int | None:
    """Set values less than ``below`` to ``to``. Skip the update and return None if no value is at least ``below``."""
    if draft.read(table).filter(F.col("value") >= below).isEmpty():
        return None
    return update_where(draft, table, F.col("value") < below, {"value": F.lit(to)})


def run_statements(
    warehouse: Warehouse, table: str, statements: Sequence[Statement]
) -> DataFrame:
    """Run and commit each statement in order, reporting rows affected and the table's resulting row count and sum."""
    metrics_dfs = []
    for statement_no, statement in enumerate(statements, 1):
        with warehouse.draft() as txn:
            rows_affected = F.lit(statement(txn)).cast("bigint")
        metrics_df = txn.read(table).agg(
            F.lit(statement_no).alias("statement_no"),
            rows_affected.alias("rows_affected"),
            (rows_affected > 0).alias("found"),
            (rows_affected == 0).alias("not_found"),
            F.count("*").alias("table_rows"),
            F.sum("value").alias("value_sum"),
        )
        metrics_dfs.append(metrics_df)
    return union_all(metrics_dfs)
