"""Insert, update, delete and merge on warehouse tables.

Each operation first finds the partitions or folders that contain affected rows, reading only the required
columns, and then rewrites them. Readers see the previous version of the table until the transaction commits.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.joins import lookup
from lakemill.operators.keys import with_surrogate_keys
from lakemill.sources.warehouse import (
    Transaction,
    PartitionValue,
    Snapshot,
    source_folder,
)

logger = logging.getLogger(__name__)

# Column defaults resolved at insert time. Any other default is a constant SQL expression.
IDENTITY = "IDENTITY"
INSERT_TIME = "CURRENT_TIMESTAMP"
INSERT_USER = "CURRENT_USER"
INSERT_SESSION = "CURRENT_SESSION"

_FOLDER = "_folder"


def align_to_table_schema(
    draft: Transaction, name: str, rows: DataFrame, run: RunContext
) -> DataFrame:
    """Select and cast ``rows`` to match a table's schema. Missing columns get their default value, or null.

    Defaults are never applied to a supplied column, even where it is null.
    """
    _require_columns(draft, name, rows.columns)
    run_defaults = {
        INSERT_TIME: run.timestamp,
        INSERT_USER: F.lit(run.user),
        INSERT_SESSION: F.lit(run.session_id),
    }
    for column, default in draft.entry(name).defaults.items():
        if column not in rows.columns and default == IDENTITY:
            rows = with_surrogate_keys(draft, name, rows, column)
        elif column not in rows.columns:
            rows = rows.withColumn(
                column,
                run_defaults[default] if default in run_defaults else F.expr(default),
            )
    values = {column: F.col(column) for column in rows.columns}
    schema = draft.schema(name)
    return rows.select(
        *(
            values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def insert_rows(
    draft: Transaction, name: str, rows: DataFrame, run: RunContext | None = None
) -> int:
    """Align rows with ``align_to_table_schema``, append them to an existing table and return the row count."""
    draft.append(name, align_to_table_schema(draft, name, rows, run or RunContext()))
    return _log_affected_rows(draft.last_written(name).count(), "inserted into", name)


def filter_new_rows(
    snapshot: Snapshot, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the table (null-safe). Appending only these makes a job idempotent."""
    if not snapshot.exists(name):
        return rows
    return lookup(
        rows, snapshot.read(name).select(*keys), keys, "left_anti", match_nulls=True
    )


def update_where(
    draft: Transaction, name: str, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Apply ``assignments`` to the rows matching ``condition`` and return the number of rows updated."""
    schema = draft.schema(name)
    _require_columns(draft, name, list(assignments))
    match_counts = _count_matches(draft, name, condition)
    if match_counts:
        update_exprs = {
            column: F.when(condition, value.cast(schema[column].dataType)).otherwise(
                F.col(column)
            )
            for column, value in assignments.items()
        }
        draft.rewrite(
            name,
            match_counts,
            lambda existing_df: existing_df.withColumns(update_exprs),
        )
    return _log_affected_rows(sum(match_counts.values()), "updated in", name)


def delete_where(draft: Transaction, name: str, condition: Column | None = None) -> int:
    """Delete the rows matching ``condition``, or all rows if it is omitted, and return the number deleted."""
    if condition is None:
        deleted_count = draft.read(name).count()
        draft.clear(name)
        return _log_affected_rows(deleted_count, "deleted from", name)
    match_counts = _count_matches(draft, name, condition)
    if match_counts:
        draft.rewrite(
            name,
            match_counts,
            lambda existing_df: existing_df.filter(~condition.eqNullSafe(True)),
        )
    return _log_affected_rows(sum(match_counts.values()), "deleted from", name)


def upsert(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    replacing: DataFrame | None = None,
    partition_by: str | None = None,
    within: Collection[PartitionValue] | None = None,
) -> None:
    """Replace all existing rows that share a key with ``rows`` and insert the rest. Create the table if needed.

    ``replacing`` gives the keys to replace explicitly, for cases where a key may have no replacement row. The
    keys are evaluated twice, so they must be deterministic. If the partitions containing the replaced rows are
    known, pass them as ``within`` to prune the others from the scan.
    """
    stale_keys_df = (rows if replacing is None else replacing).select(*keys).distinct()
    affected_folders = {}
    if draft.exists(name) and draft.paths(name, within):
        existing_keys_df = draft.read(name, partitions=within).select(
            *keys, source_folder().alias(_FOLDER)
        )
        affected_folders = _count_by_folder(
            lookup(existing_keys_df, stale_keys_df, keys, "left_semi", match_nulls=True)
        )

    def merge(existing_df: DataFrame) -> DataFrame:
        return lookup(
            existing_df, stale_keys_df, keys, "left_anti", match_nulls=True
        ).unionByName(rows)

    if affected_folders:
        draft.rewrite(name, affected_folders, merge)
    else:
        draft.append(name, rows, partition_by)


def backfill_column(draft: Transaction, name: str, column: str, value: Column) -> None:
    """Add or overwrite a column on every row of a table."""
    draft.replace(
        name, draft.read(name).withColumn(column, value), draft.entry(name).partition_by
    )


def _log_affected_rows(rows: int, action: str, name: str) -> int:
    logger.info("%d row(s) %s %s", rows, action, name)
    return rows


def _count_matches(snapshot: Snapshot, name: str, condition: Column) -> dict[str, int]:
    if not snapshot.entry(name).folders:
        return {}
    return _count_by_folder(
        snapshot.read(name).filter(condition).select(source_folder().alias(_FOLDER))
    )


def _count_by_folder(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(_FOLDER).count().collect())


def _require_columns(snapshot: Snapshot, name: str, columns: Sequence[str]) -> None:
    unknown_columns = sorted(set(columns) - set(snapshot.schema(name).names))
    if unknown_columns:
        raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
