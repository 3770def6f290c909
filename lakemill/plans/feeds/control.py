"""Loads driven by a control table. Each active row specifies source files, a format, a target and load options."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.text import is_full_match
from lakemill.operators.loading import (
    LoadOptions,
    OnError,
    Target,
    get_fully_loaded_files,
    load_into,
)
from lakemill.plans.feeds.catalog import FEEDS, LOAD_COLUMNS, Feed, target_from_table
from lakemill.plans.feeds.purchases import PURCHASES, purchase_target
from lakemill.session import run_concurrently
from lakemill.sources.formats import RECORD_COLUMNS, CsvFormat, JsonLinesFormat
from lakemill.sources.tables import empty_table, create_literal_table, union_all
from lakemill.sources.warehouse import Warehouse

# Number of active control rows to fetch and run per batch. Each row becomes a Spark job.
ROWS_AT_A_TIME = 1000

CONTROL_SCHEMA = """
    load_id bigint, source_stage_location string, target_database string, target_schema string, target_table string,
    file_type string, file_pattern string, field_delimiter string, on_error string, skip_header int,
    force_insert boolean, truncate_columns boolean, is_active boolean
"""
_REPORT_SCHEMA = (
    "load_id long, target string, status string,"
    "files_matched long, files_skipped long, rows_loaded long, rows_rejected long"
)


class _LoadResult(NamedTuple):
    load_id: int
    target: str
    status: str
    files_matched: int = 0
    files_skipped: int = 0
    rows_loaded: int = 0
    rows_rejected: int = 0


def load_from_control_table(
    warehouse: Warehouse,
    control: DataFrame,
    stage: DataFrame,
    run: RunContext,
    copy_history: DataFrame | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Run the loads for all active control rows concurrently and return one result row per load.

    Existing targets are loaded using their stored schema, so a new feed needs only a table and a control row.
    A missing target is created if its name matches a known feed's table. The status is ``INVALID`` for an unusable
    control row, ``NO_FILES`` if there are no files left to read, ``ABORTED`` if an invalid record stopped the load,
    and ``LOADED`` otherwise. Each load commits independently, so an aborted load does not affect the others.
    """
    spark = warehouse.spark
    rows = control.filter("is_active").toLocalIterator()
    reports = [empty_table(spark, _REPORT_SCHEMA)]
    while batch := list(islice(rows, ROWS_AT_A_TIME)):
        loads = [
            partial(_run_load, warehouse, row, stage, run, copy_history, feeds)
            for row in batch
        ]
        reports.append(
            create_literal_table(
                spark, sorted(run_concurrently(spark, loads)), _REPORT_SCHEMA
            )
        )
    return union_all(reports)


def _run_load(
    warehouse: Warehouse,
    row: Row,
    stage: DataFrame,
    run: RunContext,
    copy_history: DataFrame | None,
    feeds: Sequence[Feed],
) -> _LoadResult:
    name_parts = (row.target_database, row.target_schema, row.target_table)
    table = ".".join(name_parts)
    file_format = _resolve_file_format(row)
    file_filter = _build_file_filter(warehouse.spark, row)
    is_readable = file_format is not None and file_filter is not None
    target = (
        _resolve_target(warehouse, table, file_format, feeds, run)
        if is_readable
        else None
    )
    if target is None:
        return _LoadResult(row.load_id, table, "INVALID")

    files = stage.filter(file_filter)
    num_matched = files.count()
    if not num_matched:
        return _LoadResult(row.load_id, table, "NO_FILES")
    options = LoadOptions(
        on_error=OnError.CONTINUE if row.on_error == "CONTINUE" else OnError.ABORT,
        force=bool(row.force_insert),
        loaded_elsewhere=(
            None
            if copy_history is None
            else get_fully_loaded_files(copy_history, *name_parts)
        ),
    )
    report = load_into(warehouse, files, target, run, options)
    status = (
        "NO_FILES"
        if not report.files_read
        else "ABORTED" if report.aborted else "LOADED"
    )
    num_skipped = num_matched - report.files_read
    return _LoadResult(
        row.load_id,
        table,
        status,
        num_matched,
        num_skipped,
        report.rows_loaded,
        report.rows_rejected,
    )


def _resolve_target(
    warehouse: Warehouse,
    table: str,
    file_format: CsvFormat | JsonLinesFormat,
    feeds: Sequence[Feed],
    run: RunContext,
) -> Target | None:
    def matches_table_name(feed_table: str) -> bool:
        return feed_table.rpartition(".")[2].upper() == table.rpartition(".")[2]

    if matches_table_name(PURCHASES) and isinstance(file_format, JsonLinesFormat):
        return purchase_target(table, run, atomic=True)
    with warehouse.draft() as txn:
        for feed in feeds:
            if matches_table_name(feed.table):
                txn.create(table, feed.schema)
    is_valid_target = txn.exists(table) and set(RECORD_COLUMNS) & set(
        txn.schema(table).names
    ) <= set(LOAD_COLUMNS)
    return target_from_table(txn, table, file_format) if is_valid_target else None


def _resolve_file_format(row: Row) -> CsvFormat | JsonLinesFormat | None:
    options = {
        "header_lines": row.skip_header or 0,
        "truncate": bool(row.truncate_columns),
    }
    formats = {
        "CSV": CsvFormat(row.field_delimiter or ",", **options),
        "JSON": JsonLinesFormat(**options),
    }
    return formats.get((row.file_type or "").upper())


def _build_file_filter(spark: SparkSession, row: Row) -> Column | None:
    """Return a file name predicate, or None if the location or pattern is missing or Spark rejects the regex."""
    if row.source_stage_location is None or row.file_pattern is None:
        return None
    file_name = F.col("file_name")
    matches_pattern = is_full_match(file_name, row.file_pattern)
    try:
        spark.sql("VALUES ('') AS names(file_name)").select(matches_pattern).collect()
    except (IllegalArgumentException, SparkRuntimeException):
        return None
    return file_name.startswith(row.source_stage_location) & matches_pattern
