"""Predefined queries over a data directory containing the ``repair_runs`` request log and ``feed_files`` stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemill.plans.feeds.catalog import REPAIRS, read_feed_stage
from lakemill.plans.repairs import counts, lineage
from lakemill.sources.tables import read_table
from lakemill.sources.warehouse import Warehouse

RUNS_TABLE = "repair_runs"


def repair_counts(
    spark: SparkSession, data_dir: str, *, month: date = date(2025, 8, 1)
) -> DataFrame:
    """Count total repairs and repairs with valid plates in ``month`` for each customer in the request log."""
    return counts.count_repairs_for_month(
        read_table(spark, data_dir, RUNS_TABLE), _read_repairs(spark, data_dir), month
    )


def repair_log_update(
    spark: SparkSession,
    data_dir: str,
    *,
    log_table: str = "ops.repair_log",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append new requests to the log table and update every request with its valid repair count."""
    warehouse = warehouse or Warehouse.temporary(spark)
    counts.log_requests(warehouse, log_table, read_table(spark, data_dir, RUNS_TABLE))
    counts.update_log(warehouse, log_table, _read_repairs(spark, data_dir))
    output_columns = (
        "event_log_id",
        "category",
        "customer_code",
        "run_month",
        "created_at",
        "total_records",
    )
    return warehouse.read(log_table).select(*output_columns)


def repair_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent session's request results as a single ordered JSON array."""
    return counts.build_result_documents(
        read_table(spark, data_dir, RUNS_TABLE), _read_repairs(spark, data_dir)
    )


def repair_result_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 20
) -> DataFrame:
    """Paginate each parent session's request results, for sessions too large to fit in one document."""
    return counts.build_result_documents(
        read_table(spark, data_dir, RUNS_TABLE),
        _read_repairs(spark, data_dir),
        page_size,
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged run to its current and parent statements in ``query_history``."""
    return lineage.join_runs_to_statements(
        read_table(spark, data_dir, RUNS_TABLE),
        read_table(spark, data_dir, "query_history"),
    )


def run_call_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root caller and nesting depth of each logged run."""
    return lineage.find_root_callers(read_table(spark, data_dir, RUNS_TABLE))


def _read_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return REPAIRS.good_records(read_feed_stage(spark, data_dir))
