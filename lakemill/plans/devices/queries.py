"""Predefined queries over a data directory containing the ``device_events`` table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import parse_or_fail
from lakemill.operators.audit import (
    NO_DATA_MESSAGE,
    read_error_log,
    require_rows,
    run_guarded,
)
from lakemill.plans.defaults import AS_OF
from lakemill.plans.devices.metrics import daily_summary, ingested_since
from lakemill.plans.devices.runs import (
    ALERTS,
    FAILED,
    METRICS,
    audit_trail,
    process_events,
)
from lakemill.session import run_concurrently
from lakemill.sources.tables import read_for_parsing, read_table
from lakemill.sources.warehouse import Transaction, Warehouse

EVENTS = "device_events"
PROCESS_DAYS = 2
NEXT_MONTH = datetime(2025, 10, 1)

# (source table, run time) pairs: one with recent events, one long after the last event, one with a missing table.
AUDITED_RUNS = ((EVENTS, AS_OF), (EVENTS, NEXT_MONTH), ("no_such_table", NEXT_MONTH))


def device_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    source_table: str = EVENTS,
    days: int = PROCESS_DAYS,
    now: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process recent events in an audited run and return the metric rows it wrote."""
    return _run_and_read_rows(
        spark, data_dir, source_table, days, now, warehouse, METRICS
    )


def device_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    source_table: str = EVENTS,
    days: int = PROCESS_DAYS,
    now: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process recent events in an audited run and return the alerts it generated."""
    return _run_and_read_rows(
        spark, data_dir, source_table, days, now, warehouse, ALERTS
    )


def device_run_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[tuple[str, datetime]] = AUDITED_RUNS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Execute each processing run, continuing after failures, and return the audit trail."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_table = partial(read_for_parsing, spark, data_dir)
    for source_table, now in runs:
        process_events(
            warehouse, load_table, source_table, PROCESS_DAYS, RunContext(now)
        )
    return audit_trail(warehouse)


def job_error_log(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    user: str = "BATCH_USER",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a strict parse and two time-filtered copies of the events, logging failures, and return the error log."""
    warehouse, events = warehouse or Warehouse.temporary(spark), read_table(
        spark, data_dir, EVENTS
    )

    def strict_parse(txn: Transaction) -> None:
        txn.replace(
            "clean.parsed_events",
            events.withColumn("event_data", parse_or_fail(F.col("event_data"))),
        )

    def copy_events_since(table: str, cutoff: datetime, txn: Transaction) -> None:
        txn.replace(table, ingested_since(events, cutoff))
        require_rows(txn, table)

    jobs = {
        "strict_parse": strict_parse,
        "recent_events": partial(
            copy_events_since, "clean.recent_events", now - timedelta(days=PROCESS_DAYS)
        ),
        "future_events": partial(copy_events_since, "clean.future_events", NEXT_MONTH),
    }
    run = RunContext(now, user)
    run_concurrently(
        spark,
        [partial(run_guarded, warehouse, name, job, run) for name, job in jobs.items()],
    )
    return read_error_log(warehouse).drop("error_state", "error_session_id")


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all metrics by day and metric name, deduplicating redelivered events."""
    return daily_summary(read_table(spark, data_dir, EVENTS))


def _run_and_read_rows(
    spark: SparkSession,
    data_dir: str,
    source: str,
    days: int,
    now: datetime,
    warehouse: Warehouse | None,
    table: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    result = process_events(
        warehouse,
        partial(read_for_parsing, spark, data_dir),
        source,
        days,
        RunContext(now),
    )
    if result.status == FAILED and result.message != NO_DATA_MESSAGE:
        raise RuntimeError(
            f"Run {result.run_id} failed and was logged in {warehouse.root}: {result.message}"
        )
    return warehouse.read(table).filter(F.col("run_id") == result.run_id)
