"""Process recent sensor events and record each run in an audit log."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.audit import require_rows, run_guarded
from lakemill.operators.keys import get_max_key
from lakemill.plans.devices.metrics import (
    METRIC_THRESHOLDS,
    METRIC_COLUMNS,
    MetricThreshold,
    flatten_metrics,
    ingested_since,
    threshold_alerts,
)
from lakemill.sources.tables import TableLoader, create_literal_table
from lakemill.sources.warehouse import Transaction, Warehouse

METRICS = "clean.device_metrics"
ALERTS = "ops.device_alerts"
AUDIT_LOG = "ops.device_run_audit"

# Audit log statuses, and the messages logged for STARTED and COMPLETED.
STARTED, COMPLETED, FAILED = "STARTED", "COMPLETED", "FAILED"
STARTED_MESSAGE = "Procedure started for events processing."
COMPLETED_MESSAGE = "Processing completed successfully."

# Each metric row comes from exactly one event.
EVENT_COUNTS = '{"events":1}'

_METRIC_SCHEMA = "run_id long, event_id long, metric_pos int, device_id string, metric_name string, metric_value double"


@dataclass(frozen=True)
class AuditEntry:
    """A row in the append-only audit log."""

    run_id: int
    status: str
    message: str
    parameters: str
    start_time: datetime
    end_time: datetime | None = None
    metric_rows: int | None = None
    alert_rows: int | None = None

    def append_to(self, txn: Transaction) -> None:
        """Append this entry to the audit log."""
        schema = (
            "run_id long, status string, message string, parameters string,"
            "start_time timestamp_ntz, end_time timestamp_ntz, metric_rows long, alert_rows long"
        )
        txn.append(AUDIT_LOG, create_literal_table(txn.spark, [astuple(self)], schema))


def process_events(
    warehouse: Warehouse,
    load_table: TableLoader,
    source_table: str,
    days: int,
    run: RunContext,
    thresholds: Sequence[MetricThreshold] = METRIC_THRESHOLDS,
) -> AuditEntry:
    """Append metrics and alerts for the last ``days`` days under a new run ID and return the final audit entry.

    The STARTED entry is committed first. Metrics, alerts and the COMPLETED entry are then committed atomically.
    If the run fails or finds no metrics, none of these are committed and the failure is logged instead of raised.
    """
    timer_start = time.monotonic()
    parameters = json.dumps({"source_table": source_table, "process_days": days})
    with warehouse.draft() as txn:
        run_id = (get_max_key(txn, AUDIT_LOG, "run_id") or 0) + 1
        entry = AuditEntry(run_id, STARTED, STARTED_MESSAGE, parameters, run.now)
        entry.append_to(txn)
        txn.create(
            METRICS, f"{_METRIC_SCHEMA}, event_counts string, processing_date date"
        )
        txn.create(ALERTS, f"{_METRIC_SCHEMA}, limit_value double, message string")

    def log_run_end(
        txn: Transaction, status: str, message: str, metric_rows: int, alert_rows: int
    ) -> None:
        nonlocal entry
        end_time = run.now + timedelta(seconds=time.monotonic() - timer_start)
        entry = AuditEntry(
            run_id,
            status,
            message,
            parameters,
            run.now,
            end_time,
            metric_rows,
            alert_rows,
        )
        entry.append_to(txn)

    def write_metrics_and_alerts(txn: Transaction) -> None:
        run_id_col = F.lit(run_id).cast("bigint").alias("run_id")
        metrics = flatten_metrics(
            ingested_since(load_table(source_table), run.now - timedelta(days=days))
        )
        event_counts = F.lit(EVENT_COUNTS).alias("event_counts")
        txn.append(
            METRICS,
            metrics.select(
                run_id_col, *METRIC_COLUMNS, event_counts, "processing_date"
            ),
        )
        metric_rows = require_rows(txn, METRICS)
        txn.append(
            ALERTS,
            threshold_alerts(txn.last_written(METRICS), thresholds).select(
                run_id_col, "*"
            ),
        )
        log_run_end(
            txn,
            COMPLETED,
            COMPLETED_MESSAGE,
            metric_rows,
            txn.last_written(ALERTS).count(),
        )

    failure = run_guarded(
        warehouse, f"process_events run {run_id}", write_metrics_and_alerts, run
    )
    if failure:
        with warehouse.draft() as txn:
            log_run_end(txn, FAILED, failure.message, 0, 0)
    return entry


def audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return the audit log with each run's JSON parameters expanded into columns."""
    parameters = F.from_json("parameters", "source_table string, process_days int")
    return (
        warehouse.read(AUDIT_LOG)
        .withColumn("parameters", parameters)
        .select(
            "run_id",
            "status",
            "parameters.*",
            "start_time",
            "metric_rows",
            "alert_rows",
            "message",
        )
    )
