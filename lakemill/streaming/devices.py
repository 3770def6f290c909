"""Streaming metrics and alerts from sensor messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemill.plans.devices.metrics import (
    METRIC_THRESHOLDS,
    MetricThreshold,
    flatten_metrics,
    exceeds_threshold,
    threshold_alerts,
)
from lakemill.sources.warehouse import Transaction, Warehouse
from lakemill.streaming.runner import run_available_now

METRICS_TABLE = "clean.streamed_device_metrics"
ALERTS_TABLE = "ops.streamed_device_alerts"


def process_messages(
    events_df: DataFrame,
    warehouse: Warehouse,
    thresholds: Sequence[MetricThreshold] = METRIC_THRESHOLDS,
) -> None:
    """Append metrics and alerts from new messages, committing both tables together so they stay consistent."""

    def process_batch(txn: Transaction, metrics_df: DataFrame) -> None:
        txn.append(METRICS_TABLE, metrics_df)
        txn.append(
            ALERTS_TABLE, threshold_alerts(txn.last_written(METRICS_TABLE), thresholds)
        )

    run_available_now(
        flatten_metrics(events_df).withColumn(
            "is_alert", exceeds_threshold(thresholds)
        ),
        warehouse,
        "devices",
        process_batch,
    )
