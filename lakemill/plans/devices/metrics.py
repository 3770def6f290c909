"""Transform sensor events into metric rows and alerts. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import parse_value
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import parse_number
from lakemill.functions.times import parse_iso_date, timestamp_literal
from lakemill.operators.flatten import flatten_array
from lakemill.operators.rollup import distinct_sketch

EVENT_SCHEMA = "event_id bigint, event_data string, ingestion_time timestamp_ntz"
METRIC_COLUMNS = ("event_id", "metric_pos", "device_id", "metric_name", "metric_value")

_PAYLOAD_SCHEMA = "struct<device_id: string, timestamp: string, metrics: array<struct<name: string, value: string>>>"


class MetricThreshold(NamedTuple):
    """The maximum value a metric can have without triggering an alert."""

    metric_name: str
    limit_value: float


# Default alert thresholds and alert message.
METRIC_THRESHOLDS = (
    MetricThreshold("temperature", 90.0),
    MetricThreshold("humidity", 80.0),
)
ALERT_MESSAGE = "High metric value detected."


def ingested_since(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the events ingested at or after ``cutoff``."""
    return events.filter(F.col("ingestion_time") >= timestamp_literal(cutoff))


def flatten_metrics(events: DataFrame) -> DataFrame:
    """Explode events into one row per metric, dated by the device timestamp. Malformed events are dropped."""
    parsed = events.select(
        "event_id",
        evaluate_once(payload=parse_value(F.col("event_data"), _PAYLOAD_SCHEMA)),
    )
    with_date = parsed.withColumn(
        "processing_date", parse_iso_date(F.substring("payload.timestamp", 1, 10))
    )
    return flatten_array(with_date, "payload.metrics", "metric_pos", "metric").select(
        "event_id",
        "metric_pos",
        "payload.device_id",
        F.col("metric.name").alias("metric_name"),
        parse_number(F.col("metric.value"), "double").alias("metric_value"),
        "processing_date",
    )


def metric_threshold(thresholds: Sequence[MetricThreshold]) -> Column:
    """Return the lowest threshold configured for each row's metric, or null if there is none."""
    null = F.lit(None).cast("double")
    return F.least(
        null,
        null,
        *(
            F.when(F.col("metric_name") == name, float(limit))
            for name, limit in thresholds
        ),
    )


def exceeds_threshold(thresholds: Sequence[MetricThreshold]) -> Column:
    """Return a non-null boolean column that is true where the metric value exceeds its threshold."""
    return (F.col("metric_value") > metric_threshold(thresholds)).eqNullSafe(True)


def threshold_alerts(
    metrics: DataFrame, thresholds: Sequence[MetricThreshold] = METRIC_THRESHOLDS
) -> DataFrame:
    """Return one alert for each metric row that exceeds its threshold."""
    return metrics.filter(exceeds_threshold(thresholds)).select(
        *METRIC_COLUMNS,
        metric_threshold(thresholds).alias("limit_value"),
        F.lit(ALERT_MESSAGE).alias("message"),
    )


def daily_summary(
    events: DataFrame, thresholds: Sequence[MetricThreshold] = METRIC_THRESHOLDS
) -> DataFrame:
    """Deduplicate redelivered events and aggregate by day and metric, with an approximate distinct device count."""
    metrics = flatten_metrics(events.select("event_id", "event_data").distinct())
    return metrics.groupBy("processing_date", "metric_name").agg(
        F.count("*").alias("readings"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.avg("metric_value").alias("mean_value"),
        F.count_if(exceeds_threshold(thresholds)).alias("alerts"),
        F.hll_sketch_estimate(distinct_sketch(F.col("device_id"))).alias("devices"),
    )
