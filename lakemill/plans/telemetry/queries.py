"""Predefined queries over a directory containing the ``telemetry_events`` table."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.documents import (
    JSON_OBJECT_TYPE,
    parse_value,
    get_value_at_path,
)
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.masks import cover_json_keys
from lakemill.plans.telemetry import records
from lakemill.plans.telemetry.records import EXECUTABLE_KEY, SESSION_KEY, USER_KEY
from lakemill.sources.tables import read_for_parsing, read_table

EVENTS = "telemetry_events"


def telemetry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct log, span and metric messages."""
    return records.get_distinct_messages(read_for_parsing(spark, data_dir, EVENTS))


def telemetry_errors_by_routine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error logs by routine and by execution status from ``query_history``."""
    history_df = read_table(spark, data_dir, "query_history")
    return records.count_errors_by_routine(
        read_for_parsing(spark, data_dir, EVENTS), history_df
    )


def telemetry_cost(
    spark: SparkSession, data_dir: str, *, dollars_per_credit: Decimal = Decimal(3)
) -> DataFrame:
    """Report telemetry ingestion volume and cost from ``warehouse_metering``."""
    return records.compute_ingestion_cost(
        read_table(spark, data_dir, "warehouse_metering"), dollars_per_credit
    )


def mask_json_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "resource_attributes",
    keys: Sequence[str] = (USER_KEY, SESSION_KEY),
) -> DataFrame:
    """Mask the given top-level keys of a JSON column for all users and return the resulting attributes."""
    events_df = read_for_parsing(spark, data_dir, EVENTS)
    masked_df = events_df.select(
        "event_time",
        "record_type",
        evaluate_once(masked=cover_json_keys(F.col(column), keys)),
    )
    attributes = F.col("attributes")
    return masked_df.select(
        "*", evaluate_once(attributes=parse_value(F.col("masked"), JSON_OBJECT_TYPE))
    ).select(
        "event_time",
        "record_type",
        F.col("masked").alias("masked_json"),
        get_value_at_path(attributes[USER_KEY]).alias("db_user"),
        get_value_at_path(attributes[SESSION_KEY]).alias("session_id"),
        get_value_at_path(attributes[EXECUTABLE_KEY]).alias("executable"),
        get_value_at_path(attributes["caller"], f'$["{USER_KEY}"]').alias(
            "caller_user"
        ),
        F.array_size(F.map_keys(attributes)).alias("key_count"),
    )
