"""Parsing and aggregation of telemetry records, whose attributes are JSON objects with dotted keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import canonical_text, extract_string_fields
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import divide_and_round
from lakemill.operators.joins import lookup

# Keys of ``resource_attributes``.
EXECUTABLE_KEY = "host.executable.name"
QUERY_KEY = "host.query.id"
USER_KEY = "db.user"
SESSION_KEY = "host.session.id"

ERROR_SEVERITIES = ("ERROR", "FATAL")
BYTES_PER_MB = 1024 * 1024


def get_distinct_messages(events_df: DataFrame) -> DataFrame:
    """Return the distinct messages by record type, event time, routine and severity.

    Messages other than JSON strings are normalized to compact JSON with sorted keys, so records that differ
    only in whitespace or key order are deduplicated.
    """
    return events_df.select(
        "record_type",
        "event_time",
        extract_string_fields(F.col("resource_attributes"), EXECUTABLE_KEY)[
            EXECUTABLE_KEY
        ].alias("executable"),
        _extract_severity().alias("severity"),
        canonical_text(F.col("value_json")).alias("message"),
    ).distinct()


def count_errors_by_routine(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count records, error records and queries by routine and the calling query's execution status.

    Records are pre-aggregated per query, so a high-volume routine contributes one row to the join instead of millions.
    """
    attributes = extract_string_fields(
        F.col("resource_attributes"), EXECUTABLE_KEY, QUERY_KEY
    )
    parsed_df = events_df.select(
        "event_time",
        evaluate_once(
            found=attributes, is_error=_extract_severity().isin(*ERROR_SEVERITIES)
        ),
    )
    fields = F.col("found")
    per_query_df = parsed_df.groupBy(
        fields[EXECUTABLE_KEY].alias("executable"), fields[QUERY_KEY].alias("query_id")
    ).agg(
        F.count("*").alias("records"),
        F.count_if("is_error").alias("error_records"),
        F.max(F.when(F.col("is_error"), F.col("event_time"))).alias("last_error_time"),
    )
    with_status_df = lookup(
        per_query_df, history_df.select("query_id", "execution_status"), ["query_id"]
    )
    return with_status_df.groupBy("executable", "execution_status").agg(
        F.sum("records").alias("records"),
        F.sum("error_records").alias("error_records"),
        F.count("query_id").alias("queries"),
        F.max("last_error_time").alias("last_error_time"),
    )


def compute_ingestion_cost(
    metering_df: DataFrame, dollars_per_credit: Decimal
) -> DataFrame:
    """Return one row with megabytes ingested, credits billed and the dollar cost of the rounded credits."""
    total_bytes = F.sum(F.col("telemetry_bytes").cast("decimal(19,0)"))
    credits = F.sum("telemetry_credits").cast("decimal(24,5)")
    return metering_df.agg(
        divide_and_round(total_bytes, F.lit(BYTES_PER_MB), 2).alias("total_mb"),
        credits.cast("decimal(38,5)").alias("total_credits"),
        (credits * F.lit(dollars_per_credit))
        .cast("decimal(38,2)")
        .alias("total_dollars"),
    )


def _extract_severity() -> Column:
    return extract_string_fields(F.col("record_json"), "severity_text")["severity_text"]
