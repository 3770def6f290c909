"""Scheduled streaming jobs. Each processes the files added to a folder since its last run and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemill.context import RunContext
from lakemill.operators.loading import purge_inbox
from lakemill.operators.masking import Viewer
from lakemill.plans.air_quality.raw import DOCUMENT_COLUMNS, RAW
from lakemill.plans.air_quality.readings import CLEAN_COLUMNS
from lakemill.plans.air_quality.refresh import CLEAN
from lakemill.plans.devices.metrics import EVENT_SCHEMA
from lakemill.plans.privacy.cardholders import CARDHOLDER_SCHEMA
from lakemill.plans.privacy.policies import build_view_rules
from lakemill.plans.usage.spikes import MEASURES, METERING_SCHEMA
from lakemill.sources.arrivals import stream_table
from lakemill.sources.inbox import Inbox
from lakemill.sources.stage import (
    STAGE_SCHEMA,
    find_files_skipped_by_stream,
    read_stage,
    stream_stage,
)
from lakemill.sources.warehouse import Warehouse
from lakemill.streaming import air_quality, devices, masked_views, usage

MASKED_CARDHOLDERS_TABLE = "publish.cardholders"

# Process a backlog in micro-batches of this size, so that a failure loses at most one batch of work.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def stream_aqi_ingest(
    spark: SparkSession,
    folder: str | Inbox,
    *,
    warehouse: Warehouse,
    packed: bool = False,
    purge: bool = False,
    hidden: bool = True,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Append new air-quality files (plain, compressed or packed in Parquet) to the raw table.

    Set ``hidden=False`` if writers prefix in-progress files with a dot or an underscore.
    """
    if purge and not isinstance(folder, Inbox):
        raise ValueError(
            "Only an Inbox is purged. For a folder of your own, removable_files lists what can go"
        )
    files_df, skipped_df = _open_stage_stream(
        spark, folder, packed, hidden, batch_bytes
    )
    air_quality.ingest_snapshots(files_df, warehouse, RunContext(), skipped_df)
    if purge:
        purge_inbox(warehouse, folder, RAW)
    return warehouse.read(RAW).select(*DOCUMENT_COLUMNS)


def stream_aqi_latest_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse,
    packed: bool = False,
    hidden: bool = True,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Ingest new air-quality files, and update the clean table with the latest document for each snapshot."""
    files_df, skipped_df = _open_stage_stream(
        spark, folder, packed, hidden, batch_bytes
    )
    air_quality.maintain_clean_readings(files_df, warehouse, RunContext(), skipped_df)
    return warehouse.read(CLEAN).select(*CLEAN_COLUMNS)


def stream_device_metrics(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Transform new sensor messages into metric rows and alerts."""
    devices.process_messages(
        stream_table(spark, folder, EVENT_SCHEMA, batch_bytes), warehouse
    )
    return warehouse.read(devices.METRICS_TABLE)


def stream_masked_view(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Append new cardholders to a materialized view that never stores unmasked card numbers."""
    df = stream_table(spark, folder, CARDHOLDER_SCHEMA, batch_bytes)
    masked_views.maintain_masked_view(
        df,
        warehouse,
        MASKED_CARDHOLDERS_TABLE,
        build_view_rules(df.schema),
        Viewer("PUBLIC"),
    )
    customer_cols = ("customer_id", "first_name", "last_name")
    card_cols = ("credit_card_number", "credit_card_expiry")
    return warehouse.read(MASKED_CARDHOLDERS_TABLE).select(
        *customer_cols, *card_cols, "city", "state", "created_at"
    )


def stream_daily_cost(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Update daily costs from new metering rows, and flag the days that exceed the budget."""
    usage.track_daily_costs(
        stream_table(spark, folder, METERING_SCHEMA, batch_bytes), warehouse
    )
    return warehouse.read(usage.DAILY_COSTS_TABLE)


def stream_usage_spikes(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Update the hourly spike alerts from new metering rows."""
    usage.track_spikes(
        stream_table(spark, folder, METERING_SCHEMA, batch_bytes), warehouse
    )
    return warehouse.read(usage.HOURLY_SPIKES_TABLE).select(
        "checked_at", "warehouse_name", *MEASURES
    )


def _open_stage_stream(
    spark: SparkSession,
    folder: str | Inbox,
    packed: bool,
    hidden: bool,
    batch_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return a stream of staged files, and the files that the stream skips (None for a packed stage)."""
    if isinstance(folder, Inbox):
        return folder.stream(batch_bytes), find_files_skipped_by_stream(folder.files())
    if packed:
        return stream_table(spark, folder, STAGE_SCHEMA, batch_bytes), None
    return stream_stage(spark, folder, batch_bytes), find_files_skipped_by_stream(
        read_stage(spark, folder), hidden
    )
