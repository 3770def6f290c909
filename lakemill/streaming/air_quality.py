"""Streaming ingestion of air-quality files from ``stream_stage`` or a packed stage.

Each job also accepts ``skipped_df``, the output of ``find_files_skipped_by_stream``, and loads those files after
the stream finishes. The load history prevents any file from being loaded twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lakemill.context import RunContext
from lakemill.operators.loading import load_files
from lakemill.plans.air_quality.raw import RAW_TARGET
from lakemill.plans.air_quality.refresh import refresh_clean
from lakemill.sources.warehouse import Transaction, Warehouse
from lakemill.streaming.runner import BatchHandler, run_available_now


def ingest_snapshots(
    files_df: DataFrame,
    warehouse: Warehouse,
    run: RunContext,
    skipped_df: DataFrame | None = None,
) -> None:
    """Append documents from new files to the raw table, and quarantine invalid ones.

    The load history is shared with batch loads, so a file loaded by one is skipped by the other.
    """
    _run_ingestion(
        files_df,
        skipped_df,
        warehouse,
        "air_quality_raw",
        partial(load_files, target=RAW_TARGET, run=run),
    )


def maintain_clean_readings(
    files_df: DataFrame,
    warehouse: Warehouse,
    run: RunContext,
    skipped_df: DataFrame | None = None,
) -> None:
    """Ingest new files, and overwrite each snapshot in the clean table that has a newer document.

    The clean table records the source document of each snapshot, so the stream is stateless and needs no
    watermark. Corrections are applied no matter how late they arrive.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load_files(txn, batch_df, RAW_TARGET, run)
        refresh_clean(txn)

    _run_ingestion(files_df, skipped_df, warehouse, "air_quality_clean", process_batch)


def _run_ingestion(
    files_df: DataFrame,
    skipped_df: DataFrame | None,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
) -> None:
    run_available_now(files_df, warehouse, name, handler)
    if skipped_df is not None and not skipped_df.isEmpty():
        with warehouse.draft() as txn:
            handler(txn, skipped_df)
