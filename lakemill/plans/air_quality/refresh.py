"""Incremental refresh of the clean and wide tables from the raw table.

Both tables are partitioned by day. Each tracks the last source write it processed, so a refresh reads only
newer data and overwrites only the affected partitions. An update or delete in the raw table can make superseded
documents current again, so it triggers a rebuild of both. An interrupted refresh is safe to rerun.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.loading import LoadOptions, LoadReport
from lakemill.plans.air_quality.raw import RAW, RECENCY, load_raw
from lakemill.plans.air_quality.readings import (
    clean_readings,
    current_documents,
    wide_readings,
)
from lakemill.sources.warehouse import Transaction, Warehouse

CLEAN = "clean.air_quality"
WIDE = "consumption.air_quality"

_DAY = "reading_date"


def load_and_refresh(
    warehouse: Warehouse,
    files: DataFrame,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
    full: bool = False,
) -> LoadReport:
    """Load staged files into the raw table and refresh the derived tables. With ``full``, rebuild them."""
    report = load_raw(warehouse, files, run, options)
    refresh_derived_tables(warehouse, full)
    return report


def refresh_derived_tables(warehouse: Warehouse, full: bool = False) -> None:
    """Propagate raw table changes to the clean table, then to the wide table."""
    for refresh in (refresh_clean, refresh_wide):
        with warehouse.draft() as draft:
            refresh(draft, full)


def refresh_clean(draft: Transaction, full: bool = False) -> None:
    """Refresh the clean table. A newer document replaces all rows of its snapshot, even if it arrives late."""
    full = full or draft.was_rewritten(RAW, CLEAN)
    new_documents = draft.unseen_rows(RAW, CLEAN, full)
    if new_documents is None:
        return
    latest_documents = current_documents(new_documents, "id").drop(
        "id", "json_data_records", "json_version"
    )
    if full or not draft.exists(CLEAN):
        draft.replace(CLEAN, clean_readings(latest_documents), _DAY)
        return

    # Clean rows carry their source document's lineage, so older raw documents never need to be reread.
    existing = draft.read(
        CLEAN, partitions=_collect_snapshot_dates(new_documents)
    ).filter("record_no = 1")
    existing_versions = existing.select(
        "index_record_ts", F.struct(*RECENCY).alias("holder")
    )
    updates = (
        latest_documents.join(existing_versions, "index_record_ts", "left")
        .filter(F.col("holder").isNull() | (F.struct(*RECENCY) >= F.col("holder")))
        .drop("holder")
    )
    changed_dates = _collect_snapshot_dates(updates)
    if changed_dates:
        unchanged = draft.read(CLEAN, partitions=changed_dates).join(
            updates, "index_record_ts", "left_anti"
        )
        draft.replace_partitions(
            CLEAN, unchanged.unionByName(clean_readings(updates)), _DAY
        )


def refresh_wide(draft: Transaction, full: bool = False) -> None:
    """Refresh the wide table for the date partitions added, changed or deleted in the clean table."""
    if full or not draft.exists(WIDE):
        readings = draft.unseen_rows(CLEAN, WIDE, from_start=True)
        if readings is not None:
            draft.replace(WIDE, wide_readings(readings), _DAY)
    elif dates := draft.unseen_partitions(CLEAN, WIDE):
        draft.replace_partitions(
            WIDE, wide_readings(draft.read(CLEAN, partitions=dates)), _DAY, also=dates
        )


def preview(warehouse: Warehouse, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of the wide table, to spot-check a refresh."""
    return warehouse.read(WIDE).limit(rows)


def _collect_snapshot_dates(documents: DataFrame) -> list[date]:
    return [
        day
        for (day,) in documents.select(F.to_date("index_record_ts"))
        .distinct()
        .collect()
    ]
