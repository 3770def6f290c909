"""Air-quality pipeline entry points, which read from a data directory containing the ``aqi_files`` stage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.times import build_period_conditions, shift, timestamp_literal
from lakemill.operators.changes import delete_where, update_where
from lakemill.operators.loading import (
    LoadOptions,
    OnError,
    classify_files,
    get_processed_files,
    get_fully_loaded_files,
    history_table,
    find_unloaded_files,
    quarantine_table,
    removable_files,
)
from lakemill.plans.air_quality.raw import (
    DOCUMENT_COLUMNS,
    RAW,
    load_raw,
    parse_snapshots,
    rank_documents,
)
from lakemill.plans.air_quality.readings import (
    CLEAN_COLUMNS,
    WIDE_COLUMNS,
    clean_readings,
    current_documents,
    daily_fine_dust,
    wide_readings,
)
from lakemill.plans.air_quality.refresh import (
    CLEAN,
    WIDE,
    load_and_refresh,
    refresh_clean,
    refresh_derived_tables,
)
from lakemill.sources.formats import accepted
from lakemill.sources.scratch import materialize
from lakemill.sources.stage import list_named_stage, read_named_stage
from lakemill.sources.tables import read_table, union_all
from lakemill.sources.warehouse import Snapshot, Warehouse

STAGE = "aqi_files"

# Catalog, schema and name of the raw table in the account-wide load history.
RAW_IN_HISTORY = ("AQI_DB", "STAGING", "RAW_AQI_DATA")

ARRIVAL_CUTOFFS = (datetime(2025, 8, 10), datetime(2025, 8, 25))


def aqi_raw_load(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str = STAGE,
    table: str = RAW,
    on_error: OnError = OnError.CONTINUE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load a stage into a raw table, skipping invalid documents by default, and return it without payloads."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_raw(
        warehouse,
        read_named_stage(spark, data_dir, stage),
        RunContext(),
        LoadOptions(on_error),
        table,
    )
    return warehouse.read(table).select("id", *DOCUMENT_COLUMNS)


def aqi_load_abort(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the stage, aborting on any error, and return all errors. An empty result means the load succeeded."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run = RunContext()
    load_raw(warehouse, _read_stage(spark, data_dir), run, LoadOptions(OnError.ABORT))
    rejected = warehouse.read(quarantine_table(RAW)).filter(
        F.col("load_time") == run.timestamp
    )
    return rejected.selectExpr(
        "file_name AS stg_file_name", "record_no AS doc_no", "reject_reason AS reason"
    )


def aqi_load_once(
    spark: SparkSession,
    data_dir: str,
    *,
    force: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the files that ``copy_history`` does not record as fully loaded.

    For each file, report how many documents were loaded and how many a forced load would ingest.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    files = _read_stage(spark, data_dir)
    run = RunContext()
    loaded_files = get_fully_loaded_files(
        read_table(spark, data_dir, "copy_history"), *RAW_IN_HISTORY
    )
    actions = classify_files(
        files, get_processed_files(warehouse.snapshot(), RAW, loaded_files)
    )
    load_raw(
        warehouse, files, run, LoadOptions(force=force, loaded_elsewhere=loaded_files)
    )
    attempts = warehouse.read(history_table(RAW)).filter(
        F.col("last_load_time") == run.timestamp
    )
    skipped_files = files.join(attempts, "file_name", "left_anti")
    return (
        actions.join(attempts, "file_name", "left")
        .join(
            accepted(parse_snapshots(skipped_files)).groupBy("file_name").count(),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            "action",
            F.zeroifnull("rows_loaded").alias("documents_loaded"),
            F.coalesce("rows_loaded", "count", F.lit(0)).alias("documents_if_forced"),
        )
    )


def aqi_unloaded_files(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str = STAGE,
    target: Sequence[str] = RAW_IN_HISTORY,
) -> DataFrame:
    """List staged files with no complete load into ``target`` (catalog, schema, table) in ``copy_history``."""
    loaded_files = get_fully_loaded_files(
        read_table(spark, data_dir, "copy_history"), *target
    )
    return find_unloaded_files(list_named_stage(spark, data_dir, stage), loaded_files)


def aqi_removable_files(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the stage, and list the files that can be purged because all their documents are in the raw table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    files = _read_stage(spark, data_dir)
    load_raw(warehouse, files, RunContext())
    return removable_files(warehouse.snapshot(), files, RAW)


def aqi_file_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents within each snapshot timestamp, latest first, to identify superseded ones."""
    documents = accepted(parse_snapshots(_read_stage(spark, data_dir))).select(
        *DOCUMENT_COLUMNS
    )
    return rank_documents(materialize(documents, "documents"))


def aqi_clean(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the stage and rebuild the clean table with typed records from each snapshot's latest document."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_raw(warehouse, _read_stage(spark, data_dir), RunContext())
    with warehouse.draft() as txn:
        refresh_clean(txn, full=True)
    return warehouse.read(CLEAN).select(*CLEAN_COLUMNS)


def aqi_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    full: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the stage through the raw and clean layers and return the wide table, with one column per pollutant."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_and_refresh(warehouse, _read_stage(spark, data_dir), RunContext(), full=full)
    return warehouse.read(WIDE).select(*WIDE_COLUMNS)


def aqi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load and refresh in batches by arrival period, and return the state of every snapshot after each batch."""
    warehouse = warehouse or Warehouse.temporary(spark)
    files = _read_stage(spark, data_dir)
    states = []
    for round_no, in_period in enumerate(
        build_period_conditions(F.col("last_modified"), cutoffs), 1
    ):
        load_and_refresh(warehouse, files.filter(in_period), RunContext())
        states.append(
            _snapshot_states(warehouse.snapshot()).select(
                F.lit(round_no).alias("round_no"), "*"
            )
        )
    return union_all(states)


def refresh_after_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    withdrawn_version: str = "3.2.4",
    local_time_cutoff: datetime = datetime(2025, 8, 10),
    utc_offset_minutes: int = 330,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply a delete and an update to the raw table, and return the refreshed wide table after each.

    The delete removes the documents of ``withdrawn_version``. The update corrects the timestamps of documents
    staged before ``local_time_cutoff``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    load_and_refresh(warehouse, _read_stage(spark, data_dir), RunContext())
    is_before_cutoff = F.col("stg_file_load_ts") < timestamp_literal(local_time_cutoff)
    assignments = {
        "index_record_ts": shift(
            F.col("index_record_ts"), -utc_offset_minutes, "MINUTE"
        )
    }
    changes = (
        lambda txn: delete_where(txn, RAW, F.col("json_version") == withdrawn_version),
        lambda txn: update_where(txn, RAW, is_before_cutoff, assignments),
    )
    states = []
    for change_no, apply_change in enumerate(changes, 1):
        with warehouse.draft() as txn:
            apply_change(txn)
        refresh_derived_tables(warehouse)
        states.append(
            warehouse.read(WIDE).select(
                F.lit(change_no).alias("change_no"), *WIDE_COLUMNS
            )
        )
    return union_all(states)


def aqi_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily PM2.5 by city, by state and overall, reading directly from the stage."""
    documents = accepted(parse_snapshots(_read_stage(spark, data_dir))).select(
        *DOCUMENT_COLUMNS, "document"
    )
    return daily_fine_dust(wide_readings(clean_readings(current_documents(documents))))


def _read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_stage(spark, data_dir, STAGE)


def _snapshot_states(warehouse_snapshot: Snapshot) -> DataFrame:
    clean_counts = (
        warehouse_snapshot.read(CLEAN)
        .groupBy("index_record_ts", "stg_file_name")
        .agg(F.count("*").alias("clean_rows"))
    )
    wide_grouped = warehouse_snapshot.read(WIDE).groupBy("index_record_ts")
    wide_totals = wide_grouped.agg(
        F.count("*").alias("wide_rows"), F.sum("pm25_avg").alias("pm25_total")
    )
    return clean_counts.join(wide_totals, "index_record_ts")
