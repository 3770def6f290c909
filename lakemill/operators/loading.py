"""Load staged files into a table exactly once, quarantining bad records and recording every attempt.

A target ``t`` has the companion tables ``t_quarantine`` and ``t_load_history``. All three are updated in one
transaction, so an interrupted load changes nothing, and a retry neither loses nor duplicates records.

A file is identified by its name and content hash. Its size and modification time only determine whether it must
be rehashed, so a load opens only new or modified files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.audit import Failure, log_failure
from lakemill.operators.keys import with_surrogate_keys
from lakemill.sources.inbox import Inbox
from lakemill.sources.scratch import materialize
from lakemill.sources.stage import LISTING_COLUMNS, file_versions, list_stage_files
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

# Status values for a single file load attempt.
LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"
ABORTED = "Aborted"

QUARANTINE_COLUMNS = (
    "file_name",
    "file_md5",
    "record_no",
    "reject_reason",
    "raw_record",
    "load_time",
)

_FILE_VERSION_KEYS = ["file_name", "file_md5"]


class OnError(Enum):
    """How a load handles bad records."""

    CONTINUE = "continue"
    ABORT = "abort"


@dataclass(frozen=True)
class Target:
    """The target table of a file load.

    ``parse`` converts files into records marked valid or rejected, as the format parsers do. ``columns`` lists
    the parsed columns to store. If ``key`` is given, the table gets a surrogate key of that name.
    ``fault_details`` lists additional columns to store in the quarantine table.
    """

    table: str
    parse: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    key: str | None = None
    fault_details: Sequence[str] = ()


@dataclass(frozen=True)
class LoadOptions:
    """Options for a file load.

    ``force`` reloads previously loaded files. ``loaded_elsewhere`` holds the ``file_name`` and
    ``file_md5`` of files that another system has loaded into the table; see ``get_fully_loaded_files``.
    """

    on_error: OnError = OnError.CONTINUE
    force: bool = False
    loaded_elsewhere: DataFrame | None = None


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single load."""

    files_read: int
    rows_loaded: int
    rows_rejected: int
    aborted: bool


def quarantine_table(table: str) -> str:
    """Return the name of the table that stores the records rejected from ``table``."""
    return f"{table}_quarantine"


def history_table(table: str) -> str:
    """Return the name of the load history table for ``table``, which has one row per file load attempt."""
    return f"{table}_load_history"


def load_into(
    warehouse: Warehouse,
    files: DataFrame,
    target: Target,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Run and commit one load; see ``load_files``. An aborted load is also recorded in the error log."""
    with warehouse.draft() as draft:
        report = load_files(draft, files, target, run, options)
    logger.info("Load into %s: %s", target.table, report)
    if report.aborted:
        log_failure(
            warehouse,
            f"load {target.table}",
            Failure.aborted_load(report.rows_rejected),
            run,
        )
    return report


def load_inbox(
    warehouse: Warehouse,
    inbox: Inbox,
    target: Target,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
    *,
    purge: bool = False,
) -> LoadReport:
    """Load the files in an inbox. With ``purge``, remove fully loaded files afterwards and keep those with errors."""
    report = load_into(warehouse, inbox.files(), target, run, options)
    if purge:
        purge_inbox(warehouse, inbox, target.table)
    return report


def load_files(
    draft: Transaction,
    files: DataFrame,
    target: Target,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load the ``files`` not yet processed for the target, matching on name and content hash.

    Files are parsed once, without a shuffle, and valid and bad records are routed to separate folders in that pass.
    With ``OnError.ABORT``, any bad record prevents all valid records from loading; bad records are still quarantined.
    """
    pending_df = (
        files
        if options.force
        else _get_pending_files(draft, files, target.table, options.loaded_elsewhere)
    )
    if pending_df is None:
        return LoadReport(files_read=0, rows_loaded=0, rows_rejected=0, aborted=False)
    records_df = target.parse(pending_df).withColumn("load_time", run.timestamp)
    if target.key:
        records_df = with_surrogate_keys(draft, target.table, records_df, target.key)
    folders = draft.write_routed(
        target.table, _select_stored_columns(records_df, target), _record_status()
    )
    aborted = options.on_error is OnError.ABORT and "bad" in folders

    valid_folders = [folders["good"]] if "good" in folders and not aborted else []
    rejected_folders = [folders["bad"]] if "bad" in folders else []
    draft.attach(
        target.table, valid_folders, records_df.select(*_table_columns(target)).schema
    )
    quarantine_schema = records_df.select(
        *QUARANTINE_COLUMNS, *target.fault_details
    ).schema
    draft.attach(quarantine_table(target.table), rejected_folders, quarantine_schema)

    history_name = history_table(target.table)
    written_df = draft.read_folders(
        list(folders.values()),
        records_df.select(*QUARANTINE_COLUMNS, "file_stamp").schema,
    )
    draft.append(
        history_name,
        _summarize_load_attempts(written_df, aborted).withColumn(
            "run_no", F.lit(draft.last_write(history_name) + 1)
        ),
    )
    totals_df = draft.last_written(history_name).selectExpr(
        "count(*)", "zeroifnull(sum(rows_loaded))", "zeroifnull(sum(rows_rejected))"
    )
    return LoadReport(*totals_df.first(), aborted)


def get_fully_loaded_files(
    copy_history_df: DataFrame, catalog: str, schema: str, table: str
) -> DataFrame:
    """Return ``file_name`` and ``file_md5`` of the files fully loaded into a table, from an account-wide history."""
    return copy_history_df.filter(
        (F.col("status") == LOADED)
        & (F.col("table_catalog_name") == catalog)
        & (F.col("table_schema_name") == schema)
        & (F.col("table_name") == table)
    ).select("file_name", "file_md5")


def get_processed_files(
    snapshot: Snapshot, table: str, loaded_elsewhere: DataFrame | None = None
) -> DataFrame | None:
    """Return ``file_name`` and ``file_md5`` of the files a load into ``table`` skips, or None if there is no history.

    A file with bad records counts as processed, since reloading it would give the same result.
    """
    history_dfs = [] if loaded_elsewhere is None else [loaded_elsewhere]
    if snapshot.exists(history_table(table)):
        history_dfs.append(
            snapshot.read(history_table(table)).filter(F.col("status") != ABORTED)
        )
    return (
        union_all(history_dfs).select("file_name", "file_md5").distinct()
        if history_dfs
        else None
    )


def find_unloaded_files(files: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the staged file names that do not appear in ``loaded_df``."""
    return files.select("file_name").join(
        loaded_df.select("file_name").distinct(), "file_name", "left_anti"
    )


def classify_files(files: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Classify each file as ``new``, ``changed`` since it was loaded, or ``skipped`` (already loaded)."""
    loaded_versions_df = loaded_df.select(
        "file_name", "file_md5", F.lit("skipped").alias("if_same")
    ).distinct()
    loaded_names_df = loaded_df.select(
        "file_name", F.lit("changed").alias("if_known")
    ).distinct()
    return (
        file_versions(files)
        .join(loaded_versions_df, _FILE_VERSION_KEYS, "left")
        .join(loaded_names_df, "file_name", "left")
        .select(
            "file_name", F.coalesce("if_same", "if_known", F.lit("new")).alias("action")
        )
    )


def get_file_load_results(
    snapshot: Snapshot, files: DataFrame, table: str
) -> DataFrame:
    """Return one row per file in the load history of ``table``, with ``still_staged`` true if it is in ``files``.

    ``run_no`` identifies the first load that read the file. ``status``, ``rows_loaded`` and ``rows_rejected``
    come from the latest one.
    """
    latest_exprs = (
        F.max_by(column, "run_no").alias(column)
        for column in ("status", "rows_loaded", "rows_rejected")
    )
    per_file_df = (
        snapshot.read(history_table(table))
        .groupBy("file_name")
        .agg(F.min("run_no").alias("run_no"), *latest_exprs)
    )
    staged_df = files.select("file_name", F.lit(True).alias("still_staged"))
    return per_file_df.join(staged_df, "file_name", "left").fillna(
        {"still_staged": False}
    )


def removable_files(snapshot: Snapshot, files: DataFrame, table: str) -> DataFrame:
    """Return the names of the staged files whose current content is fully loaded into ``table``.

    Loads never remove a caller's files. The owner of the stage can safely purge the files listed here.
    """
    loaded_df = snapshot.read(history_table(table)).filter(F.col("status") == LOADED)
    return (
        file_versions(files)
        .join(loaded_df, _FILE_VERSION_KEYS, "left_semi")
        .select("file_name")
    )


def purge_inbox(warehouse: Warehouse, inbox: Inbox, table: str) -> None:
    """Remove an inbox's ``removable_files``. Uses the committed history, so it is safe to retry if interrupted."""
    inbox.discard(
        materialize(
            removable_files(warehouse.snapshot(), inbox.files(), table), "removable"
        )
    )


def _get_pending_files(
    draft: Transaction, files: DataFrame, table: str, loaded_elsewhere: DataFrame | None
) -> DataFrame | None:
    """Return the files to load, or None if there are none and the table exists, so a no-op run writes nothing."""
    processed_df = get_processed_files(draft, table, loaded_elsewhere)
    if processed_df is None:
        return files

    # Join only file names against the history. The new names are usually few enough for Spark to broadcast,
    # which avoids shuffling the contents of a packed stage only to discard them.
    known_names_df = processed_df.select(
        "file_name", F.lit(True).alias("is_known")
    ).distinct()
    candidates_df = materialize(
        _find_new_or_modified_files(draft, files, table).join(
            known_names_df, "file_name", "left"
        ),
        "candidates",
    )
    if not candidates_df.filter("is_known").isEmpty():
        hashed_df = file_versions(
            files.join(candidates_df.filter("is_known"), "file_name", "left_semi")
        )
        unchanged_df = materialize(
            hashed_df.join(processed_df, _FILE_VERSION_KEYS, "left_semi").select(
                *LISTING_COLUMNS
            ),
            "unchanged",
        )
        if not unchanged_df.isEmpty():
            draft.append(_unchanged_files_table(table), unchanged_df)
            candidates_df = materialize(
                candidates_df.join(unchanged_df, "file_name", "left_anti"), "pending"
            )
    return (
        None
        if draft.exists(table) and candidates_df.isEmpty()
        else files.join(candidates_df, "file_name", "left_semi")
    )


def _find_new_or_modified_files(
    snapshot: Snapshot, files: DataFrame, table: str
) -> DataFrame:
    """Return the names of the files not yet processed at their current size and modification time."""
    listing_df = list_stage_files(files)
    for name, is_final in (
        (history_table(table), F.col("status") != ABORTED),
        (_unchanged_files_table(table), F.lit(True)),
    ):
        if snapshot.exists(name):
            listing_df = listing_df.join(
                snapshot.read(name).filter(is_final), list(LISTING_COLUMNS), "left_anti"
            )
    return listing_df.select("file_name")


def _unchanged_files_table(table: str) -> str:
    """Return the name of the table that caches metadata of files found to be already loaded, to avoid rehashing."""
    return f"{table}_unchanged_files"


def _table_columns(target: Target) -> list[str]:
    return [target.key, *target.columns] if target.key else list(target.columns)


def _record_status() -> Column:
    return (
        F.when(F.col("record_no").isNull(), "none")
        .when(F.col("reject_reason").isNull(), "good")
        .otherwise("bad")
    )


def _select_stored_columns(records_df: DataFrame, target: Target) -> DataFrame:
    columns = [
        *_table_columns(target),
        *QUARANTINE_COLUMNS,
        *target.fault_details,
        "file_stamp",
    ]
    selected_df = records_df.select(*dict.fromkeys(columns))
    return selected_df.withColumn(
        "raw_record", F.when(F.col("reject_reason").isNotNull(), F.col("raw_record"))
    )


def _summarize_load_attempts(written_df: DataFrame, aborted: bool) -> DataFrame:
    record_status = _record_status()
    valid_count = F.count_if(record_status == "good")
    rejected_count = F.count_if(record_status == "bad")
    file_status = (
        F.when(rejected_count == 0, LOADED)
        .when(valid_count > 0, PARTIALLY_LOADED)
        .otherwise(LOAD_FAILED)
    )
    with_metadata_df = written_df.select("*", "file_stamp.*")
    return with_metadata_df.groupBy(
        *LISTING_COLUMNS, "file_md5", F.col("load_time").alias("last_load_time")
    ).agg(
        (F.lit(ABORTED) if aborted else file_status).alias("status"),
        (F.lit(0).cast("bigint") if aborted else valid_count).alias("rows_loaded"),
        rejected_count.alias("rows_rejected"),
    )
