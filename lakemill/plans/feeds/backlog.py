"""Summarize staged files and process a backlog in size-limited loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import is_full_match, readable_size
from lakemill.operators.batching import assign_batches
from lakemill.operators.changes import filter_new_rows
from lakemill.operators.joins import lookup
from lakemill.operators.keys import get_max_key
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.formats import split_lines
from lakemill.sources.scratch import materialize, new_scratch_path
from lakemill.sources.warehouse import Transaction, Snapshot, Warehouse

LOADS = "ops.sized_loads"
RAW_LINES = "raw.feed_lines"

_LAST_FINISHED_KEY = f"{LOADS} finished"


def summarize_folders(listing: DataFrame, pattern: str) -> DataFrame:
    """Return the file count, full-name match count, total size and latest modification time per top-level folder."""
    total_bytes = F.sum("size_bytes")
    return listing.groupBy(
        F.regexp_extract("file_name", "^([^/]*)/", 1).alias("folder")
    ).agg(
        F.count("*").alias("files"),
        F.count_if(is_full_match(F.col("file_name"), pattern)).alias("matching_files"),
        total_bytes.alias("total_bytes"),
        readable_size(total_bytes).alias("size_text"),
        F.max("last_modified").alias("newest"),
    )


def assign_loads(warehouse: Warehouse, listing: DataFrame, limit_bytes: int) -> None:
    """Batch unassigned files into new loads, oldest first, and record the assignments in ``LOADS``.

    Each load includes its first file regardless of size, then consecutive files while the total stays within
    ``limit_bytes``. No file is skipped.
    """
    with warehouse.draft() as txn:
        new_files = filter_new_rows(txn, LOADS, listing, ["file_name"])
        batches = assign_batches(
            new_files,
            ["last_modified", "file_name"],
            "size_bytes",
            limit_bytes,
            "load_no",
        )
        load_no = F.col("load_no") + (get_max_key(txn, LOADS, "load_no") or 0)
        assigned = materialize(
            batches.select(
                "file_name", "size_bytes", load_no.cast("int").alias("load_no")
            ),
            "loads",
        )
        totals = assigned.groupBy("load_no").agg(
            F.sum("size_bytes").alias("load_bytes")
        )
        txn.append(LOADS, lookup(assigned, totals, ["load_no"]))


def run_pending_loads(
    warehouse: Warehouse,
    stage: DataFrame,
    load: Callable[[Transaction, DataFrame], object],
) -> int:
    """Call ``load`` on the files of each pending load, in order, and return the number of loads run.

    The stage is partitioned by load number once, so each load reads only its own rows (just file paths for a
    folder stage). Each load's output is committed atomically with its checkpoint, so an interrupted run resumes
    from the first file not yet loaded.
    """
    snapshot = warehouse.snapshot()
    spark = warehouse.spark
    last_finished = snapshot.marks.get(_LAST_FINISHED_KEY, 0)
    pending_files = (
        snapshot.read(LOADS)
        .filter(F.col("load_no") > last_finished)
        .select("file_name", "load_no")
    )
    pending_loads = range(
        last_finished + 1, (pending_files.agg(F.max("load_no")).first()[0] or 0) + 1
    )
    scratch_path = new_scratch_path(spark, "loads")
    if pending_loads:
        stage.join(pending_files, "file_name").write.partitionBy("load_no").parquet(
            scratch_path
        )
    for load_no in pending_loads:
        partition_path = f"{scratch_path}/load_no={load_no}"
        with warehouse.draft() as txn:
            if HadoopPath(spark, partition_path).exists():
                load(txn, spark.read.schema(stage.schema).parquet(partition_path))
            txn.marks[_LAST_FINISHED_KEY] = load_no
    return len(pending_loads)


def read_finished_loads(snapshot: Snapshot) -> DataFrame:
    """Return one row per file in the finished loads, with its size, load number and the load's total size."""
    return snapshot.read(LOADS).filter(
        F.col("load_no") <= snapshot.marks.get(_LAST_FINISHED_KEY, 0)
    )


def take_in_lines(draft: Transaction, files: DataFrame) -> None:
    """Append the unparsed lines of ``files`` to ``RAW_LINES``. Works as a load callback for any line-based format."""
    lines = split_lines(files).filter("record_no IS NOT NULL")
    draft.append(
        RAW_LINES,
        lines.selectExpr(
            "file_name", "file_md5", "record_no AS line_no", "raw_record AS line"
        ),
    )
