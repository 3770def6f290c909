"""Load all feeds from a stage folder and report the load results for each file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.loading import history_table
from lakemill.operators.ordering import latest_per_key
from lakemill.plans.feeds.catalog import FEEDS
from lakemill.plans.feeds.purchases import PURCHASES, load_purchases, purchase_files
from lakemill.session import run_concurrently
from lakemill.sources.folders import with_compression
from lakemill.sources.stage import read_stage
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Warehouse


def load_all_feeds(warehouse: Warehouse, stage_dir: str, run: RunContext) -> DataFrame:
    """Load new files for all feeds concurrently, skipping bad records, and return one report row per staged file.

    Feed files include their MD5 hash and the row counts from their latest load attempt. Files that match no
    feed have a null hash and zero counts.
    """
    stage_df = read_stage(warehouse.spark, stage_dir)
    load_tasks = [partial(feed.load, warehouse, stage_df, run) for feed in FEEDS]
    run_concurrently(
        warehouse.spark,
        [
            *load_tasks,
            partial(
                load_purchases, warehouse, purchase_files(stage_df), run, atomic=True
            ),
        ],
    )

    snapshot = warehouse.snapshot()
    attempts_df = union_all(
        snapshot.read(history_table(table))
        for table in (*(feed.table for feed in FEEDS), PURCHASES)
    )
    latest_attempts_df = latest_per_key(
        attempts_df, ["file_name"], ["last_load_time", "last_modified"]
    )
    return (
        with_compression(stage_df)
        .join(latest_attempts_df, "file_name", "left")
        .select(
            F.col("file_name").alias("staged_name"),
            F.isnotnull("codec").alias("compressed"),
            F.when(
                F.isnotnull("file_md5"), F.substring_index("file_name", "/", 1)
            ).alias("feed"),
            F.col("file_md5").alias("content_md5"),
            F.zeroifnull("rows_loaded").alias("rows_loaded"),
            F.zeroifnull("rows_rejected").alias("records_rejected"),
        )
    )
