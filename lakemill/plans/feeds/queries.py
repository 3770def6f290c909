"""Predefined queries over a data directory containing the ``feed_files`` stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import scalar_at
from lakemill.operators.loading import quarantine_table
from lakemill.plans.defaults import AS_OF
from lakemill.plans.feeds import (
    backlog,
    catalog,
    machine_settings,
    purchases,
    validation,
)
from lakemill.plans.feeds.catalog import read_feed_stage
from lakemill.plans.feeds.control import load_from_control_table
from lakemill.plans.feeds.sales import quarter_totals, share_product_sales
from lakemill.session import run_concurrently
from lakemill.sources.scratch import materialize
from lakemill.sources.stage import list_named_stage, list_stage_files
from lakemill.sources.tables import read_table, union_all
from lakemill.sources.warehouse import Warehouse

STAGES = ("aqi_files", "match_files", "feed_files")


def control_table_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load every active feed in ``load_control`` into its target and return one result row per load."""
    control, history = (
        read_table(spark, data_dir, name) for name in ("load_control", "copy_history")
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return load_from_control_table(
        warehouse, control, read_feed_stage(spark, data_dir), RunContext(), history
    )


def csv_load_repairs(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the repairs feed into its typed table, quarantining invalid records."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = catalog.REPAIRS
    feed.load(warehouse, read_feed_stage(spark, data_dir), RunContext())
    return warehouse.read(feed.table).select(*feed.columns)


def csv_load_rejects(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all CSV feeds against their schemas without loading them, and store each reject with its reason."""
    warehouse = warehouse or Warehouse.temporary(spark)
    validation.validate_feeds(
        warehouse, read_feed_stage(spark, data_dir), catalog.CSV_FEEDS
    )
    return warehouse.read(validation.REJECTS)


def feed_record_counts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all feeds without loading them and return total, valid and invalid record counts per feed."""
    warehouse = warehouse or Warehouse.temporary(spark)
    validation.validate_feeds(
        warehouse, read_feed_stage(spark, data_dir), catalog.FEEDS
    )
    return warehouse.read(validation.RECORD_COUNTS)


def load_length_policy(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load machine prices under both policies for overlong strings: reject the record or truncate the value."""
    warehouse, stage = warehouse or Warehouse.temporary(spark), read_feed_stage(
        spark, data_dir
    )
    strict = catalog.MACHINE_PRICES
    truncating = replace(
        strict,
        table=f"{strict.table}_truncated",
        format=replace(strict.format, truncate=True),
    )
    policies = {"reject": strict, "truncate": truncating}
    run_concurrently(
        spark,
        [
            partial(feed.load, warehouse, stage, RunContext())
            for feed in policies.values()
        ],
    )
    return union_all(
        warehouse.read(feed.table).select(
            F.lit(policy).alias("policy"), *feed.columns, "was_cut"
        )
        for policy, feed in policies.items()
    )


def load_match_by_name(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the JSON product sales by column name and return them with each customer's email."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = catalog.PRODUCT_SALES
    feed.load(warehouse, read_feed_stage(spark, data_dir), RunContext())
    email = scalar_at(F.col("customer_info"), "$.email").alias("customer_email")
    return warehouse.read(feed.table).select(*feed.columns, email).drop("customer_info")


def load_size_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = 100_000_000,
    min_loads: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process the stage in successive loads limited to ``min(max_bytes, ceil(total_bytes / min_loads))`` bytes."""
    warehouse = warehouse or Warehouse.temporary(spark)
    stage = read_feed_stage(spark, data_dir)
    listing = materialize(list_stage_files(stage), "listing")
    total_bytes = listing.agg(F.sum("size_bytes")).first()[0] or 0
    backlog.assign_loads(
        warehouse, listing, min(max_bytes, (total_bytes + min_loads - 1) // min_loads)
    )
    backlog.run_pending_loads(warehouse, stage, backlog.take_in_lines)
    return backlog.read_finished_loads(warehouse.snapshot())


def stage_listing(
    spark: SparkSession, data_dir: str, *, pattern: str = ".*[.](csv|json)"
) -> DataFrame:
    """Summarize file counts, sizes and ``pattern`` matches by folder across all stages."""
    listing = union_all(list_named_stage(spark, data_dir, stage) for stage in STAGES)
    return backlog.summarize_folders(listing, pattern)


def purchases_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the purchase batches, rejecting an entire batch if any of its prices is invalid."""
    return _load_purchases(spark, data_dir, now, warehouse, atomic=True).read(
        purchases.PURCHASES
    )


def purchases_until_error(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the purchase batches, keeping the prices before the first invalid one in each batch."""
    return _load_purchases(spark, data_dir, now, warehouse, atomic=False).read(
        purchases.PURCHASES
    )


def purchase_batch_faults(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each purchase batch atomically and return the rejected batches with their first invalid position."""
    warehouse = _load_purchases(spark, data_dir, AS_OF, warehouse, atomic=True)
    rejects = warehouse.read(quarantine_table(purchases.PURCHASES))
    return rejects.selectExpr(
        "file_name", "record_no AS line_no", "reject_reason AS reason", "first_bad_pos"
    )


def array_map_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square every price in each purchase batch. Invalid prices and squares that overflow bigint become null."""
    batches = purchases.read_batches(
        purchases.purchase_files(read_feed_stage(spark, data_dir))
    )
    return purchases.map_prices(
        batches, lambda price: F.try_multiply(price, price), "squares"
    ).select(
        "file_name",
        "line_no",
        F.array_size("squares").alias("element_count"),
        F.get("squares", 0).alias("first_square"),
        F.to_json("squares").alias("squares"),
    )


def sales_total_for_keys(
    spark: SparkSession, data_dir: str, *, employees: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Sum sales by quarter for the given employees."""
    return quarter_totals(
        catalog.QUARTERLY_SALES.good_records(read_feed_stage(spark, data_dir)),
        employees,
    )


def secure_sales_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a product sales extract that excludes all customer data except the name."""
    sales = catalog.PRODUCT_SALES.good_records(read_feed_stage(spark, data_dir))
    return share_product_sales(warehouse or Warehouse.temporary(spark), sales)


def setting_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record out-of-bounds machine settings with each machine's owner and return the violation history."""
    warehouse = warehouse or Warehouse.temporary(spark)
    stage = read_feed_stage(spark, data_dir)
    settings = catalog.VM_SETTINGS.good_records(stage)
    ownership = catalog.VM_OWNERS.good_records(stage)
    machine_settings.record_violations(warehouse, settings, ownership, now.date())
    return warehouse.read(machine_settings.SETTINGS_HISTORY)


def vm_shared_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the virtual machines that have more than one owner."""
    return machine_settings.find_shared_machines(
        catalog.VM_OWNERS.good_records(read_feed_stage(spark, data_dir))
    )


def _load_purchases(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    warehouse: Warehouse | None,
    atomic: bool,
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    files = purchases.purchase_files(read_feed_stage(spark, data_dir))
    purchases.load_purchases(warehouse, files, RunContext(now), atomic=atomic)
    return warehouse
