"""Scan-heavy and global sort workloads, with progress logging."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.numbers import finite
from lakemill.operators.audit import run_guarded
from lakemill.operators.ordering import with_stored_position
from lakemill.sources.tables import create_literal_table
from lakemill.sources.warehouse import Transaction, Warehouse

PROGRESS_TABLE = "ops.workload_progress"
SORTED_ADDRESSES_TABLE = "workload.sorted_addresses"
SUCCESS = "SUCCESS"


def get_distinct_sites(stock_df: DataFrame) -> DataFrame:
    """Return the distinct ``site_key`` values."""
    return stock_df.select("site_key").distinct()


def sum_stock_at_sites(stock_df: DataFrame, sites: Sequence[int]) -> DataFrame:
    """Return one row with the total ``quantity`` at the given sites."""
    return stock_df.filter(F.col("site_key").isin(list(sites))).agg(
        F.sum(finite(F.col("quantity"))).alias("amount")
    )


def count_addresses_by_zip_and_city(
    addresses_df: DataFrame, states: Sequence[str]
) -> DataFrame:
    """Count addresses in the given states by zip code and city."""
    filtered_df = addresses_df.filter(F.col("state").isin(list(states)))
    return filtered_df.groupBy("zip_code", "city").agg(F.count("*").alias("amount"))


def get_step_table_name(step: str) -> str:
    """Return the name of a step's output table."""
    return f"workload.{step}"


def run_steps(
    warehouse: Warehouse, steps: Mapping[str, Callable[[], DataFrame]], run: RunContext
) -> str:
    """Run each step, store its result and log a progress event. Return ``SUCCESS`` or the first failure's error type."""
    start_time = time.monotonic()

    def log_progress(txn: Transaction, step: str, outcome: str) -> None:
        event = (run.session_id, run.now, step, outcome, time.monotonic() - start_time)
        schema = "session_id string, run_time timestamp_ntz, step string, outcome string, seconds_into_run double"
        txn.append(PROGRESS_TABLE, create_literal_table(txn.spark, [event], schema))

    def run_step(step: str, txn: Transaction) -> None:
        txn.replace(get_step_table_name(step), steps[step]())
        log_progress(txn, step, SUCCESS)

    for step in steps:
        failure = run_guarded(warehouse, step, partial(run_step, step), run)
        if failure:
            with warehouse.draft() as txn:
                log_progress(txn, step, failure.kind)
            return failure.kind
    return SUCCESS


def sort_addresses(warehouse: Warehouse, addresses_df: DataFrame) -> DataFrame:
    """Store addresses sorted by zip code ascending and city descending, and return them with their sort position.

    The order holds within and across files, and ``sort_pos`` is derived from each row's stored position.
    """
    sorted_df = addresses_df.orderBy(
        F.asc_nulls_last("zip_code"), F.desc_nulls_first("city"), "customer_id"
    )
    return with_stored_position(
        warehouse.store(SORTED_ADDRESSES_TABLE, sorted_df), "sort_pos"
    )
