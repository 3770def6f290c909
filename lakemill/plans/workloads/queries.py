"""Predefined workloads that scale with the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemill.context import RunContext
from lakemill.plans.workloads import generated, scans
from lakemill.sources.tables import read_table, union_all
from lakemill.sources.warehouse import Warehouse


def scan_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[int] = (11, 2, 14),
    states: Sequence[str] = ("NE", "IA", "TX"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a distinct and a filtered sum on ``lineitem`` and a filtered group count on ``cardholders``."""
    warehouse = warehouse or Warehouse.temporary(spark)
    stock_df = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_suppkey AS site_key", "l_quantity AS quantity"
    )
    steps = {
        "distinct_keys": lambda: scans.get_distinct_sites(stock_df),
        "filtered_sum": lambda: scans.sum_stock_at_sites(stock_df, sites),
        "group_count": lambda: scans.count_addresses_by_zip_and_city(
            read_table(spark, data_dir, "cardholders"), states
        ),
    }
    outcome = scans.run_steps(warehouse, steps, RunContext())
    if outcome != scans.SUCCESS:
        raise RuntimeError(
            f"The workload ended with {outcome}; see the error log in {warehouse.root}"
        )
    results_df = union_all(
        warehouse.read(scans.get_step_table_name(step)).selectExpr(
            f"'{step}' AS step", "*"
        )
        for step in steps
    )
    return results_df.select("step", "site_key", "zip_code", "city", "amount")


def address_full_sort(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sort all ``cardholders`` addresses by zip code ascending and city descending, and store the result."""
    columns = ("customer_id", "zip_code", "city", "state", "address_line1")
    addresses_df = read_table(spark, data_dir, "cardholders").select(*columns)
    return scans.sort_addresses(warehouse or Warehouse.temporary(spark), addresses_df)


def generate_repair_table(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: int = 10,
    rows_per_customer: int | None = None,
    month: date = date(2025, 8, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create a synthetic repairs table, with rows per customer defaulting to the ``employees`` row count."""
    repairs_df = generated.generate_repairs(
        spark, customers, _resolve_row_count(spark, data_dir, rows_per_customer), month
    )
    return (warehouse or Warehouse.temporary(spark)).store(
        "workload.car_repairs", repairs_df
    )


def generate_random_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: Sequence[str] = ("x", "y", "z"),
    rows_per_group: int | None = None,
    low: float = 1.5,
    high: float = 1000.5,
    seed: int = 1,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create a table of seeded uniform measures, with rows per group defaulting to the ``employees`` row count."""
    measures_df = generated.random_measures(
        spark,
        groups,
        _resolve_row_count(spark, data_dir, rows_per_group),
        low,
        high,
        seed,
    )
    return (warehouse or Warehouse.temporary(spark)).store(
        "workload.random_measures", measures_df
    )


def _resolve_row_count(
    spark: SparkSession, data_dir: str, row_count: int | None
) -> int:
    return (
        read_table(spark, data_dir, "employees").count()
        if row_count is None
        else row_count
    )
