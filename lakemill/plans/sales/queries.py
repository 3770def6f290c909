"""Predefined sales reports over a directory of order database tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators.constraints import ForeignKey, NotNull, PrimaryKey, validate
from lakemill.plans.sales.customers import (
    build_cohort_profiles,
    build_cohort_report,
    build_quarterly_profiles,
)
from lakemill.sources.tables import make_table_loader
from lakemill.sources.warehouse import Warehouse

FIRST_YEAR, LAST_YEAR = 1990, 1999
FIRST_DAY = date(FIRST_YEAR, 1, 1)
END_DAY = date(LAST_YEAR + 1, 1, 1)

# Constraints the reports rely on. Violating rows are silently dropped by the joins or double-counted.
ORDER_CONSTRAINTS = (
    PrimaryKey("orders", ("o_orderkey",)),
    NotNull("orders", ("o_orderdate",)),
    ForeignKey("orders", ("o_custkey",), "customer", ("c_custkey",)),
    PrimaryKey("lineitem", ("l_orderkey", "l_linenumber")),
    ForeignKey("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ForeignKey("lineitem", ("l_partkey",), "part", ("p_partkey",)),
    ForeignKey("lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
)


def customer_quarter_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    end_day: date = END_DAY,
) -> DataFrame:
    """Profile each customer's quarterly purchases: distinct counts, amounts, quantities, dates and modes."""
    return build_quarterly_profiles(
        make_table_loader(spark, data_dir), first_day, end_day
    )


def customer_cohort_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    end_day: date = END_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store the quarterly customer profiles rolled up by segment, nation, region and overall."""
    report_df = build_cohort_report(
        build_cohort_profiles(make_table_loader(spark, data_dir), first_day, end_day)
    )
    return (warehouse or Warehouse.temporary(spark)).store(
        "report.customer_cohorts", report_df
    )


def order_constraint_checks(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the join keys used by the sales reports and store the constraint violations."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return validate(
        warehouse,
        ORDER_CONSTRAINTS,
        "ops.order_violations",
        tables=make_table_loader(spark, data_dir),
    )
