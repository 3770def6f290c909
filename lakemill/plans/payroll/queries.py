"""Predefined queries over a data directory containing the ``employees`` table."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.changes import delete_where, insert_rows
from lakemill.operators.views import matching_or_all
from lakemill.plans.payroll.pay import award_bonus, with_taxable_income
from lakemill.plans.payroll.ratings import lift_low_values, run_statements
from lakemill.sources.tables import read_table, make_table_loader
from lakemill.sources.warehouse import Warehouse

EMPLOYEES = "employees"
PAY_TABLE = "clean.employees"
RATINGS_TABLE = "clean.ratings"

_PAY_COLUMNS = ("emp_id", "performance_rating", "salary", "bonus")


def apply_bonus(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: Decimal = Decimal(3),
    rating: int = 5,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update the pay table with a percentage bonus for employees with the given rating."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.store(PAY_TABLE, read_table(spark, data_dir, EMPLOYEES), if_absent=True)
    award_bonus(warehouse, PAY_TABLE, percent, rating)
    return warehouse.read(PAY_TABLE).select(*_PAY_COLUMNS)


def taxable_income(
    spark: SparkSession, data_dir: str, *, raise_percent: Decimal = Decimal(10)
) -> DataFrame:
    """Compute each employee's taxable income before and after a raise."""
    employees_df = read_table(spark, data_dir, EMPLOYEES).select(
        "emp_id", "salary", "tax_code", "tax_exemption"
    )
    return with_taxable_income(employees_df, raise_percent)


def lookup_or_all(
    spark: SparkSession, data_dir: str, *, table: str = EMPLOYEES
) -> DataFrame:
    """Union two lookups: the minimum employee ID, which matches, and a missing ID, which falls back to all rows."""
    load_table = make_table_loader(spark, data_dir)
    min_emp_id = Decimal(load_table(table).agg(F.min("emp_id")).first()[0] or 0)
    lookups_df = spark.sql(
        "SELECT 'present' AS call_name, * FROM {present} UNION ALL SELECT 'absent', * FROM {absent}",
        present=matching_or_all(load_table, table, "emp_id", min_emp_id),
        absent=matching_or_all(load_table, table, "emp_id", min_emp_id - 1),
    )
    return lookups_df.select("call_name", *_PAY_COLUMNS)


def table_change_counts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert all ratings, update the low ones twice, then delete all rows, returning metrics for each statement."""
    warehouse = warehouse or Warehouse.temporary(spark)
    with warehouse.draft() as txn:
        txn.create(RATINGS_TABLE, "value bigint")
    ratings_df = read_table(spark, data_dir, EMPLOYEES).select(
        F.col("performance_rating").alias("value")
    )
    update = partial(lift_low_values, table=RATINGS_TABLE, below=3, to=4)
    insert = partial(insert_rows, name=RATINGS_TABLE, rows=ratings_df)
    delete = partial(delete_where, name=RATINGS_TABLE)
    return run_statements(warehouse, RATINGS_TABLE, [insert, update, update, delete])
