"""Aggregations and shared extracts for the sales feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.views import select_allowed_columns, publish_view
from lakemill.sources.warehouse import Warehouse

SHARED_VIEW = "secure_sales"
SHARED_EXTRACT = "publish.secure_sales"

# Allowlist of columns and nested fields exposed by the shared view.
SHARED_COLUMNS = ("product_id", "sales_date", "sales_amount")
SHARED_FIELDS = {"customer_name": ("customer_info", "$.name")}


def quarter_totals(sales: DataFrame, employee_ids: Sequence[int]) -> DataFrame:
    """Count and sum the given employees' sales by quarter. Quarters with no matching sales have a null total."""
    is_match = F.col("empid").isin(list(employee_ids))
    return (
        sales.filter("quarter IS NOT NULL")
        .groupBy("quarter")
        .agg(
            F.count_if(is_match).alias("sales_rows"),
            F.sum(F.when(is_match, F.col("amount"))).alias("total_sales"),
        )
    )


def share_product_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write an extract of the allowed columns and fields, and publish it as a view.

    The view reads from the extract, so neither its query plan nor its files expose any other customer data.
    """
    extract = warehouse.store(
        SHARED_EXTRACT, select_allowed_columns(sales, SHARED_COLUMNS, SHARED_FIELDS)
    )
    return publish_view(extract, SHARED_VIEW)
