"""Predefined queries that register each type of UDF and apply it to a table."""

from __future__ import annotations

import operator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.numbers import to_money
from lakemill.operators.routines import (
    apply_and_merge,
    register_pandas_udf,
    register_udf_from_file,
    register_scalar_udf,
    register_sql_udf,
)
from lakemill.plans.routines import text_quality
from lakemill.sources.tables import read_for_parsing, read_table

DISCOUNT = Decimal("0.1")


def udf_sql_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square and cube each value in ``events`` using SQL UDFs."""
    square_udf = register_sql_udf(
        spark, "square_number", {"x": "double"}, "double", "x * x"
    )
    cube_udf = register_sql_udf(
        spark, "cube_number", {"x": "double"}, "double", "x * x * x"
    )
    value = F.col("value")
    events_df = read_table(spark, data_dir, "events")
    return events_df.select(
        "event_id",
        value,
        square_udf(value).alias("squared"),
        cube_udf(value).alias("cubed"),
    )


def udf_row_discount(
    spark: SparkSession, data_dir: str, *, discount: Decimal = DISCOUNT
) -> DataFrame:
    """Discount each order and flag positive final prices using scalar Python UDFs."""
    add_udf = register_scalar_udf(
        spark, "add_numbers", ["double", "double"], "double", operator.add
    )
    is_positive_udf = register_scalar_udf(
        spark, "is_positive", ["double"], "boolean", lambda x: x > 0
    )
    price = F.col("o_totalprice")
    return (
        read_table(spark, data_dir, "orders")
        .select(
            "o_orderkey",
            price,
            add_udf(price, price * -float(discount)).alias("final_price"),
        )
        .withColumn("is_positive", is_positive_udf(F.col("final_price")))
    )


def udf_batch_discount(
    spark: SparkSession, data_dir: str, *, discount: Decimal = DISCOUNT
) -> DataFrame:
    """Discount each order using an integer pandas UDF, so the price and discount amount are each rounded first."""
    add_udf = register_pandas_udf(
        spark,
        "add_whole_numbers",
        ["decimal(10,0)", "decimal(10,0)"],
        "bigint",
        operator.add,
    )
    price = to_money(F.col("o_totalprice"))
    orders_df = read_table(spark, data_dir, "orders")
    return orders_df.select(
        "o_orderkey",
        "o_totalprice",
        add_udf(price, price * F.lit(-discount)).alias("final_price"),
    )


def udf_imported_text_score(
    spark: SparkSession,
    data_dir: str,
    *,
    code_file: str = text_quality.__file__,
    handler: str = "letter_share",
) -> DataFrame:
    """Score the text in ``documents`` using a UDF handler loaded from a separate Python file."""
    score_udf = register_udf_from_file(
        spark, "text_score", ["string"], "double", code_file, handler
    )
    return read_for_parsing(spark, data_dir, "documents").select(
        "doc_id", score_udf(F.col("text")).alias("score")
    )


def udf_partition_slowest(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Find each warehouse's slowest statements by applying a pandas function per partition and merging the results."""

    def get_slowest_statements(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(
            ["total_elapsed_time", "query_id"], ascending=False
        ).head(count)

    history_df = read_table(spark, data_dir, "query_history").where(
        "total_elapsed_time IS NOT NULL"
    )
    projected_df = history_df.select("warehouse_name", "query_id", "total_elapsed_time")
    return apply_and_merge(
        projected_df,
        ["warehouse_name"],
        get_slowest_statements,
        get_slowest_statements,
        projected_df.schema.toDDL(),
    )
