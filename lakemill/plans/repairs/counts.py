"""Compute repair counts for requested customers and months.

Repairs are aggregated once by customer and month, then joined to the requests.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import is_full_match
from lakemill.operators.changes import filter_new_rows
from lakemill.operators.joined_text import join_texts, join_texts_in_pages
from lakemill.operators.joins import lookup
from lakemill.sources.warehouse import Warehouse

# A valid license plate is three letters followed by five digits.
VALID_PLATE_PATTERN = "[A-Za-z]{3}[0-9]{5}"

# JSON keys for each entry in a result document, in output order, mapped to their source columns.
RESULT_KEYS = {
    "3.customer_code": "customer_code",
    "4.run_month": "run_month",
    "5.total_assets": "total_records",
}

_REQUEST_KEY = ["customer_code", "run_month"]


def add_repair_counts(requests_df: DataFrame, repairs_df: DataFrame) -> DataFrame:
    """Add ``total_records`` and ``valid_records`` (repairs with a valid plate) to each request, defaulting to 0."""
    counts_df = repairs_df.groupBy(_REQUEST_KEY).agg(
        F.count("*").alias("total_records"),
        F.count_if(is_full_match(F.col("car"), VALID_PLATE_PATTERN)).alias(
            "valid_records"
        ),
    )
    return lookup(requests_df, counts_df, _REQUEST_KEY).fillna(
        0, ["total_records", "valid_records"]
    )


def count_repairs_for_month(
    customers_df: DataFrame, repairs_df: DataFrame, month: date
) -> DataFrame:
    """Count the repairs in ``month`` for each distinct ``customer_code`` in ``customers_df``."""
    requests_df = (
        customers_df.select("customer_code", F.lit(month).alias("run_month"))
        .dropna()
        .distinct()
    )
    return add_repair_counts(
        requests_df, repairs_df.filter(F.col("run_month") == month)
    )


def log_requests(warehouse: Warehouse, log_table: str, requests_df: DataFrame) -> None:
    """Append requests that are not already in the log table, with ``total_records`` set to null."""
    with warehouse.draft() as txn:
        new_requests_df = filter_new_rows(txn, log_table, requests_df, ["event_log_id"])
        txn.append(
            log_table,
            new_requests_df.withColumn("total_records", F.lit(None).cast("bigint")),
        )


def update_log(warehouse: Warehouse, log_table: str, repairs_df: DataFrame) -> None:
    """Set ``total_records`` to the valid repair count for every row in the request log table.

    The lookup preserves each row's ID, so no second join is needed to match the counts back to the log.
    """
    with warehouse.draft() as txn:
        log_df = txn.read(log_table)
        with_counts_df = add_repair_counts(log_df.drop("total_records"), repairs_df)
        updated_df = with_counts_df.withColumn("total_records", F.col("valid_records"))
        txn.replace(
            log_table,
            updated_df.select(*log_df.columns),
            txn.entry(log_table).partition_by,
        )


def build_result_documents(
    log_df: DataFrame, repairs_df: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Build a JSON array of results for each parent session, in request order.

    If ``page_size`` is set, results are paginated into numbered arrays to support sessions of any size.
    """
    session_column = "parent_session_id"
    with_counts_df = add_repair_counts(
        log_df.filter(F.isnotnull(session_column)), repairs_df
    )
    result_struct = F.struct(
        *(F.col(column).alias(key) for key, column in RESULT_KEYS.items())
    )
    serialized_df = with_counts_df.withColumn(
        "answers", F.to_json(result_struct, {"ignoreNullFields": "true"})
    )
    concat_results = (
        partial(join_texts_in_pages, page_size=page_size) if page_size else join_texts
    )
    return concat_results(
        serialized_df,
        [session_column],
        ["created_at", "event_log_id"],
        "answers",
        ",",
        ["total_records"],
    ).select(
        *([session_column, "page_no"] if page_size else [session_column]),
        F.col("items").alias("requests"),
        F.col("total_records").alias("total_assets"),
        F.concat(F.lit("["), "answers", F.lit("]")).alias("result_json"),
    )
