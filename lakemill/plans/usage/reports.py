"""Reports on warehouse active hours, credit usage and query activity."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import format_decimal
from lakemill.functions.times import start_of_hour, timestamp_literal
from lakemill.operators.changes import filter_new_rows
from lakemill.operators.joined_text import join_texts, join_texts_in_pages
from lakemill.operators.outbox import enqueue_new_messages
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Warehouse

REPORT_OUTBOX_TABLE = "outbox.usage_reports"

# Templates for the daily report's subject, body heading and detail lines.
SUBJECT_TEMPLATE = "Daily Credit Usage Report - %s"
HEADING_TEMPLATE = "Credit Usage for %s:"
LINE_TEMPLATE = "%s: %s credits"

_LINE_SORT_COLUMNS = ("warehouse_name", "start_time", "credits_used")


def build_daily_reports(metering_df: DataFrame) -> DataFrame:
    """Build a subject and body per day, with one line per metered interval, ordered by warehouse and time.

    The body is a single string, which scales to millions of intervals per day. Beyond that, use ``build_report_pages``.
    """
    daily_df = join_texts(
        _build_report_lines(metering_df),
        ["report_date"],
        _LINE_SORT_COLUMNS,
        "lines",
        "\n",
    )
    return daily_df.select("report_date", *_build_report_columns())


def build_report_pages(metering_df: DataFrame, lines_per_page: int) -> DataFrame:
    """Paginate the lines of ``build_daily_reports`` so that no task has to hold a whole day."""
    lines_df = _build_report_lines(metering_df)
    pages_df = join_texts_in_pages(
        lines_df,
        ["report_date"],
        _LINE_SORT_COLUMNS,
        "lines",
        "\n",
        page_size=lines_per_page,
    )
    return pages_df.select("report_date", "page_no", *_build_report_columns())


def post_daily_reports(
    warehouse: Warehouse, metering_df: DataFrame, day: date | None = None
) -> int:
    """Enqueue reports not yet in the outbox for ``day`` (all days by default) and return the number enqueued."""
    if day is not None:
        day_start, day_end = (
            timestamp_literal(datetime.combine(day, bound))
            for bound in (time.min, time.max)
        )
        metering_df = metering_df.filter(
            F.col("start_time").between(day_start, day_end)
        )
    with warehouse.draft() as txn:
        dated_df = metering_df.withColumn("report_date", F.to_date("start_time"))
        unreported_df = filter_new_rows(
            txn, REPORT_OUTBOX_TABLE, dated_df, ["report_date"]
        )
        return enqueue_new_messages(
            txn,
            REPORT_OUTBOX_TABLE,
            build_daily_reports(unreported_df),
            ["report_date"],
        )


def aggregate_credits_and_queries(
    metering_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Aggregate credits and query metrics per warehouse and day, including those present in only one input.

    Aggregating the union of both tables avoids two separate aggregations and a full outer join.
    """
    activity_df = union_all([metering_df, history_df.withColumn("ran", F.lit(True))])
    credits = F.sum("credits_used")
    query_count = F.count("ran")
    return (
        activity_df.filter("warehouse_name IS NOT NULL")
        .groupBy("warehouse_name", F.to_date("start_time").alias("usage_date"))
        .agg(
            credits.cast("decimal(38,9)").alias("credits"),
            query_count.alias("queries"),
            F.count_if(F.col("execution_status") == "FAIL").alias("failed_queries"),
            F.sum("total_elapsed_time").alias("elapsed_ms"),
            F.try_divide(credits.cast("double"), query_count).alias(
                "credits_per_query"
            ),
        )
    )


def get_active_hours(*history_dfs: DataFrame) -> DataFrame:
    """Return the distinct (warehouse, start hour) pairs across the given history tables."""
    hour = start_of_hour(F.col("start_time")).alias("active_hour")
    return union_all(df.select("warehouse_name", hour) for df in history_dfs).distinct()


def _build_report_lines(metering_df: DataFrame) -> DataFrame:
    """Format one line per interval. A null name or credit value gives a null line, so its day still gets a report."""
    is_complete = F.isnotnull("warehouse_name") & F.isnotnull("credits_used")
    line = F.format_string(
        LINE_TEMPLATE, "warehouse_name", format_decimal(F.col("credits_used"), 2)
    )
    report_date = F.to_date("start_time").alias("report_date")
    return metering_df.select(
        report_date, *_LINE_SORT_COLUMNS, F.when(is_complete, line).alias("lines")
    )


def _build_report_columns() -> list[Column]:
    day = F.col("report_date").cast("string")
    line_count = F.col("items")
    body = F.concat_ws(
        "\n",
        F.format_string(HEADING_TEMPLATE, day),
        F.when(line_count > 0, F.col("lines")),
    )
    return [
        F.format_string(SUBJECT_TEMPLATE, day).alias("subject"),
        body.alias("body"),
        line_count.alias("line_count"),
    ]
