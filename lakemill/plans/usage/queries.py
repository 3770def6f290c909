"""Predefined queries over a directory containing the ``warehouse_metering`` table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.times import timestamp_literal
from lakemill.plans.defaults import AS_OF
from lakemill.plans.usage import alerts, reports
from lakemill.plans.usage.costs import Budget, check_trailing_day
from lakemill.plans.usage.spikes import CHECK_MINUTE, MEASURES, SPIKE_FACTOR
from lakemill.sources.tables import read_table
from lakemill.sources.warehouse import Warehouse

METERING_TABLE = "warehouse_metering"
LATEST_CHECK = AS_OF.replace(minute=CHECK_MINUTE)


def usage_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LATEST_CHECK,
    factor: Decimal = SPIKE_FACTOR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record an alert for each warehouse whose recent credits exceed ``factor`` times its monthly mean."""
    warehouse = warehouse or Warehouse.temporary(spark)
    alerts.record_spikes(
        warehouse,
        read_table(spark, data_dir, METERING_TABLE),
        now,
        RunContext(),
        factor,
    )
    current_alerts_df = warehouse.read(alerts.ALERTS_TABLE).filter(
        F.col("checked_at") == timestamp_literal(now)
    )
    return current_alerts_df.select("warehouse_name", *MEASURES)


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[datetime] = (LATEST_CHECK - timedelta(hours=1), LATEST_CHECK),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Detect spikes and dispatch alerts at each check time, run a final dispatch, and return the outbox."""
    warehouse = warehouse or Warehouse.temporary(spark)
    metering_df = read_table(spark, data_dir, METERING_TABLE)
    for checked_at in checks:
        alerts.record_spikes(warehouse, metering_df, checked_at, RunContext())
        alerts.dispatch_alerts(warehouse)
    alerts.dispatch_alerts(warehouse)
    return warehouse.read(alerts.OUTBOX_TABLE).drop("payload")


def daily_cost_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    price: Decimal = Budget.price,
    limit: Decimal = Budget.limit,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find calendar days that exceeded the cost limit in the last 24 hours and enqueue a notification if any did."""
    metering_df = read_table(spark, data_dir, METERING_TABLE)
    return check_trailing_day(
        warehouse or Warehouse.temporary(spark), metering_df, now, Budget(price, limit)
    )


def daily_usage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Enqueue the credit usage report for ``day`` (all days by default) and return the report outbox."""
    warehouse = warehouse or Warehouse.temporary(spark)
    reports.post_daily_reports(
        warehouse, read_table(spark, data_dir, METERING_TABLE), day
    )
    return warehouse.read(reports.REPORT_OUTBOX_TABLE)


def daily_usage_pages(
    spark: SparkSession, data_dir: str, *, lines_per_page: int = 100
) -> DataFrame:
    """Build paginated daily credit usage reports, for days with too many lines for one message."""
    return reports.build_report_pages(
        read_table(spark, data_dir, METERING_TABLE), lines_per_page
    )


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's daily credits with its query activity to find costly, idle and unmetered days."""
    history_df = read_table(spark, data_dir, "query_history")
    return reports.aggregate_credits_and_queries(
        read_table(spark, data_dir, METERING_TABLE), history_df
    )


def active_hours_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hour in which a warehouse was metered or ran a query."""
    return reports.get_active_hours(
        read_table(spark, data_dir, METERING_TABLE),
        read_table(spark, data_dir, "query_history"),
    )
