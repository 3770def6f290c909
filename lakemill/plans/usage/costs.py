"""Daily credit costs and over-budget notifications."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.times import timestamp_literal
from lakemill.operators.outbox import enqueue_new_messages
from lakemill.sources.tables import create_literal_table
from lakemill.sources.warehouse import Warehouse

COSTLY_DAYS_TABLE = "ops.costly_days"
NOTICES_TABLE = "outbox.cost_notices"

# Notification subject and body template.
NOTICE_SUBJECT = "High Warehouse Usage Alert"
NOTICE_BODY = "Daily warehouse usage cost has exceeded ${limit}"


@dataclass(frozen=True)
class Budget:
    """The price per credit and the daily cost limit, in dollars."""

    price: Decimal = Decimal(4)
    limit: Decimal = Decimal(50)


def daily_costs(metering_df: DataFrame, budget: Budget) -> DataFrame:
    """Aggregate credits and cost per calendar day across all warehouses. Supports batch and streaming input."""
    credits = F.zeroifnull(F.sum("credits_used"))
    cost = credits * F.lit(budget.price)
    return metering_df.groupBy(F.to_date("start_time").alias("usage_date")).agg(
        credits.cast("decimal(38,9)").alias("credits"),
        cost.cast("decimal(38,9)").alias("daily_cost"),
        (cost > F.lit(budget.limit)).alias("over_limit"),
    )


def check_trailing_day(
    warehouse: Warehouse, metering_df: DataFrame, now: datetime, budget: Budget
) -> DataFrame:
    """Store and return the calendar days whose cost within the last 24 hours exceeds the limit.

    If there are any, enqueue a single notification for this check.
    """
    trailing_df = metering_df.filter(
        F.col("start_time") >= timestamp_literal(now - timedelta(days=1))
    )
    with warehouse.draft() as txn:
        txn.replace(
            COSTLY_DAYS_TABLE,
            daily_costs(trailing_df, budget).filter("over_limit").drop("over_limit"),
        )
        over_limit_df = txn.read(COSTLY_DAYS_TABLE)
        if not over_limit_df.isEmpty():
            notice_rows = [
                (now, NOTICE_SUBJECT, NOTICE_BODY.format(limit=budget.limit))
            ]
            schema = "checked_at timestamp_ntz, subject string, body string"
            enqueue_new_messages(
                txn,
                NOTICES_TABLE,
                create_literal_table(txn.spark, notice_rows, schema),
                ["checked_at"],
            )
    return over_limit_df
