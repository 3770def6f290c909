"""Spike alert recording and exactly-once dispatch to the chat outbox."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.text import format_decimal
from lakemill.functions.times import timestamp_literal
from lakemill.operators.changes import filter_new_rows, upsert
from lakemill.operators.keys import with_surrogate_keys
from lakemill.operators.outbox import enqueue_new_messages, with_chat_payload
from lakemill.plans.usage.spikes import SPIKE_FACTOR, detect_spikes_at
from lakemill.sources.warehouse import Warehouse

ALERTS_TABLE = "ops.usage_spike_alerts"
OUTBOX_TABLE = "outbox.chat"

# Alert message template. The placeholders are the warehouse name and its four measures.
MESSAGE_TEMPLATE = (
    "🚨 *Warehouse Spike Detected:* *Warehouse*: %s, *Last Hour Credits*: %s, "
    "*1 Month Avg Hourly Credit,*: %s, *Difference*: %s, *Percent Increase*: %s%%"
)

_DISPATCH_OFFSET_KEY = f"{OUTBOX_TABLE} dispatches"


def record_spikes(
    warehouse: Warehouse,
    metering_df: DataFrame,
    checked_at: datetime,
    run: RunContext,
    factor: Decimal = SPIKE_FACTOR,
) -> None:
    """Append an unsent alert for each warehouse that spikes at ``checked_at``. Reruns are idempotent."""
    spikes_df = detect_spikes_at(metering_df, checked_at, factor).select(
        timestamp_literal(checked_at).alias("checked_at"),
        "*",
        run.timestamp.alias("inserted_at"),
        F.lit(False).alias("alert_sent"),
    )
    with warehouse.draft() as txn:
        new_alerts_df = filter_new_rows(
            txn, ALERTS_TABLE, spikes_df, ["checked_at", "warehouse_name"]
        )
        txn.append(
            ALERTS_TABLE,
            with_surrogate_keys(txn, ALERTS_TABLE, new_alerts_df, "alert_id"),
        )


def dispatch_alerts(warehouse: Warehouse) -> int:
    """Enqueue a message for every unsent alert, mark those alerts as sent, and return the number enqueued.

    Messages and sent flags are committed atomically, so an interruption cannot duplicate or lose an alert.
    """
    with warehouse.draft() as txn:
        txn.marks[_DISPATCH_OFFSET_KEY] = dispatch_no = (
            txn.marks.get(_DISPATCH_OFFSET_KEY, 0) + 1
        )
        unsent_df = txn.read(ALERTS_TABLE).filter("NOT alert_sent")
        if txn.exists(OUTBOX_TABLE) and unsent_df.isEmpty():
            return 0
        messages_df = unsent_df.select(
            "alert_id",
            "checked_at",
            "warehouse_name",
            F.lit(dispatch_no).alias("dispatch_no"),
            _format_message(),
        )
        enqueued_count = enqueue_new_messages(
            txn, OUTBOX_TABLE, with_chat_payload(messages_df), ["alert_id"]
        )
        upsert(
            txn,
            ALERTS_TABLE,
            unsent_df.withColumn("alert_sent", F.lit(True)),
            ["alert_id"],
        )
    return enqueued_count


def _format_message() -> Column:
    credits = (
        format_decimal(F.col(name), 4)
        for name in ("last_hour_credits", "avg_monthly_credits", "credit_diff")
    )
    percent = F.coalesce(format_decimal(F.col("percent_increase"), 2), F.lit("n/a"))
    return F.format_string(MESSAGE_TEMPLATE, "warehouse_name", *credits, percent).alias(
        "message"
    )
