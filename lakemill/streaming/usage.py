"""Streaming cost tracking and spike detection over metering data. Late-arriving rows are never dropped."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from lakemill.operators.changes import upsert
from lakemill.plans.usage.costs import Budget, daily_costs
from lakemill.plans.usage.spikes import SPIKE_FACTOR, hourly_usage, detect_hourly_spikes
from lakemill.sources.scratch import materialize
from lakemill.sources.warehouse import Transaction, Warehouse
from lakemill.streaming.runner import run_available_now

DAILY_COSTS_TABLE = "report.daily_costs"
HOURLY_USAGE_TABLE = "clean.hourly_usage"
HOURLY_SPIKES_TABLE = "ops.hourly_spikes"

_DATE_COLUMN = "check_date"
_MAX_DAYS_IN_MONTH = 31


def track_daily_costs(
    metering_df: DataFrame, warehouse: Warehouse, budget: Budget = Budget()
) -> None:
    """Upsert the cost of each calendar day. The stream's state is one sum per day, so it needs no watermark."""

    def process_batch(txn: Transaction, updated_costs_df: DataFrame) -> None:
        upsert(
            txn,
            DAILY_COSTS_TABLE,
            materialize(updated_costs_df, "days"),
            ["usage_date"],
        )

    run_available_now(
        daily_costs(metering_df, budget),
        warehouse,
        "daily_costs",
        process_batch,
        mode="update",
        state_partitions=4,
    )


def track_spikes(
    metering_df: DataFrame, warehouse: Warehouse, factor: Decimal = SPIKE_FACTOR
) -> None:
    """Incrementally update the hourly spike alerts. A late row may add, update or retract earlier alerts.

    Each micro-batch is aggregated into hourly sums and appended to a table, so metering rows are never re-read.
    A row affects the checks for one month after it, so only those date partitions are recomputed, and only for
    the warehouses in the batch. Each check uses a one-month lookback over the hourly sums.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(HOURLY_USAGE_TABLE, hourly_usage(batch_df), _DATE_COLUMN)
        new_usage_df = txn.last_written(HOURLY_USAGE_TABLE)
        affected_days = _get_days_within_month(
            (day for (day,) in new_usage_df.select(_DATE_COLUMN).distinct().collect()),
            direction=1,
        )
        warehouses_df = new_usage_df.select("warehouse_name").distinct()

        usage_df = txn.read(
            HOURLY_USAGE_TABLE,
            partitions=_get_days_within_month(affected_days, direction=-1),
        )
        spikes_df = detect_hourly_spikes(
            usage_df.join(warehouses_df, "warehouse_name", "left_semi"),
            affected_days,
            factor,
        )
        if txn.exists(HOURLY_SPIKES_TABLE):
            unchanged_df = txn.read(HOURLY_SPIKES_TABLE, partitions=affected_days).join(
                warehouses_df, "warehouse_name", "left_anti"
            )
            spikes_df = spikes_df.unionByName(unchanged_df)
        txn.replace_partitions(
            HOURLY_SPIKES_TABLE, spikes_df, _DATE_COLUMN, also=affected_days
        )

    run_available_now(metering_df, warehouse, "hourly_spikes", process_batch)


def _get_days_within_month(days: Iterable[date], direction: int) -> list[date]:
    day_offsets = range(_MAX_DAYS_IN_MONTH + 1)
    return sorted(
        {
            day + timedelta(days=direction * offset)
            for day in days
            for offset in day_offsets
        }
    )
