"""Spike detection for warehouses whose recent credit usage far exceeds their baseline.

At each check, recent credits are summed over completed intervals that started in the last two hours. The baseline
is the mean per interval over the trailing calendar month, excluding the last hour. The two windows may overlap.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.functions.numbers import divide_and_round
from lakemill.functions.times import hours_since_epoch, shift, timestamp_literal

METERING_SCHEMA = "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, credits_used decimal(18,9)"
MEASURES = (
    "last_hour_credits",
    "avg_monthly_credits",
    "credit_diff",
    "percent_increase",
)

# Spike threshold as a multiple of the baseline, the two window bounds, and the minute of the hourly check.
SPIKE_FACTOR = Decimal("1.5")
RECENT_HOURS = 2
BASELINE_GAP_HOURS = 1
CHECK_MINUTE = 2

# Epoch for ``check_no``, the sequence number of an hourly check.
_FIRST_CHECK = datetime(1970, 1, 1, 0, CHECK_MINUTE)

_TOTAL_COLUMN_TYPES = {
    "recent": "decimal(27,9)",
    "credits": "decimal(27,9)",
    "intervals": "bigint",
}
_UNITS_PER_CREDIT = 10**9


def detect_spikes_at(
    metering_df: DataFrame, now: datetime, factor: Decimal = SPIKE_FACTOR
) -> DataFrame:
    """Return the warehouses with a usage spike at ``now``, using a single scan of the last month."""
    checked_at = timestamp_literal(now)
    start = F.col("start_time")
    credits = F.col("credits_used")
    recent = F.when(
        (start >= shift(checked_at, -RECENT_HOURS, "HOUR"))
        & (F.col("end_time") <= checked_at),
        credits,
    )
    baseline = F.when(start < shift(checked_at, -BASELINE_GAP_HOURS, "HOUR"), credits)
    last_month_df = _filter_billed(metering_df).filter(
        start >= shift(checked_at, -1, "MONTH")
    )
    totals_df = last_month_df.groupBy("warehouse_name").agg(
        F.sum(recent).alias("recent"),
        F.sum(baseline).alias("credits"),
        F.count(baseline).alias("intervals"),
    )
    return _filter_spikes(totals_df, factor)


def hourly_usage(metering_df: DataFrame) -> DataFrame:
    """Pre-aggregate usage for the hourly checks by warehouse and ``check_no``. Results are additive across batches.

    ``recent`` holds the recent credits at the check. ``credits`` and ``intervals`` cover the intervals that start
    between this check and the next, which enter and leave the baseline window together.
    """
    start, end = (
        shift(F.col(column), -CHECK_MINUTE, "MINUTE")
        for column in ("start_time", "end_time")
    )
    # "own" is the last check at or before an interval's start; "ended" is the first at or after its end.
    check_bounds = {
        "own": hours_since_epoch(start),
        "ended": hours_since_epoch(shift(end, -1, "MICROSECOND")) + 1,
    }
    intervals_df = _filter_billed(metering_df).withColumns(check_bounds)
    check_no = F.col("check_no")
    start_check_no = F.col("own")
    credits = F.col("credits_used")
    return (
        intervals_df.withColumn(
            "check_no",
            F.explode(
                F.sequence(
                    F.least(start_check_no, "ended"), start_check_no + RECENT_HOURS
                )
            ),
        )
        .groupBy("warehouse_name", "check_no")
        .agg(
            F.sum(F.when(check_no >= F.col("ended"), credits)).alias("recent"),
            F.sum(F.when(check_no == start_check_no, credits)).alias("credits"),
            F.count_if(check_no == start_check_no).alias("intervals"),
            F.date_from_unix_date(F.floor(check_no / 24).cast("int")).alias(
                "check_date"
            ),
        )
    )


def detect_hourly_spikes(
    usage_df: DataFrame, days: Collection[date], factor: Decimal = SPIKE_FACTOR
) -> DataFrame:
    """Compute the ``detect_spikes_at`` result for each hourly check on ``days`` from ``hourly_usage`` batches.

    The baseline is the difference of two running totals, so the cost does not grow with the length of the month.
    Each window partition holds one row per hour, regardless of how many intervals the warehouse has.
    """
    hourly_df = (
        usage_df.repartition("warehouse_name")
        .groupBy("check_date", "check_no", "warehouse_name")
        .agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in _TOTAL_COLUMN_TYPES.items()
            )
        )
    )
    day = F.col("check_date")
    window = Window.partitionBy("warehouse_name").orderBy("check_no")
    month_length = F.datediff(day, F.add_months(day, -1))
    month_lengths = sorted(set(map(_days_since_last_month, days)))

    def sum_baseline(name: str) -> Column:
        def sum_older_than(age_hours: int) -> Column:
            return F.sum(name).over(
                window.rangeBetween(Window.unboundedPreceding, -age_hours - 1)
            )

        expired_totals = (
            F.when(month_length == length, sum_older_than(24 * length))
            for length in month_lengths
        )
        return sum_older_than(BASELINE_GAP_HOURS) - F.coalesce(
            *expired_totals, F.lit(0)
        )

    checks_df = hourly_df.withColumns(
        {name: sum_baseline(name) for name in ("credits", "intervals")}
    ).filter(day.isin(list(days)))
    checked_at = shift(
        timestamp_literal(_FIRST_CHECK), F.col("check_no"), "HOUR"
    ).alias("checked_at")
    return _filter_spikes(checks_df, factor).select(
        checked_at, "warehouse_name", *MEASURES, day
    )


def _filter_billed(metering_df: DataFrame) -> DataFrame:
    return metering_df.filter("warehouse_name IS NOT NULL AND credits_used IS NOT NULL")


def _days_since_last_month(day: date) -> int:
    """Return the number of days since the same day of the previous month, clamped to that month's last day."""
    return max(day.day, (day.replace(day=1) - timedelta(days=1)).day)


def _filter_spikes(totals_df: DataFrame, factor: Decimal) -> DataFrame:
    """Filter to spikes and compute their ``MEASURES``. The threshold check uses integer arithmetic without division."""
    recent, credits = (
        (F.col(name) * _UNITS_PER_CREDIT).cast("decimal(38,0)")
        for name in ("recent", "credits")
    )
    intervals = F.col("intervals")
    numerator, denominator = Decimal(str(factor)).as_integer_ratio()
    excess = recent * intervals - credits
    mean_divisor = intervals * float(_UNITS_PER_CREDIT)
    return totals_df.filter(
        (intervals > 0) & (recent * intervals * denominator > credits * numerator)
    ).select(
        *totals_df.drop(*_TOTAL_COLUMN_TYPES).columns,
        F.col("recent").cast("double").alias("last_hour_credits"),
        F.try_divide(credits.cast("double"), mean_divisor).alias("avg_monthly_credits"),
        F.try_divide(excess.cast("double"), mean_divisor).alias("credit_diff"),
        divide_and_round(excess * 100, credits, 2)
        .cast("double")
        .alias("percent_increase"),
    )
