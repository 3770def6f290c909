"""Row-by-row reference models for device metrics and usage spikes."""

import calendar
import math
import re
from datetime import timedelta
from fractions import Fraction

from tests.models.values import (
    NUMERIC_PATTERN,
    at,
    enumerate_array,
    group_rows,
    parse_json,
    round_half_up,
    text,
    to_date,
)

LIMITS = {"temperature": 90.0, "humidity": 80.0}
HOUR = timedelta(hours=1)


def metrics(events):
    rows = []
    for event in events:
        payload = parse_json(event["event_data"])
        for position, metric in enumerate_array(at(payload, "metrics")):
            raw_value = text(at(metric, "value")) or ""
            value = (
                float(raw_value)
                if re.fullmatch(NUMERIC_PATTERN, raw_value)
                else math.nan
            )
            rows.append(
                {
                    "event_id": event["event_id"],
                    "metric_pos": position,
                    "device_id": text(at(payload, "device_id")),
                    "metric_name": text(at(metric, "name")),
                    "metric_value": value if math.isfinite(value) else None,
                    "processing_date": to_date(
                        (text(at(payload, "timestamp")) or "")[:10]
                    ),
                }
            )
    return rows


def recent_metrics(events, now):
    cutoff = now - timedelta(days=2)
    return metrics(
        event
        for event in events
        if event["ingestion_time"] and event["ingestion_time"] >= cutoff
    )


def is_alert(metric):
    return metric["metric_value"] is not None and metric["metric_value"] > LIMITS.get(
        metric["metric_name"], math.inf
    )


def month_before(timestamp):
    month_end = timestamp.replace(day=1) - timedelta(days=1)
    return month_end.replace(
        day=min(timestamp.day, calendar.monthrange(month_end.year, month_end.month)[1])
    )


def usage_by_warehouse(metering):
    billed_rows = [
        row
        for row in metering
        if row["warehouse_name"] is not None and row["credits_used"] is not None
    ]
    return {
        name: [
            (row["start_time"], row["end_time"], row["credits_used"]) for row in rows
        ]
        for (name,), rows in group_rows(billed_rows, "warehouse_name").items()
    }


def exact_spikes(usage, now):
    """Yield (warehouse name, recent total, baseline mean, percent increase) for each usage spike."""
    a_month_ago = month_before(now)
    two_hours_ago = now - 2 * HOUR
    an_hour_ago = now - HOUR
    for name, intervals in usage.items():
        recent = [
            credits
            for start, end, credits in intervals
            if start >= two_hours_ago and end <= now
        ]
        baseline = [
            credits
            for start, _, credits in intervals
            if a_month_ago <= start < an_hour_ago
        ]
        if recent and baseline:
            total = Fraction(sum(recent))
            mean = Fraction(sum(baseline)) / len(baseline)
            if total > mean * Fraction(3, 2):
                yield name, total, mean, (
                    round_half_up((total / mean - 1) * 100, 2) if mean else None
                )


def spikes(usage, now):
    return [
        {
            "warehouse_name": name,
            "last_hour_credits": float(total),
            "avg_monthly_credits": float(mean),
            "credit_diff": float(total - mean),
            "percent_increase": None if percent is None else float(percent),
        }
        for name, total, mean, percent in exact_spikes(usage, now)
    ]


def hourly_spikes(metering):
    """Return the spikes detected by hourly checks around each warehouse's metering intervals."""
    results = []
    for name, intervals in usage_by_warehouse(metering).items():
        hours = {
            bound.replace(minute=2, second=0, microsecond=0)
            for interval in intervals
            for bound in interval[:2]
        }
        check_times = {
            hour + offset * HOUR for hour in hours for offset in range(-3, 4)
        }
        results += [
            spike | {"checked_at": ts}
            for ts in check_times
            for spike in spikes({name: intervals}, ts)
        ]
    return results
