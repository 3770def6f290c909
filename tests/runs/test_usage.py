import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakemill.plans.usage import alerts, costs, queries
from tests.helpers import (
    assert_same_rows,
    assert_surrogate_keys,
    table,
    collect_tuples,
    values,
)
from tests.models import monitoring as model
from tests.models.values import round_half_up

CHECK_TIMES = [datetime(2025, 9, 8, 11, 2), datetime(2025, 9, 8, 12, 2)]


@pytest.fixture
def usage(data_dir):
    return model.usage_by_warehouse(table(data_dir, "warehouse_metering"))


def test_repeated_check_does_not_duplicate_alerts(spark, data_dir, usage, warehouse):
    for _ in range(2):
        assert_same_rows(
            queries.usage_spikes(spark, data_dir, warehouse=warehouse),
            model.spikes(usage, CHECK_TIMES[1]),
        )
    assert set(values(warehouse.read(alerts.ALERTS_TABLE), "alert_sent")) == {False}


def test_alerts_are_written_to_outbox_exactly_once(spark, data_dir, usage, warehouse):
    expected = [
        {
            "checked_at": checked_at,
            "warehouse_name": name,
            "dispatch_no": dispatch_no,
            "message": f"🚨 *Warehouse Spike Detected:* *Warehouse*: {name}, *Last Hour Credits*: {round_half_up(total, 4)}, "
            f"*1 Month Avg Hourly Credit,*: {round_half_up(mean, 4)}, *Difference*: {round_half_up(total - mean, 4)}, "
            f"*Percent Increase*: {'n/a' if percent is None else percent}%",
        }
        for dispatch_no, checked_at in enumerate(CHECK_TIMES, 1)
        for name, total, mean, percent in model.exact_spikes(usage, checked_at)
    ]
    outbox_df = queries.alert_outbox(spark, data_dir, warehouse=warehouse)
    assert_same_rows(outbox_df, expected, ignoring=["alert_id"])
    assert_surrogate_keys(values(outbox_df, "alert_id"))
    sent_alerts = [(alert_id, True) for alert_id in values(outbox_df, "alert_id")]
    assert (
        collect_tuples(warehouse.read(alerts.ALERTS_TABLE), "alert_id", "alert_sent")
        == sent_alerts
    )
    for message, payload in collect_tuples(
        warehouse.read(alerts.OUTBOX_TABLE), "message", "payload"
    ):
        assert json.loads(payload) == {"text": message}


def test_notifies_once_and_only_when_daily_cost_exceeds_limit(
    spark, awkward_dir, warehouse
):
    assert queries.daily_cost_alert(
        spark, awkward_dir, limit=Decimal(10_000), warehouse=warehouse
    ).isEmpty()
    assert not warehouse.snapshot().exists(costs.NOTICES_TABLE)
    for _ in range(2):
        assert (
            queries.daily_cost_alert(
                spark, awkward_dir, limit=Decimal(1), warehouse=warehouse
            ).count()
            == 2
        )
    assert values(warehouse.read(costs.NOTICES_TABLE), "body") == [
        "Daily warehouse usage cost has exceeded $1"
    ]


def test_each_day_is_reported_once(spark, awkward_dir, warehouse):
    day = date(2025, 9, 7)
    assert values(
        queries.daily_usage_report(spark, awkward_dir, day=day, warehouse=warehouse),
        "report_date",
    ) == [day]
    days = sorted(
        {row["start_time"].date() for row in table(awkward_dir, "warehouse_metering")}
    )
    assert (
        values(
            queries.daily_usage_report(spark, awkward_dir, warehouse=warehouse),
            "report_date",
        )
        == days
    )
