from datetime import datetime
from statistics import fmean

import pytest

from lakemill.plans.devices import queries
from tests.helpers import (
    assert_approx_rows,
    assert_same_rows,
    assert_surrogate_keys,
    collect_rows,
    table,
    collect_tuples,
    values,
)
from tests.models import monitoring as model
from tests.models.values import group_rows, non_null_values, select_columns

NOW = datetime(2025, 9, 8, 12)
LATER = datetime(2025, 10, 1)


@pytest.fixture
def events(data_dir):
    return table(data_dir, "device_events")


def test_metrics(spark, data_dir, events):
    expected = [
        row | {"run_id": 1, "event_counts": '{"events":1}'}
        for row in model.recent_metrics(events, NOW)
    ]
    assert_same_rows(queries.device_metrics(spark, data_dir), expected)


def test_alerts(spark, data_dir, events):
    expected = [
        row
        | {
            "run_id": 1,
            "limit_value": model.LIMITS[row["metric_name"]],
            "message": "High metric value detected.",
        }
        for row in filter(model.is_alert, model.recent_metrics(events, NOW))
    ]
    assert_same_rows(
        queries.device_alerts(spark, data_dir), expected, ignoring=["processing_date"]
    )


def test_audit_trail_records_completed_and_failed_runs(
    spark, data_dir, events, warehouse
):
    metrics = model.recent_metrics(events, NOW)
    audit_df = queries.device_run_audit(spark, data_dir, warehouse=warehouse)
    assert collect_tuples(audit_df.drop("message")) == [
        (
            1,
            "COMPLETED",
            "device_events",
            2,
            NOW,
            len(metrics),
            sum(map(model.is_alert, metrics)),
        ),
        (1, "STARTED", "device_events", 2, NOW, None, None),
        (2, "FAILED", "device_events", 2, LATER, 0, 0),
        (2, "STARTED", "device_events", 2, LATER, None, None),
        (3, "FAILED", "no_such_table", 2, LATER, 0, 0),
        (3, "STARTED", "no_such_table", 2, LATER, None, None),
    ]
    assert all(values(audit_df, "message"))
    errors = collect_tuples(warehouse.read("ops.error_log"), "error_job", "error_type")
    assert [error_type for _, error_type in errors] == [
        "NO_DATA_EXCEPTION",
        "STATEMENT_OR_EXPRESSION_ERROR",
    ]
    assert warehouse.read("clean.device_metrics").count() == len(metrics)


def test_failed_jobs_are_logged_and_publish_nothing(spark, data_dir, warehouse):
    error_log_df = queries.job_error_log(spark, data_dir, warehouse=warehouse)
    no_data_error, parse_error = collect_tuples(error_log_df.drop("error_id"))
    assert no_data_error == (
        "future_events",
        "NO_DATA_EXCEPTION",
        -20001,
        "No Data in Table",
        "BATCH_USER",
        NOW,
    )
    assert parse_error[:2] == ("strict_parse", "STATEMENT_OR_EXPRESSION_ERROR")
    assert_surrogate_keys(values(error_log_df, "error_id"))
    assert set(warehouse.snapshot().tables) == {"ops.error_log", "clean.recent_events"}


def test_daily_summary(spark, data_dir, events):
    deduplicated = [
        duplicates[0]
        for duplicates in group_rows(events, "event_id", "event_data").values()
    ]
    group_keys = ("processing_date", "metric_name")
    expected = []
    for rows in group_rows(model.metrics(deduplicated), *group_keys).values():
        metric_values = non_null_values(rows, "metric_value")
        expected.append(
            {
                **select_columns(rows[0], *group_keys),
                "readings": len(rows),
                "min_value": min(metric_values, default=None),
                "max_value": max(metric_values, default=None),
                "mean_value": fmean(metric_values) if metric_values else None,
                "alerts": sum(map(model.is_alert, rows)),
                "devices": len(set(non_null_values(rows, "device_id"))),
            }
        )
    assert_approx_rows(
        collect_rows(queries.device_daily_summary(spark, data_dir)),
        expected,
        "devices",
        group_keys,
    )


def test_missing_source_logs_and_raises_but_empty_window_does_not_raise(
    spark, awkward_dir, warehouse
):
    with pytest.raises(RuntimeError, match="Run 1 failed"):
        queries.device_metrics(
            spark, awkward_dir, source_table="missing", warehouse=warehouse
        )
    assert values(warehouse.read("ops.device_run_audit"), "status") == [
        "FAILED",
        "STARTED",
    ]
    assert queries.device_alerts(
        spark, awkward_dir, now=datetime(2030, 1, 1), warehouse=warehouse
    ).isEmpty()
