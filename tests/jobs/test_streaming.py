"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import gzip
import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakemill.streaming import devices, scheduled
from tests.awkward_tables import snapshot
from tests.helpers import assert_same_rows, table, collect_tuples, values
from tests.models import air_quality, monitoring


@pytest.fixture
def data_dir(mixed_dir, scalable_plans_only):
    """Use the combined sample and edge-case dataset, since streaming tests take many steps."""
    return mixed_dir


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def deliver(spark, sample_dir, warehouse, landing):
    """Return a function that writes rows to one Parquet file in the landing directory and runs a stream."""

    def land_and_run(run_stream, name, rows, **options):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            landing / f"{len(list(landing.iterdir()))}.parquet",
        )
        return run_stream(spark, str(landing), warehouse=warehouse, **options)

    return land_and_run


@pytest.fixture
def in_any_order(deliver, data_dir):
    """Return a function that streams a table in random order over three runs and returns the final result."""

    def stream_shuffled(run_stream, name, **options):
        rows = random.Random(2).sample(
            table(data_dir, name), len(table(data_dir, name))
        )
        return [
            deliver(run_stream, name, rows[start::3], **options) for start in range(3)
        ][-1]

    return stream_shuffled


def test_raw_documents(in_any_order, data_dir, warehouse):
    files = table(data_dir, "aqi_files")
    raw_df = in_any_order(scheduled.stream_aqi_ingest, "aqi_files", packed=True)
    assert_same_rows(raw_df, air_quality.raw(files), ignoring=["document"])
    assert warehouse.read("raw.air_quality_quarantine").count() == len(
        air_quality.find_rejects(files)
    )


def test_latest_snapshots(in_any_order, data_dir):
    clean_df = in_any_order(
        scheduled.stream_aqi_latest_snapshot, "aqi_files", packed=True
    )
    assert_same_rows(clean_df, air_quality.clean(table(data_dir, "aqi_files")))


def test_metrics_and_alerts_are_consistent(in_any_order, data_dir, warehouse):
    events = table(data_dir, "device_events")
    metrics = [
        row | {"is_alert": monitoring.is_alert(row)}
        for row in monitoring.metrics(events)
    ]
    assert_same_rows(
        in_any_order(scheduled.stream_device_metrics, "device_events"), metrics
    )
    assert warehouse.read(devices.ALERTS_TABLE).count() == sum(
        row["is_alert"] for row in metrics
    )


def test_card_numbers_are_masked_in_materialized_view(
    in_any_order, data_dir, warehouse, tmp_path
):
    in_any_order(scheduled.stream_masked_view, "cardholders")
    files = (tmp_path / "warehouse").rglob("*.parquet")
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    masked_rows = [
        row | {"credit_card_number": "***PII FINANCE***"}
        for row in table(data_dir, "cardholders")
    ]
    assert_same_rows(stored_rows, masked_rows)


def test_daily_costs(in_any_order, data_dir):
    daily_credits = Counter()
    for row in table(data_dir, "warehouse_metering"):
        daily_credits[row["start_time"].date()] += row["credits_used"] or 0
    expected = [
        (day, total, total * 4, total * 4 > 50)
        for day, total in sorted(daily_credits.items())
    ]
    assert (
        collect_tuples(in_any_order(scheduled.stream_daily_cost, "warehouse_metering"))
        == expected
    )


def test_hourly_spikes(in_any_order, data_dir):
    expected = monitoring.hourly_spikes(table(data_dir, "warehouse_metering"))
    assert_same_rows(
        in_any_order(scheduled.stream_usage_spikes, "warehouse_metering"), expected
    )


def make_metering_row(name, start, credits):
    end = start + timedelta(hours=1)
    return {
        "warehouse_name": name,
        "start_time": start,
        "end_time": end,
        "credits_used": Decimal(credits),
    }


def test_late_row_retracts_alerts_only_for_its_warehouse(deliver):
    def ingest_and_get_alerts(*rows):
        return set(
            values(
                deliver(
                    scheduled.stream_usage_spikes, "warehouse_metering", list(rows)
                ),
                "warehouse_name",
            )
        )

    late_ts = datetime(2025, 7, 20, 10)
    baseline_ts = datetime(2025, 7, 20, 23)
    spike_ts = datetime(2025, 8, 20, 5)
    assert ingest_and_get_alerts(
        *(
            make_metering_row(name, start, credits)
            for name in "ab"
            for start, credits in [(baseline_ts, 1), (spike_ts, 9)]
        )
    ) == {"a", "b"}
    assert ingest_and_get_alerts(make_metering_row("a", late_ts, 100)) == {"b"}
    assert ingest_and_get_alerts(make_metering_row("b", late_ts, 100)) == set()


def test_replayed_batch_is_not_double_counted(deliver, tmp_path):
    def ingest_and_get_totals(credits):
        rows = [make_metering_row("a", datetime(2025, 8, 1), credits)]
        return values(
            deliver(scheduled.stream_daily_cost, "warehouse_metering", rows), "credits"
        )

    assert (ingest_and_get_totals(1), ingest_and_get_totals(2)) == ([1], [3])
    delete_last_commit(tmp_path)
    assert ingest_and_get_totals(4) == [7]


def test_replayed_batch_does_not_append_duplicates(deliver, sample_dir, tmp_path):
    events = table(sample_dir, "device_events")
    deliver(scheduled.stream_device_metrics, "device_events", events[:50])
    delete_last_commit(tmp_path)
    metrics_df = deliver(
        scheduled.stream_device_metrics, "device_events", events[50:60]
    )
    assert metrics_df.count() == len(monitoring.metrics(events[:60]))


def delete_last_commit(tmp_path):
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    last_commit = max(tmp_path.glob("warehouse/_streams/*/commits/[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_plain_files_are_ingested_once_regardless_of_age(spark, warehouse, landing):
    def ingest_and_list_files():
        raw_df = scheduled.stream_aqi_ingest(
            spark, str(landing), warehouse=warehouse, batch_bytes=1
        )
        return values(raw_df, "stg_file_name")

    content = json.dumps(snapshot("01-08-2025 12:00:00", {})).encode()
    (landing / "a.json").write_bytes(content)
    (landing / "b.json.gz").write_bytes(gzip.compress(content))
    assert ingest_and_list_files() == ingest_and_list_files() == ["a.json", "b.json.gz"]
    (landing / "old.json").write_bytes(content)
    os.utime(landing / "old.json", (1e9, 1e9))
    assert ingest_and_list_files() == ["a.json", "b.json.gz", "old.json"]


@pytest.mark.parametrize(
    "name",
    [
        "aqi_ingest",
        "aqi_latest_snapshot",
        "device_metrics",
        "daily_cost",
        "usage_spikes",
    ],
)
def test_empty_landing_directory_returns_empty_table(spark, warehouse, landing, name):
    assert getattr(scheduled, f"stream_{name}")(
        spark, str(landing), warehouse=warehouse
    ).isEmpty()


def write_odd_named_files(landing):
    """Write one regular and two hidden snapshot files, each for a different hour, plus an empty file."""
    (landing / "_late").mkdir()
    for hour, name in enumerate(["a.json", ".b.json", "_late/c.json"], 10):
        (landing / name).write_text(
            json.dumps(snapshot(f"01-08-2025 {hour}:00:00", {}))
        )
    (landing / "empty.json").touch()


def test_hidden_and_empty_files_are_processed_exactly_once(spark, warehouse, landing):
    write_odd_named_files(landing)
    raw_df = scheduled.stream_aqi_ingest(
        spark, str(landing), warehouse=warehouse, hidden=False
    )
    assert values(raw_df, "stg_file_name") == ["a.json"]
    for _ in range(2):
        raw_df = scheduled.stream_aqi_ingest(spark, str(landing), warehouse=warehouse)
        assert values(raw_df, "stg_file_name") == [".b.json", "_late/c.json", "a.json"]
        assert values(warehouse.read("raw.air_quality_quarantine"), "file_name") == [
            "empty.json"
        ]
        assert warehouse.read("raw.air_quality_load_history").count() == 4


def test_hidden_files_are_loaded_into_clean_table(spark, warehouse, landing):
    write_odd_named_files(landing)
    clean_df = scheduled.stream_aqi_latest_snapshot(
        spark, str(landing), warehouse=warehouse
    )
    assert values(clean_df, "index_record_ts") == [
        datetime(2025, 8, 1, hour) for hour in (10, 11, 12)
    ]
