from collections import Counter
from datetime import datetime, timedelta

import pytest

from lakemill.plans.air_quality import queries
from tests.helpers import (
    assert_same_rows,
    assert_surrogate_keys,
    collect_rows,
    table,
    values,
)
from tests.models import air_quality as model
from tests.models.values import get_fully_loaded_files, non_null_values, md5

# These jobs have many steps, so test the sample and edge-case rows together in a single run.
pytestmark = pytest.mark.parametrize("data_dir", ["mixed"], indirect=True)


@pytest.fixture
def files(data_dir):
    return table(data_dir, "aqi_files")


def test_raw_load(spark, data_dir, files):
    rows = collect_rows(queries.aqi_raw_load(spark, data_dir))
    assert_same_rows(rows, model.raw(files), ignoring=["id", "document"])
    assert_surrogate_keys([row["id"] for row in rows])


def test_aborted_load_reports_all_rejects(spark, data_dir, files):
    assert_same_rows(queries.aqi_load_abort(spark, data_dir), model.find_rejects(files))


def test_load_once_skips_already_loaded_files(spark, data_dir, files):
    loaded_files = get_fully_loaded_files(
        table(data_dir, "copy_history"), "AQI_DB", "STAGING", "RAW_AQI_DATA"
    )
    doc_counts = Counter(non_null_values(model.raw(files), "stg_file_name"))
    expected = []
    for file in files:
        name = file["file_name"]
        action = (
            "skipped"
            if (name, md5(file)) in loaded_files
            else "changed" if name in dict(loaded_files) else "new"
        )
        counts = {
            "documents_loaded": doc_counts[name] * (action != "skipped"),
            "documents_if_forced": doc_counts[name],
        }
        expected.append({"file_name": name, "action": action, **counts})
    assert_same_rows(queries.aqi_load_once(spark, data_dir), expected)


def test_only_files_without_rejects_are_removable(spark, data_dir, files):
    valid_files = set(non_null_values(files, "file_name")) - set(
        non_null_values(model.find_rejects(files), "stg_file_name")
    )
    assert values(queries.aqi_removable_files(spark, data_dir), "file_name") == sorted(
        valid_files
    )


def test_file_ranks(spark, data_dir, files):
    assert_same_rows(
        queries.aqi_file_ranks(spark, data_dir),
        model.rank_snapshots(files),
        ignoring=["document"],
    )


def test_clean(spark, data_dir, files):
    assert_same_rows(queries.aqi_clean(spark, data_dir), model.clean(files))


def test_wide(spark, data_dir, files):
    assert_same_rows(queries.aqi_wide(spark, data_dir), model.pivot_readings(files))


def test_incremental_refresh_matches_full_rebuild_at_each_cutoff(
    spark, data_dir, files
):
    expected = [
        state | {"round_no": round_no}
        for round_no, cutoff in enumerate(
            [datetime(2025, 8, 10), datetime(2025, 8, 25), datetime.max], 1
        )
        for state in model.snapshot_states(
            [file for file in files if file["last_modified"] < cutoff]
        )
    ]
    assert_same_rows(queries.aqi_incremental_refresh(spark, data_dir), expected)


def test_refresh_matches_full_rebuild_after_delete_and_update(spark, data_dir, files):
    def apply_delete(rows):
        return [row for row in rows if row["json_version"] != "3.2.4"]

    def apply_delete_and_update(rows):
        flagged_rows = (
            (row, row["stg_file_load_ts"] < datetime(2025, 8, 10))
            for row in apply_delete(rows)
        )
        row_offsets = (
            (row, timedelta(hours=5.5 * is_early)) for row, is_early in flagged_rows
        )
        return [
            row | {"index_record_ts": row["index_record_ts"] - offset}
            for row, offset in row_offsets
        ]

    states = {
        1: model.pivot_readings(files, apply_delete),
        2: model.pivot_readings(files, apply_delete_and_update),
    }
    expected = [
        row | {"change_no": change_no}
        for change_no, rows in states.items()
        for row in rows
    ]
    assert_same_rows(queries.refresh_after_changes(spark, data_dir), expected)


def test_daily_rollup(spark, data_dir, files):
    assert_same_rows(
        queries.aqi_daily_rollup(spark, data_dir), model.daily_rollup(files)
    )
