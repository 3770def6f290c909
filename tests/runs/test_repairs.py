import json
import re
from collections import Counter
from datetime import date

import pytest

from lakemill.plans.repairs import queries
from tests.helpers import assert_same_rows, table, collect_tuples
from tests.models import feeds
from tests.models.values import group_rows, non_null_values, select_columns


@pytest.fixture
def log(data_dir):
    return table(data_dir, "repair_runs")


def get_request_key(row):
    return row["customer_code"], row["run_month"]


def count_repairs(data_dir, plate_pattern="(?s).*"):
    repairs = feeds.good(table(data_dir, "feed_files"), "repairs")
    request_keys = (
        get_request_key(row)
        for row in repairs
        if re.fullmatch(plate_pattern, row["car"] or "")
    )
    return Counter(key for key in request_keys if None not in key)


def count_valid_repairs(data_dir):
    return count_repairs(data_dir, "[A-Za-z]{3}[0-9]{5}")


def test_counts_for_requested_customers(spark, data_dir, log):
    total_counts = count_repairs(data_dir)
    valid_counts = count_valid_repairs(data_dir)
    request_keys = sorted(
        {
            (customer, date(2025, 8, 1))
            for customer in non_null_values(log, "customer_code")
        }
    )
    expected = [(*key, total_counts[key], valid_counts[key]) for key in request_keys]
    assert collect_tuples(queries.repair_counts(spark, data_dir)) == expected


def test_log_update_is_idempotent(spark, data_dir, log, warehouse):
    valid_counts = count_valid_repairs(data_dir)
    unchanged_columns = (
        "event_log_id",
        "category",
        "customer_code",
        "run_month",
        "created_at",
    )
    expected = [
        select_columns(row, *unchanged_columns)
        | {"total_records": valid_counts[get_request_key(row)]}
        for row in log
    ]
    for _ in range(2):
        assert_same_rows(
            queries.repair_log_update(spark, data_dir, warehouse=warehouse), expected
        )


def test_result_documents(spark, data_dir, log):
    counts, expected = count_repairs(data_dir), []
    sorted_log = sorted(log, key=lambda row: (row["created_at"], row["event_log_id"]))
    for (session_id,), rows in group_rows(sorted_log, "parent_session_id").items():
        keys = ["3.customer_code", "4.run_month", "5.total_assets"]
        pairs_per_row = [
            zip(keys, [*get_request_key(row), counts[get_request_key(row)]])
            for row in rows
        ]
        results = [
            {key: value for key, value in pairs if value is not None}
            for pairs in pairs_per_row
        ]
        results_json = json.dumps(
            results, separators=(",", ":"), ensure_ascii=False, default=str
        )
        if session_id is not None:
            expected.append(
                (
                    session_id,
                    len(rows),
                    sum(non_null_values(results, "5.total_assets")),
                    results_json,
                )
            )
    assert collect_tuples(queries.repair_result_documents(spark, data_dir)) == sorted(
        expected
    )


def test_paginated_results_match_result_documents(spark, data_dir):
    expected = []
    for session_id, _, _, document in collect_tuples(
        queries.repair_result_documents(spark, data_dir)
    ):
        results = json.loads(document)
        pages = [results[start : start + 4] for start in range(0, len(results), 4)]
        for page_no, page in enumerate(pages, 1):
            expected.append(
                (
                    session_id,
                    page_no,
                    len(page),
                    sum(non_null_values(page, "5.total_assets")),
                    page,
                )
            )
    rows = collect_tuples(queries.repair_result_pages(spark, data_dir, page_size=4))
    assert [
        (*metadata, json.loads(page_json)) for *metadata, page_json in rows
    ] == expected
