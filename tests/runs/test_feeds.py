import json
import math
from collections import Counter
from datetime import date, datetime

import pytest

from lakemill.plans.feeds import backlog, queries
from tests.helpers import (
    assert_same_rows,
    assert_surrogate_keys,
    collect_rows,
    table,
    collect_tuples,
)
from tests.models import feeds as model
from tests.models.values import (
    at,
    group_rows,
    non_null_values,
    select_columns,
    to_scalar_text,
)


@pytest.fixture
def files(data_dir):
    return table(data_dir, "feed_files")


def test_control_table_load(spark, data_dir, files):
    history = table(data_dir, "copy_history")
    active_configs = [
        row for row in table(data_dir, "load_control") if row["is_active"]
    ]
    expected = [
        model.simulate_controlled_load(row, files, history) for row in active_configs
    ]
    assert_same_rows(queries.control_table_load(spark, data_dir), expected)


def test_repairs_load(spark, data_dir, files):
    assert_same_rows(
        queries.csv_load_repairs(spark, data_dir), model.good(files, "repairs")
    )


def test_rejected_records_across_all_feeds(spark, data_dir, files):
    assert_same_rows(
        queries.csv_load_rejects(spark, data_dir), model.find_rejects(files)
    )


def test_counts_valid_and_rejected_records_per_feed(spark, data_dir, files):
    valid_flags = {
        folder: [
            isinstance(result, dict)
            for *_, result in model.validate_files(files, folder)
        ]
        for folder in model.FEEDS
    }
    expected = [
        (folder, len(flags), sum(flags), flags.count(False))
        for folder, flags in valid_flags.items()
        if flags
    ]
    assert collect_tuples(queries.feed_record_counts(spark, data_dir)) == sorted(
        expected
    )


def test_length_policies(spark, data_dir, files):
    reject_policy_rows = [
        row | {"policy": "reject", "was_cut": False}
        for row in model.good(files, "machines")
    ]
    truncate_policy_rows = [
        row | {"policy": "truncate"}
        for row in model.good(files, "machines", truncate=True)
    ]
    assert_same_rows(
        queries.load_length_policy(spark, data_dir),
        reject_policy_rows + truncate_policy_rows,
    )


def test_json_keys_match_columns_by_name(spark, data_dir, files):
    sales = model.good(files, "product_sales")
    expected = [
        row | {"customer_email": to_scalar_text(at(row["customer_info"], "email"))}
        for row in sales
    ]
    assert_same_rows(
        queries.load_match_by_name(spark, data_dir),
        expected,
        ignoring=["customer_info"],
    )


def test_secure_extract(spark, data_dir, files):
    expected = [
        select_columns(row, "product_id", "sales_date", "sales_amount")
        | {"customer_name": to_scalar_text(at(row["customer_info"], "name"))}
        for row in model.good(files, "product_sales")
    ]
    assert_same_rows(queries.secure_sales_extract(spark, data_dir), expected)
    assert_same_rows(spark.sql("SELECT * FROM secure_sales"), expected)


def test_load_batches_respect_size_limit(spark, data_dir, files, warehouse):
    sorted_files = sorted(
        files, key=lambda file: (file["last_modified"], file["file_name"])
    )
    sizes = [len(file["content"].encode()) for file in sorted_files]
    batch_ids = model.greedy_batches(
        sizes, min(100_000_000, math.ceil(sum(sizes) / 10))
    )
    batch_bytes = Counter()
    for batch_id, size in zip(batch_ids, sizes):
        batch_bytes[batch_id] += size
    expected = [
        (file["file_name"], size, batch_id, batch_bytes[batch_id])
        for file, size, batch_id in zip(sorted_files, sizes, batch_ids)
    ]
    assert collect_tuples(
        queries.load_size_limit(spark, data_dir, warehouse=warehouse)
    ) == sorted(expected)
    expected_lines = sorted(
        (*location.values(), line) for location, line in model.lines(files)
    )
    assert (
        collect_tuples(
            warehouse.read(backlog.RAW_LINES), "file_name", "line_no", "line"
        )
        == expected_lines
    )


@pytest.mark.parametrize(
    "run", [queries.purchases_all_or_nothing, queries.purchases_until_error]
)
def test_purchases(spark, data_dir, files, run):
    expected = [
        location
        | {"item_pos": position, "price": price, "order_date": datetime(2025, 9, 8, 12)}
        for location, prices, first_bad_pos in model.purchase_batches(files)
        for position, price in enumerate(prices or [], 1)
        if first_bad_pos is None
        or (run is queries.purchases_until_error and position < first_bad_pos)
    ]
    rows = collect_rows(run(spark, data_dir))
    assert_same_rows(rows, expected, ignoring=["sale_id"])
    assert_surrogate_keys([row["sale_id"] for row in rows])


def test_purchase_batch_errors(spark, data_dir, files):
    expected = [
        location
        | {
            "reason": "bad_value" if first_bad_pos else "bad_json",
            "first_bad_pos": first_bad_pos,
        }
        for location, _, first_bad_pos in model.purchase_batches(files)
        if first_bad_pos is not None
    ]
    assert_same_rows(queries.purchase_batch_faults(spark, data_dir), expected)


def test_squared_prices(spark, data_dir, files):
    expected = []
    for location, prices, _ in model.purchase_batches(files):
        if prices is not None:
            squares = [
                None if price is None or price**2 >= 2**63 else price**2
                for price in prices
            ]
            squares_json = json.dumps(squares, separators=(",", ":"))
            expected.append(
                location
                | {
                    "element_count": len(squares),
                    "first_square": at(squares, 0),
                    "squares": squares_json,
                }
            )
    assert_same_rows(queries.array_map_square(spark, data_dir), expected)


def test_quarter_totals(spark, data_dir, files):
    expected = []
    for (quarter,), sales in group_rows(
        model.good(files, "quarterly"), "quarter"
    ).items():
        matching_sales = [sale for sale in sales if sale["empid"] in (1, 2, 3)]
        amounts = non_null_values(matching_sales, "amount")
        if quarter is not None:
            expected.append(
                (quarter, len(matching_sales), sum(amounts) if amounts else None)
            )
    assert collect_tuples(
        queries.sales_total_for_keys(spark, data_dir, employees=[1, 2, 3, 3])
    ) == sorted(expected)


def test_setting_violations(spark, data_dir, files):
    owners = model.owners_by_machine(files)
    violation_rules = {"s1": lambda value: value < 5, "s2": lambda value: value > 500}
    expected = [
        {
            **select_columns(row, "file_name", "line_no", "vm_id", "vm_setting"),
            "setting_value": row["value"],
            "owner_id": min(owners.get(row["vm_id"], [None])),
            "check_date": date(2025, 9, 8),
        }
        for row in model.good(files, "vm_settings")
        if row["value"] is not None
        and row["vm_setting"] in violation_rules
        and violation_rules[row["vm_setting"]](row["value"])
    ]
    assert_same_rows(queries.setting_violations(spark, data_dir), expected)


def test_machines_with_multiple_owners(spark, data_dir, files):
    owners_by_machine = model.owners_by_machine(files)
    expected = [
        (machine, min(owners), len(owners))
        for machine, owners in owners_by_machine.items()
        if len(owners) > 1
    ]
    assert collect_tuples(queries.vm_shared_owners(spark, data_dir)) == sorted(expected)
