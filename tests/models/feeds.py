"""Reference implementation of feed ingestion, processing one line at a time."""

import csv
import json
import re
from collections import Counter
from typing import NamedTuple

from tests.models.values import (
    NUMERIC_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    get_fully_loaded_files,
    md5,
    parse_json,
    text,
    to_date,
    to_decimal,
    to_integer,
)


class Feed(NamedTuple):
    """Feed definition. Each column maps to a type name, a maximum string length, or a decimal (precision, scale)."""

    table: str
    delimiter: str | None
    header: int
    columns: dict


FEEDS = {
    "repairs": Feed(
        "CAR_REPAIRS", ",", 1, {"customer_code": 8, "run_month": "date", "car": 8}
    ),
    "vm_settings": Feed(
        "VM_SETTINGS",
        "\t",
        1,
        {"vm_id": "whole", "vm_setting": "text", "value": "whole"},
    ),
    "vm_owners": Feed("VM_OWNERSHIP", "|", 0, {"emp_id": "whole", "vm_id": "text"}),
    "quarterly": Feed(
        "QUARTERLY_SALES",
        ";",
        2,
        {"empid": "whole", "amount": "whole", "quarter": "text"},
    ),
    "machines": Feed(
        "MACHINE_PRICES",
        ",",
        1,
        {"machine_type": 16, "cpu_count": "whole", "hourly_price": (10, 4), "note": 30},
    ),
    "product_sales": Feed(
        "PRODUCT_SALES",
        None,
        0,
        {
            "product_id": "whole",
            "sales_date": "date",
            "sales_amount": (10, 2),
            "customer_info": "json",
        },
    ),
}


def lines(files, header_lines=0):
    for file in files:
        for line_no, line in enumerate(re.split("\r?\n", file["content"]), 1):
            if line_no > header_lines and line:
                yield {"file_name": file["file_name"], "line_no": line_no}, line


def filter_files(files, folder, suffix):
    return [
        file
        for file in files
        if file["file_name"].startswith(f"{folder}/")
        and file["file_name"].endswith(suffix)
    ]


def convert_value(value, column_type, numeric_pattern):
    if column_type == "whole":
        return to_integer(text(value), numeric_pattern)
    if column_type == "date":
        return to_date(text(value))
    if isinstance(column_type, tuple):
        return to_decimal(text(value), *column_type, numeric_pattern)
    return value if column_type == "json" else text(value)


def validate_line(line, feed, truncate):
    """Parse a line into a typed row, or return the rejection reason if it is invalid."""
    if feed.delimiter:
        (cells,) = csv.reader([line], delimiter=feed.delimiter)
        if len(cells) != len(feed.columns):
            return "field_count"
        raw_row = {
            name: None if cell in ("", "NULL", "null") else cell
            for name, cell in zip(feed.columns, cells)
        }
    else:
        record = parse_json(line)
        if not isinstance(record, dict):
            return "bad_json"
        key_counts = Counter(
            key.lower() for key, _ in json.loads(line, object_pairs_hook=list)
        )
        if any(key_counts[name] > 1 for name in feed.columns):
            return "ambiguous_key"
        raw_row = dict.fromkeys(feed.columns) | {
            key.lower(): value for key, value in record.items()
        }
    numeric_pattern = PLAIN_DECIMAL_PATTERN if feed.delimiter else NUMERIC_PATTERN
    row = {
        name: convert_value(raw_row[name], column_type, numeric_pattern)
        for name, column_type in feed.columns.items()
    }
    if any(row[name] is None and raw_row[name] is not None for name in row):
        return "bad_value"
    max_lengths = {
        name: column_type
        for name, column_type in feed.columns.items()
        if isinstance(column_type, int)
    }
    truncated = {
        name: row[name][:limit]
        for name, limit in max_lengths.items()
        if len(row[name] or "") > limit
    }
    if truncate:
        return row | truncated | {"was_cut": bool(truncated)}
    return "too_long" if truncated else row


def validate_files(files, folder, truncate=False):
    feed = FEEDS[folder]
    for location, line in lines(
        filter_files(files, folder, ".csv" if feed.delimiter else ".json"), feed.header
    ):
        yield location, line, validate_line(line, feed, truncate)


def good(files, folder, truncate=False):
    return [
        location | result
        for location, _, result in validate_files(files, folder, truncate)
        if isinstance(result, dict)
    ]


def find_rejects(files):
    return [
        location | {"feed": folder, "reason": result, "raw_line": line}
        for folder, feed in FEEDS.items()
        if feed.delimiter
        for location, line, result in validate_files(files, folder)
        if isinstance(result, str)
    ]


def simulate_controlled_load(config, files, history):
    target = (
        config["target_database"],
        config["target_schema"],
        config["target_table"],
    )
    report = {
        "load_id": config["load_id"],
        "target": ".".join(target),
        "status": "INVALID",
    }
    report |= dict.fromkeys(
        ["files_matched", "files_skipped", "rows_loaded", "rows_rejected"], 0
    )
    feed = {feed.table: feed for feed in FEEDS.values()}.get(config["target_table"])
    delimiters = {"CSV": config["field_delimiter"] or ",", "JSON": None}
    file_type = (config["file_type"] or "").upper()
    prefix = config["source_stage_location"]
    pattern = config["file_pattern"]
    if feed is None or file_type not in delimiters or prefix is None or pattern is None:
        return report

    feed = feed._replace(delimiter=delimiters[file_type])
    matched = [
        f
        for f in files
        if f["file_name"].startswith(prefix) and re.fullmatch(pattern, f["file_name"])
    ]
    already_loaded = (
        set() if config["force_insert"] else get_fully_loaded_files(history, *target)
    )
    pending = [
        file for file in matched if (file["file_name"], md5(file)) not in already_loaded
    ]
    results = [
        validate_line(line, feed, config["truncate_columns"])
        for _, line in lines(pending, config["skip_header"] or 0)
    ]
    reject_count = sum(isinstance(result, str) for result in results)
    status = (
        "NO_FILES"
        if not pending
        else (
            "ABORTED" if reject_count and config["on_error"] != "CONTINUE" else "LOADED"
        )
    )
    return report | {
        "status": status,
        "files_matched": len(matched),
        "files_skipped": len(matched) - len(pending),
        "rows_loaded": len(results) - reject_count if status == "LOADED" else 0,
        "rows_rejected": reject_count,
    }


def purchase_batches(files):
    """Yield (source location, prices, first invalid position) per batch. Prices is None for a non-array batch."""
    for location, line in lines(filter_files(files, "purchases", ".json")):
        items = parse_json(line)
        if not isinstance(items, list):
            yield location, None, 0
            continue
        prices = [to_integer(text(item), PLAIN_DECIMAL_PATTERN) for item in items]
        invalid = [
            n
            for n, (item, price) in enumerate(zip(items, prices), 1)
            if item is not None and price is None
        ]
        yield location, prices, min(invalid, default=None)


def greedy_batches(sizes, limit):
    """Greedily group consecutive sizes into batches and return the batch number for each size."""
    batch_ids, batch_id, batch_size = [], 0, limit + 1
    for size in sizes:
        batch_id, batch_size = (
            (batch_id, batch_size + size)
            if batch_size + size <= limit
            else (batch_id + 1, size)
        )
        batch_ids.append(batch_id)
    return batch_ids


def owners_by_machine(files):
    owners = {}
    for row in good(files, "vm_owners"):
        if re.fullmatch("[0-9]+", row["vm_id"] or "") and row["emp_id"] is not None:
            owners.setdefault(int(row["vm_id"]), set()).add(row["emp_id"])
    return owners
