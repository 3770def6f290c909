"""JSON, numeric, date and grouping helpers for the reference models."""

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

INVALID = object()
PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
NUMERIC_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_json(text, unique_keys=False):
    """Parse ``text`` as a single JSON value, returning ``INVALID`` on failure.

    Duplicate keys are invalid if ``unique_keys`` is set; otherwise the last value is used.
    """

    def build_object(pairs):
        if unique_keys and len(dict(pairs)) != len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=build_object,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def documents(file):
    """Return (1-based position, document) pairs for a staged file, or None if it cannot be parsed."""
    value = parse_json(
        file["content"].removeprefix("\N{BYTE ORDER MARK}"), unique_keys=True
    )
    return (
        None
        if value is INVALID
        else list(enumerate(value if isinstance(value, list) else [value], 1))
    )


def at(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def enumerate_array(value):
    return list(enumerate(value, 1)) if isinstance(value, list) else []


def entries(value):
    return list(value.items()) if isinstance(value, dict) else []


def text(value):
    if value is None or value is INVALID:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    return json.dumps(
        value, separators=(",", ":"), sort_keys=True, ensure_ascii=False, default=float
    )


def to_scalar_text(value):
    return None if isinstance(value, dict | list) else text(value)


def to_trimmed_text(value):
    return None if text(value) is None else text(value).strip(" ")


def round_half_up(number, scale):
    """Round an exact number to a Decimal with the given scale, rounding ties away from zero."""
    unscaled = math.floor(abs(Fraction(number)) * 10**scale + Fraction(1, 2))
    return Decimal(f"{unscaled if number >= 0 else -unscaled}e-{scale}")


def to_decimal(raw_value, precision, scale, pattern=NUMERIC_PATTERN):
    if raw_value is None or not re.fullmatch(pattern, raw_value):
        return None
    number = round_half_up(Decimal(raw_value), scale)
    return number if abs(number) < 10 ** (precision - scale) else None


def to_integer(raw_value, pattern=NUMERIC_PATTERN):
    number = to_decimal(raw_value, 38, 0, pattern)
    return int(number) if number is not None and -(2**63) <= number < 2**63 else None


def parse_whole_number(value):
    return to_integer(to_trimmed_text(value), r"[+-]?[0-9]+(\.0+)?")


def to_date(raw_value):
    try:
        return (
            date.fromisoformat(raw_value)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", raw_value or "")
            else None
        )
    except ValueError:
        return None


def md5(file):
    return hashlib.md5(file["content"].encode()).hexdigest()


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}


def non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def get_fully_loaded_files(history, *target):
    """Return (file name, MD5) for each file recorded as fully loaded into the target table."""
    grouped_history = group_rows(
        history, "table_catalog_name", "table_schema_name", "table_name", "status"
    )
    return {
        (row["file_name"], row["file_md5"])
        for row in grouped_history[*target, "Loaded"]
    }
