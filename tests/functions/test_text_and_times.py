from datetime import date, datetime

from pyspark.sql import functions as F

from lakemill.functions.text import format_decimal, is_full_match, readable_size
from lakemill.functions.times import (
    parse_day_first_timestamp,
    parse_iso_date,
    build_period_conditions,
    shift,
    start_of_hour,
)
from tests.helpers import evaluate

# This local time does not exist in the session time zone because it falls in the spring-forward DST gap.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def test_is_full_match_rejects_partial_matches(spark):
    matches = evaluate(
        spark, lambda col: is_full_match(col, "a|b"), ["a", "b", "ab", "b\n", None]
    )
    assert matches == [True, True, False, False, None]


def test_format_decimal_keeps_trailing_zeros_and_omits_thousands_separators(spark):
    formatted = evaluate(
        spark,
        lambda col: format_decimal(col, 2),
        [0.5, 1234567.005, -0.001, 1e15],
        "double",
    )
    assert formatted == ["0.50", "1234567.01", "0.00", "1000000000000000.00"]


def test_readable_size_uses_base_1024_units(spark):
    sizes = {
        0: "0.00B",
        1023: "1023.00B",
        1536: "1.50KB",
        1152: "1.13KB",
        2**20 - 1: "1024.00KB",
        2**60: "1024.00PB",
    }
    assert evaluate(spark, readable_size, sizes, "bigint") == list(sizes.values())


def test_parse_iso_date_rejects_invalid_and_incomplete_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 ",
        "2024-02-29T00",
        "0000-01-01",
    ]
    assert evaluate(spark, parse_iso_date, inputs) == [date(2024, 2, 29), *[None] * 6]


def test_timestamp_functions_ignore_session_time_zone(spark):
    assert evaluate(
        spark, parse_day_first_timestamp, ["09-03-2025 02:30:00", "09-03-2025 02:30:60"]
    ) == [
        DST_GAP_TIMESTAMP,
        None,
    ]
    assert evaluate(spark, start_of_hour, [DST_GAP_TIMESTAMP], "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]


def test_shift_clamps_to_last_day_of_shorter_month(spark):
    shifted = evaluate(
        spark,
        lambda ts: shift(ts, -1, "MONTH"),
        [datetime(2025, 3, 31, 5)],
        "timestamp_ntz",
    )
    assert shifted == [datetime(2025, 2, 28, 5)]


def test_each_timestamp_falls_in_exactly_one_period(spark):
    days = [datetime(2025, 1, day) for day in range(1, 5)]
    flags = evaluate(
        spark,
        lambda ts: F.array(*build_period_conditions(ts, days[1::2])),
        days,
        "timestamp_ntz",
    )
    assert [row.index(True) for row in flags] == [0, 1, 1, 2] and all(
        sum(row) == 1 for row in flags
    )
