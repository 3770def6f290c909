from decimal import Decimal
from fractions import Fraction
from math import inf, nan

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemill.functions.numbers import (
    DECIMAL_PATTERN,
    finite,
    parse_number,
    divide_and_round,
    to_hundredths,
)
from lakemill.sources.tables import create_literal_table
from tests.helpers import evaluate
from tests.models.values import round_half_up

INTEGERS = st.integers(-(10**20), 10**20) | st.integers(-2000, 2000)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(spark, finite, [1.5, nan, inf, -inf, None], "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_number_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    inputs = [
        "12.5",
        "-12.5",
        "0.49",
        "+007",
        "2147483648",
        "1e2",
        " 1",
        "1\n",
        "１",
        "NaN",
        "",
    ]
    parsed = evaluate(
        spark, lambda col: parse_number(col, "int", DECIMAL_PATTERN), inputs
    )
    assert parsed == [13, -13, 0, 7, *[None] * 7]


def test_parse_number_accepts_only_finite_doubles_in_decimal_or_scientific_notation(
    spark,
):
    inputs = ["1e2", " .5 ", "1d", "Infinity", "1e999", "0x10"]
    assert evaluate(spark, lambda col: parse_number(col, "double"), inputs) == [
        100,
        0.5,
        None,
        None,
        None,
        None,
    ]


@settings(max_examples=15, deadline=None)
@given(
    thousandths=st.lists(
        st.integers(-(10**14), 10**14) | st.integers(-3000, 3000),
        min_size=30,
        max_size=60,
    )
)
def test_to_hundredths_matches_decimal_rounding(spark, thousandths):
    amounts = [Decimal(number) / 1000 for number in [1005, 2675, -1005, *thousandths]]
    expected = [int(round_half_up(amount * 100, 0)) for amount in amounts]
    assert evaluate(spark, to_hundredths, map(float, amounts), "double") == expected


@settings(max_examples=15, deadline=None)
@given(
    pairs=st.lists(st.tuples(INTEGERS, INTEGERS), min_size=30, max_size=60),
    places=st.integers(0, 6),
)
def test_divide_and_round_avoids_double_rounding(spark, pairs, places):
    pairs = [(1, 8), (-1, 8), (4_999_999_999, 10**12), (5, 0), *pairs]
    df = create_literal_table(
        spark,
        [list(map(Decimal, pair)) for pair in pairs],
        "a decimal(25,0), b decimal(25,0)",
    )
    quotients = [
        row[0]
        for row in df.select(divide_and_round(F.col("a"), F.col("b"), places)).collect()
    ]
    assert quotients == [
        round_half_up(Fraction(a, b), places) if b else None for a, b in pairs
    ]
