"""Strict numeric parsing and exact rounding. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemill.functions.text import is_full_match

# Spark's casts also accept "1d", "NaN" and non-ASCII digits, so strings are validated against a pattern first.
INTEGER_PATTERN = r"[+-]?[0-9]+(\.0+)?"
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
NUMERIC_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_EXACT_INTEGER = "decimal(38,0)"


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(
    text: Column, data_type: str, pattern: str = NUMERIC_PATTERN
) -> Column:
    """Parse ``text`` as ``data_type``, rounding to its scale. Return null on overflow or a ``pattern`` mismatch."""
    if data_type in INTEGER_TYPES:
        # Integer casts reject fractional strings, so those are rounded through a decimal cast first.
        fast_path = F.when(
            is_full_match(text, "-?[0-9]{1,18}"), text.try_cast(data_type)
        )
        return fast_path.when(
            is_full_match(text, pattern),
            text.try_cast(_EXACT_INTEGER).try_cast(data_type),
        )
    number = text.try_cast(data_type)
    return F.when(
        is_full_match(text, pattern),
        finite(number) if data_type in ("float", "double") else number,
    )


def to_money(amount: Column) -> Column:
    """Convert a float to a decimal, rounding its decimal representation to cents. Return null if not finite."""
    return finite(amount).try_cast("decimal(28,2)")


def to_hundredths(amount: Column) -> Column:
    """Convert a float to integer hundredths, rounding its decimal representation. Return null if not finite.

    Decimal arithmetic is ten times as expensive as floating point, so it is only used for values near a
    rounding tie, such as 1.005, or too large to round reliably in floating point.
    """
    scaled = amount * 100
    rounded = F.rint(scaled)
    is_float_safe = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e13)
    return F.when(is_float_safe, rounded.cast("bigint")).otherwise(
        (to_money(amount) * 100).try_cast("bigint")
    )


def divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round the exact quotient to ``scale`` places (at most 6). Division by zero yields null.

    This avoids double rounding: decimal division already rounds its result, which can change the final rounding.
    """
    doubled_factor = 2 * 10**scale

    def build_operands(data_type: str) -> tuple[Column, Column]:
        abs_numerator = F.abs(numerator).cast(data_type)
        abs_denominator = F.abs(denominator).cast(data_type)
        return abs_numerator * doubled_factor + abs_denominator, abs_denominator * 2

    fits_bigint = (
        F.greatest(F.abs(numerator), F.abs(denominator)) < 2**61 // doubled_factor
    )
    dividend, divisor = build_operands(_EXACT_INTEGER)
    decimal_quotient = ((dividend - dividend % divisor) / divisor).cast("decimal(30,0)")
    unscaled_value = F.when(
        fits_bigint, F.call_function("div", *build_operands("bigint"))
    ).otherwise(decimal_quotient)
    unit = F.lit(Decimal(10) ** -scale)
    signed_unit = F.when((numerator < 0) == (denominator < 0), unit).otherwise(-unit)
    return F.when(denominator != 0, unscaled_value * signed_unit).cast(
        f"decimal(38,{scale})"
    )
