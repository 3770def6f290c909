"""String matching, cleaning and formatting functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Size units in increasing powers of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace ``null_values``, the source's placeholders for missing data, with null."""
    return F.when(~text.isin(list(null_values)), text)


def format_decimal(number: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places, using HALF_UP rounding and no thousands separators."""
    return number.try_cast(f"decimal(38,{scale})").cast("string")


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count in the smallest unit that keeps it below 1024, e.g. 1536 becomes ``1.50KB``."""
    formatted_sizes = [
        F.concat(format_decimal(size_bytes / float(1024**power), 2), F.lit(unit))
        for power, unit in enumerate(SIZE_UNITS)
    ]
    candidates = [
        F.when(size_bytes < 1024 ** (power + 1), text)
        for power, text in enumerate(formatted_sizes[:-1])
    ]
    return F.coalesce(*candidates, formatted_sizes[-1])
