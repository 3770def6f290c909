"""Date and ``timestamp_ntz`` functions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemill.functions.text import is_full_match

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_TIMESTAMP = (
    "([0-9]{2})-([0-9]{2})-(" + _YEAR + ") ([0-9]{2}:[0-9]{2}:[0-9]{2})"
)


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Passing the datetime to ``F.lit`` would apply the local time zone offset."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def from_unix_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", micros, timestamp_literal(datetime(1970, 1, 1))
    )


def parse_iso_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid. A plain cast would also accept ``2025-8``."""
    return F.when(is_full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_day_first_timestamp(text: Column) -> Column:
    """Strictly parse a ``dd-MM-yyyy HH:mm:ss`` timestamp, returning null if invalid."""
    iso_text = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP, "$3-$2-$1 $4")
    return F.when(
        is_full_match(text, _DAY_FIRST_TIMESTAMP), iso_text.try_cast("timestamp_ntz")
    )


def shift(moment: Column, amount: int | Column, unit: str) -> Column:
    """Add ``amount`` units to a timestamp. Adding months clamps to the last day of a shorter month."""
    return F.timestamp_add(unit, F.lit(amount), moment)


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return shift(moment.cast("date").cast("timestamp_ntz"), F.hour(moment), "HOUR")


def hours_since_epoch(moment: Column) -> Column:
    """Return whole hours since the Unix epoch. ``timestamp_diff`` would depend on the session time zone."""
    return F.unix_date(moment.cast("date")).cast("bigint") * 24 + F.hour(moment)


def build_period_conditions(
    moment: Column, cutoffs: Sequence[datetime]
) -> list[Column]:
    """Build one predicate per ``[start, end)`` interval defined by ``cutoffs``. The first and last are unbounded."""
    bounds = [timestamp_literal(cutoff) for cutoff in sorted(cutoffs)]
    lower_conditions = [F.lit(True), *(moment >= bound for bound in bounds)]
    upper_conditions = [*(moment < bound for bound in bounds), F.lit(True)]
    return [
        lower & upper
        for lower, upper in zip(lower_conditions, upper_conditions, strict=True)
    ]
