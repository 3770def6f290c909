"""Data masking functions. Masking is positional, never interprets the data as a pattern, and preserves nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemill.functions.documents import (
    JSON_OBJECT_TYPE,
    parse_value,
    quote_numbers,
    set_keys,
    unquote_numbers,
)

MASKED_JSON_VALUE = "---MASKED---"


def mask_prefix(text: Column, mask: str) -> Column:
    """Replace the first ``len(mask)`` characters with ``mask``."""
    return F.concat(F.lit(mask), F.substr(text, F.lit(len(mask) + 1)))


def mask_with_visible_suffix(text: Column, mask: str, visible_chars: int) -> Column:
    """Return ``mask`` followed by the last ``visible_chars`` characters."""
    return F.concat(F.lit(mask), F.right(text, F.lit(visible_chars)))


def mask_all_but_last(text: Column, visible_chars: int) -> Column:
    """Mask all but the last ``visible_chars`` characters with ``*``. Values of that length or less are fully masked."""
    length = F.length(text)
    suffix_length = F.when(length > visible_chars, visible_chars).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - suffix_length), F.right(text, suffix_length)
    )


def mask_digits(text: Column, mask_char: str = "X") -> Column:
    """Replace every ASCII digit with ``mask_char``."""
    return F.translate(text, "0123456789", mask_char * 10)


def cover_json_keys(
    json_text: Column, keys: Sequence[str], mask: str = MASKED_JSON_VALUE
) -> Column:
    """Set the given top-level keys of a JSON object string to ``mask``, preserving other numeric literals.

    Missing keys are added, so the output does not reveal whether a key was present. Input that is not a valid
    JSON object yields null, because it could still contain the sensitive values.
    """
    entries = parse_value(quote_numbers(json_text), JSON_OBJECT_TYPE)
    return unquote_numbers(F.to_json(set_keys(entries, dict.fromkeys(keys, mask))))
