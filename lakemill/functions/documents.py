"""Functions for parsing, querying and updating JSON values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_TYPE = "map<string,variant>"

_END_SENTINEL = "end-of-text-6f1c29b7d04e"
_NUMBER_PREFIX = "number-6f1c29b7d04e:"
# Spark sorts keys by UTF-16 code unit. This prefix makes non-BMP characters sort last, matching code point order.
_MAX_SORT_SENTINEL = "￿￿6f1c29b7d04e"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def parse_value(text: Column, data_type: str = "variant") -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON value.

    Duplicate keys keep their last value, and nested values that do not fit ``data_type`` become null individually.
    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array that ends
    with a sentinel. The input is accepted only if the sentinel is the second element.
    """
    wrapped = _wrap_in_array(text, f'"{_END_SENTINEL}"')
    parsed = F.coalesce(
        F.try_parse_json(wrapped), F.try_parse_json(_deduplicate_keys(wrapped))
    )
    validated = F.filter(
        F.array(parsed),
        lambda value: F.try_variant_get(value, "$[1]", "string") == _END_SENTINEL,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", data_type)


def parse_or_fail(text: Column) -> Column:
    """Like ``parse_value``, but text that is not valid JSON fails the job. Null stays null."""
    return F.when(
        text.isNotNull(),
        F.coalesce(parse_value(text), F.raise_error("A value is not valid JSON")),
    )


def parse_elements(
    array_text: Column, allow_duplicate_keys: bool, oversize_fallback: Column
) -> Column:
    """Parse a JSON array into an array of variants, returning null for invalid JSON or disallowed duplicate keys.

    Elements are parsed individually, so Spark's variant size limit does not apply to the array as a whole.
    If a single element exceeds the limit, ``oversize_fallback`` is used instead.
    """
    wrapped = _wrap_in_array(array_text, f'["{_END_SENTINEL}"]')
    original, deduplicated = (
        F.from_json(text, "array<array<variant>>", _STRICT_JSON_OPTIONS)
        for text in (wrapped, _deduplicate_keys(wrapped))
    )
    reparsed = F.when(
        _is_well_formed(wrapped), F.coalesce(deduplicated, oversize_fallback)
    )
    # If duplicate keys are disallowed, the reparse only distinguishes them from oversized input and is then discarded.
    parsed = F.coalesce(
        original, reparsed if allow_duplicate_keys else F.slice(reparsed, 1, 0)
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: get_value_at_path(F.get(F.get(pair, 1), 0)) == _END_SENTINEL,
    )
    return F.get(F.get(validated, 0), 0)


def get_value_at_path(
    document: Column, path: str = "$", data_type: str = "string"
) -> Column:
    """Return the value at a path like ``$.a[0].b``, or null if missing, JSON null or not castable to ``data_type``.

    Objects and arrays are serialized to JSON when requested as strings.
    """
    return F.try_variant_get(document, path, data_type)


def scalar_at(document: Column, path: str) -> Column:
    """Return the scalar at ``path`` as a string. Objects and arrays yield null, so their contents are never exposed."""
    return F.when(
        ~is_object(document, path) & array_length(document, path).isNull(),
        get_value_at_path(document, path),
    )


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return F.when(
        F.schema_of_variant(get_value_at_path(document, path, "variant")) == "STRING",
        get_value_at_path(document, path),
    )


def whole_number_at(document: Column, path: str) -> Column:
    """Return the JSON number at ``path`` if it is integral and fits a ``bigint``, else null. Strings yield null."""
    number = F.to_json(get_value_at_path(document, path, "variant")).try_cast(
        "decimal(38,19)"
    )
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return get_value_at_path(document, path, "struct<>").isNotNull()


def array_length(document: Column, path: str = "$") -> Column:
    """Return the length of the JSON array at ``path``, or null for any other type."""
    return F.array_size(get_value_at_path(document, path, "array<struct<>>"))


def extract_string_fields(json_text: Column, *keys: str) -> Column:
    """Extract top-level ``keys`` of a JSON object into a struct of strings. Dots in keys are treated literally."""
    fields = ", ".join(f"`{key.replace('`', '``')}`: string" for key in keys)
    return parse_value(json_text, f"struct<{fields}>")


def canonical_text(json_text: Column) -> Column:
    """Canonicalize a value as compact JSON with keys sorted by code point. A top-level string is returned unquoted."""
    non_bmp_pattern = r"(?<!\\)((?:\\\\)*+)([\x{10000}-\x{10FFFF}]|\\u[dD][89abAB])"
    text = parse_value(
        F.regexp_replace(json_text, non_bmp_pattern, f"$1{_MAX_SORT_SENTINEL}$2"),
        "string",
    )
    return F.replace(text, F.lit(_MAX_SORT_SENTINEL))


def quote_numbers(json_text: Column) -> Column:
    """Wrap each JSON number in a prefixed string so that parsing cannot round or reformat it."""
    return F.regexp_replace(
        json_text,
        rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?!\s*:)',
        f'$1"{_NUMBER_PREFIX}$2"',
    )


def unquote_numbers(json_text: Column) -> Column:
    """Restore the original numeric literals wrapped by ``quote_numbers``."""
    return F.regexp_replace(json_text, f'"{_NUMBER_PREFIX}([^"]*)"', "$1")


def drop_null_fields(document: Column) -> Column:
    """Remove JSON null fields from a variant at any depth. Null array elements are preserved."""
    stripped = F.regexp_replace(
        F.to_json(document), f"{_STRING_PATTERN}:null,?|({_STRING_PATTERN})", "$1"
    )
    return F.parse_json(
        F.regexp_replace(stripped, f",(?=}})|({_STRING_PATTERN})", "$1")
    )


def set_keys(entries: Column, updates: Mapping[str, str]) -> Column:
    """Upsert top-level keys with literal string values into a ``JSON_OBJECT_TYPE`` map. A null map stays null."""
    unchanged_entries = F.map_filter(entries, lambda key, _: ~key.isin(list(updates)))
    new_entries = F.map_from_arrays(
        F.lit(list(updates)), F.lit(list(updates.values()))
    ).cast(JSON_OBJECT_TYPE)
    return F.map_concat(unchanged_entries, new_entries)


def _wrap_in_array(text: Column, sentinel: str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))


def _is_well_formed(array_text: Column) -> Column:
    return F.from_json(array_text, "array<string>", _STRICT_JSON_OPTIONS).isNotNull()


def _deduplicate_keys(array_text: Column) -> Column:
    """Deduplicate object keys within a JSON array, keeping the last value. Return null for malformed input.

    Spark can only allow duplicate variant keys session-wide, but jobs with different policies share a session. Gson,
    bundled with Spark, keeps the last value and preserves numeric literals. It only runs on input that Spark rejects.
    """
    deduplicated = F.try_reflect(
        F.lit("com.google.gson.JsonParser"), F.lit("parseString"), array_text
    )
    return F.when(_is_well_formed(array_text), deduplicated)
