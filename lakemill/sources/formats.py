"""File formats that parse staged files into records and validate each one.

Every format returns one row per record, valid or not, with these metadata columns followed by the data columns:

``file_name``, ``file_md5``, ``file_stamp``
    The record's source file. ``file_stamp`` is a struct of the file's ``last_modified`` and ``size_bytes``.
``record_no``
    The 1-based line number or position in the file, or 0 when the whole file is rejected. It is null on a
    placeholder row for the file, which lets a load track files that have no records in the same pass.
``reject_reason``, ``raw_record``
    Why the record was rejected (null if it is valid), and the raw text to quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import (
    JSON_OBJECT_TYPE,
    parse_elements,
    parse_value,
    quote_numbers,
    unquote_numbers,
    get_value_at_path,
    drop_null_fields,
)
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import (
    NUMERIC_PATTERN,
    INTEGER_TYPES,
    DECIMAL_PATTERN,
    parse_number,
)
from lakemill.functions.text import null_if_in, strip_byte_order_mark
from lakemill.functions.times import parse_iso_date
from lakemill.sources.stage import line_pieces, read_whole_files

FILE_COLUMNS = ("file_name", "file_md5", "file_stamp")
RECORD_COLUMNS = (*FILE_COLUMNS, "record_no", "reject_reason", "raw_record")

_MAX_CSV_FIELDS = 20_000


@dataclass(frozen=True)
class Field:
    """A column of a target table. ``max_length`` is the maximum string length, in code points."""

    name: str
    data_type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class JsonDocumentFormat:
    """Files that contain a single, possibly multiline, JSON value. The options are independent of each other.

    With ``split_outer_array``, each element of a top-level array becomes a separate record. An empty or malformed
    file is rejected entirely as ``bad_json``. So is a file with duplicate keys in an object, unless
    ``allow_repeated_keys`` is set, which keeps the last value. ``strip_null_fields`` drops null fields at any
    depth. ``trim_text`` and ``null_words`` are applied to extracted text by ``tidy``.

    Files are never rejected for their size. A single record that exceeds Spark's variant size limit fails the job
    instead, and its file stays pending.
    """

    split_outer_array: bool = True
    allow_repeated_keys: bool = False
    strip_null_fields: bool = False
    trim_text: bool = False
    null_words: tuple[str, ...] = ()

    def records(self, files: DataFrame) -> DataFrame:
        """Parse ``files`` into records, with each value in the variant column ``document``."""
        text = F.col("text")
        documents = F.col("documents")
        text_df = read_whole_files(files).select(
            "*", evaluate_once(text=strip_byte_order_mark(F.col("content")))
        )
        should_split = F.lit(self.split_outer_array) & F.ltrim(
            text, F.lit(" \t\r\n")
        ).startswith("[")
        size_error = F.raise_error(
            F.concat(
                F.lit("A JSON document is too large for a variant in "), "file_name"
            )
        )
        array_text = F.when(should_split, text).otherwise(
            F.concat(F.lit("["), text, F.lit("]"))
        )
        elements = parse_elements(array_text, self.allow_repeated_keys, size_error)
        parsed_df = text_df.select("*", evaluate_once(documents=elements))

        is_valid = documents.isNotNull() & (
            (F.array_size(documents) == 1) | should_split
        )
        validated_df = parsed_df.select(
            *_file_columns(),
            F.when(~is_valid, F.col("content")).alias("raw_record"),
            F.when(is_valid, documents).alias("documents"),
        )
        is_rejected = F.col("raw_record").isNotNull()
        document = F.col("document")
        return validated_df.select(
            "*", F.posexplode_outer(documents).alias("index", "document")
        ).select(
            *FILE_COLUMNS,
            F.when(is_rejected, 0).otherwise(F.col("index") + 1).alias("record_no"),
            F.when(is_rejected, "bad_json").alias("reject_reason"),
            "raw_record",
            (drop_null_fields(document) if self.strip_null_fields else document).alias(
                "document"
            ),
        )

    def tidy(self, text: Column) -> Column:
        """Apply ``trim_text`` and ``null_words`` to text extracted from a document."""
        text = F.trim(text) if self.trim_text else text
        return null_if_in(text, self.null_words) if self.null_words else text


@dataclass(frozen=True)
class CsvFormat:
    """Files with one delimited record per line, whose fields map to columns by position.

    Double-quoted fields may contain delimiters, and embedded quotes are doubled. Nothing is trimmed. Empty fields and
    ``null_words`` become null. With ``truncate``, strings over ``max_length`` are truncated instead of rejected.
    """

    ending: ClassVar[str] = ".csv"
    delimiter: str = ","
    header_lines: int = 0
    null_words: tuple[str, ...] = ("NULL", "null")
    truncate: bool = False

    def records(self, files: DataFrame, fields: Sequence[Field]) -> DataFrame:
        """Parse ``files`` into typed records. Reject reasons: ``field_count``, ``bad_value``, ``too_long``."""
        parsed_df = split_lines(files, self.header_lines).select(
            "*", evaluate_once(_cells=self._cells(fields))
        )
        cells = F.col("_cells")
        raw_values = {
            field: null_if_in(cells[field.name], self.null_words) for field in fields
        }
        typed_values = {
            field: _cast_text(text, field.data_type, DECIMAL_PATTERN)
            for field, text in raw_values.items()
        }
        parse_error = F.when(
            cells.isNull() | cells["_misshapen"].isNotNull(), "field_count"
        )
        return _parse_and_validate(
            parsed_df, parse_error, raw_values, typed_values, self.truncate
        )

    def _cells(self, fields: Sequence[Field]) -> Column:
        """Parse a line into string fields, or null if it has so many that Spark's parser would fail the job."""
        line = F.col("raw_record")
        delimiter = re.escape(self.delimiter)
        outside_quotes = F.regexp_replace(
            line, f'(?<=^|{delimiter})(?:"[^"]*+")++(?={delimiter}|$)', ""
        )
        is_parsable = (F.octet_length(line) < _MAX_CSV_FIELDS) | (
            F.regexp_count(outside_quotes, F.lit(delimiter)) < _MAX_CSV_FIELDS
        )
        schema = ", ".join(
            f"`{name}` string"
            for name in [*(field.name for field in fields), "_misshapen"]
        )
        options = {
            "sep": self.delimiter,
            "escape": '"',
            "columnNameOfCorruptRecord": "_misshapen",
        }
        return F.from_csv(F.when(is_parsable, line), schema, options)


@dataclass(frozen=True)
class JsonLinesFormat:
    """Files with one JSON object per line, whose keys map to columns by name, regardless of case and order."""

    ending: ClassVar[str] = ".json"
    header_lines: int = 0
    truncate: bool = False

    def records(self, files: DataFrame, fields: Sequence[Field]) -> DataFrame:
        """Parse typed records. Reject reasons: ``bad_json``, ``ambiguous_key``, ``bad_value``, ``too_long``."""
        line = F.col("raw_record")
        entries = F.col("_entries")
        field_names = [field.name.lower() for field in fields]
        matching_keys = F.filter(
            F.transform(F.json_object_keys(line), F.lower),
            lambda key: key.isin(field_names),
        )
        parsed_df = split_lines(files, self.header_lines).select(
            "*", evaluate_once(_entries=_entries(line))
        )
        keyed_df = parsed_df.withColumns(
            {"_keys": _get_lowercase_keys(entries), "_matching": matching_keys}
        )
        variants = {
            field: _get_value_by_name(entries, F.col("_keys"), field.name)
            for field in fields
        }
        # Extract each variant's text once: extraction is expensive, and validation and casting read it repeatedly.
        text_columns = {
            field: f"_text_{index}"
            for index, field in enumerate(fields)
            if field.data_type != "variant"
        }
        text_df = keyed_df.withColumns(
            {
                name: _get_original_text(variants[field], line, field)
                for field, name in text_columns.items()
            }
        )
        raw_values = {
            field: (
                F.col(text_columns[field])
                if field in text_columns
                else get_value_at_path(variants[field])
            )
            for field in fields
        }
        typed_values = {
            field: (
                F.when(~F.is_variant_null(variants[field]), variants[field])
                if field.data_type == "variant"
                else _cast_text(text, field.data_type, NUMERIC_PATTERN)
            )
            for field, text in raw_values.items()
        }
        is_ambiguous = F.size(F.array_distinct("_matching")) < F.size("_matching")
        parse_error = F.when(entries.isNull(), "bad_json").when(
            is_ambiguous, "ambiguous_key"
        )
        return _parse_and_validate(
            text_df, parse_error, raw_values, typed_values, self.truncate
        )


def split_lines(files: DataFrame, header_lines: int = 0) -> DataFrame:
    """Split files on LF or CRLF into one ``raw_record`` per line. Header and empty lines do not count as records."""
    content, index = F.col("content"), F.col("index")
    text = F.when(F.col("lines_before") == 0, strip_byte_order_mark(content)).otherwise(
        content
    )
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    line_no = F.col("lines_before") + index + 1
    is_record = (line_no > header_lines) & (F.col("raw_record") != "")
    return (
        line_pieces(files)
        .select(
            *_file_columns(),
            "lines_before",
            F.posexplode(lines).alias("index", "raw_record"),
        )
        .filter(is_record | (line_no == 1))
        .select(
            *FILE_COLUMNS, F.when(is_record, line_no).alias("record_no"), "raw_record"
        )
    )


def reject_documents(records: DataFrame, reason: Column) -> DataFrame:
    """Reject ``JsonDocumentFormat`` records where ``reason`` is not null, preserving existing rejections."""
    return records.withColumns(
        {
            "reject_reason": F.coalesce("reject_reason", reason),
            "raw_record": F.coalesce(
                "raw_record", F.when(reason.isNotNull(), F.to_json("document"))
            ),
        }
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records, excluding file placeholder rows."""
    return records.filter("record_no IS NOT NULL AND reject_reason IS NULL")


def _file_columns() -> tuple[Column | str, ...]:
    return (
        "file_name",
        "file_md5",
        F.struct("last_modified", "size_bytes").alias("file_stamp"),
    )


def _entries(object_text: Column) -> Column:
    return F.map_entries(parse_value(object_text, JSON_OBJECT_TYPE))


def _get_lowercase_keys(entries: Column) -> Column:
    return F.transform(entries["key"], F.lower)


def _get_value_by_name(entries: Column, keys: Column, name: str) -> Column:
    return F.get(entries, F.array_position(keys, name.lower()).cast("int") - 1)["value"]


def _get_original_text(value: Column, line: Column, field: Field) -> Column:
    """Return a value as text. For exact numeric fields, re-parse the rare double from ``line`` to keep precision."""
    if not _is_exact_number(field.data_type):
        return get_value_at_path(value)
    quoted_entries = _entries(quote_numbers(line))
    exact_text = unquote_numbers(
        F.to_json(
            _get_value_by_name(
                quoted_entries, _get_lowercase_keys(quoted_entries), field.name
            )
        )
    )
    return F.when(F.schema_of_variant(value) == "DOUBLE", exact_text).otherwise(
        get_value_at_path(value)
    )


def _is_exact_number(data_type: str) -> bool:
    return data_type in INTEGER_TYPES or data_type.startswith("decimal")


def _cast_text(text: Column, data_type: str, number_pattern: str) -> Column:
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_iso_date(text)
    if data_type.startswith(("variant", "array", "map", "struct")):
        return parse_value(text, data_type)
    if _is_exact_number(data_type) or data_type in ("float", "double"):
        return parse_number(text, data_type, number_pattern)
    return text.try_cast(data_type)


def _parse_and_validate(
    lines: DataFrame,
    parse_error: Column,
    raw_values: Mapping[Field, Column],
    typed_values: Mapping[Field, Column],
    truncate: bool,
) -> DataFrame:
    """Add the typed columns, ``reject_reason`` and ``was_cut`` to lines already split into ``raw_values``."""
    typed_df = lines.select(
        "*",
        evaluate_once(**{field.name: value for field, value in typed_values.items()}),
    )
    length_limited_fields = [
        field for field in raw_values if field.max_length is not None
    ]
    cast_fields = [field for field in raw_values if field.data_type != "string"]
    has_cast_error = _any_true(
        [
            F.col(field.name).isNull() & raw_values[field].isNotNull()
            for field in cast_fields
        ]
    )
    is_too_long = _any_true(
        [F.length(field.name) > field.max_length for field in length_limited_fields]
    )
    reason = parse_error.when(has_cast_error, "bad_value")
    truncated_columns = {
        field.name: F.substring(field.name, 1, field.max_length)
        for field in length_limited_fields
        if truncate
    }
    return typed_df.withColumns(
        {
            "reject_reason": (
                reason if truncate else reason.when(is_too_long, "too_long")
            ),
            "was_cut": is_too_long if truncate else F.lit(False),
            **truncated_columns,
        }
    ).select(*RECORD_COLUMNS, *(field.name for field in raw_values), "was_cut")


def _any_true(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)
