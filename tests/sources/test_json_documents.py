"""Tests for JsonDocumentFormat options. The malformed files are synthetic test data."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill.operators.loading import Target, load_into
from lakemill.plans.cricket.queries import json_format_options
from lakemill.sources.formats import JsonDocumentFormat
from tests.helpers import RUN, evaluate, stage, table, collect_tuples
from tests.models.values import INVALID, at, parse_json

FILES = {
    "array": '\N{BYTE ORDER MARK} \n[{"a": null}, null]',
    "repeats": '{"a": 1, "a": 2}',
    "none": "[]",
}
MALFORMED_FILES = [
    "",
    " ",
    "{},{}",
    "[1],[2]",
    "[1]]",
    "{}]",
    "[{}] x",
    "['a']",
    "[NaN]",
    '{"a":1,"a":2',
]


def documents(spark, files, **options):
    records_df = (
        JsonDocumentFormat(**options)
        .records(stage(spark, files))
        .filter("record_no IS NOT NULL")
    )
    return collect_tuples(
        records_df,
        "file_name",
        "record_no",
        F.coalesce("reject_reason", F.to_json("document")),
    )


def create_large_array_stage(spark, size_mb):
    """Create a stage with one file containing a JSON array of `size_mb` 1 MB strings and a trailing 0."""
    content_expr = f"concat('[', repeat(concat('\"', repeat(content, 1000000), '\",'), {size_mb}), '0]')"
    return (
        stage(spark, {"huge": "x"})
        .repartition(1)
        .withColumn("content", F.expr(content_expr))
    )


def test_options_apply_independently(spark):
    first = ("array", 1, '{"a":null}')
    second = ("array", 2, "null")
    rejected = ("repeats", 0, "bad_json")
    assert documents(spark, FILES) == [first, second, rejected]
    assert documents(spark, FILES, allow_repeated_keys=True) == [
        first,
        second,
        ("repeats", 1, '{"a":2}'),
    ]
    assert documents(spark, FILES, strip_null_fields=True) == [
        ("array", 1, "{}"),
        second,
        rejected,
    ]
    unsplit_records = [("array", 1, '[{"a":null},null]'), ("none", 1, "[]"), rejected]
    assert documents(spark, FILES, split_outer_array=False) == unsplit_records
    assert evaluate(spark, JsonDocumentFormat(trim_text=True).tidy, [" - ", "-"]) == [
        "-",
        "-",
    ]
    assert evaluate(
        spark, JsonDocumentFormat(null_words=("-",)).tidy, [" - ", "-"]
    ) == [" - ", None]


@pytest.mark.parametrize("allow_repeated_keys", [False, True])
def test_rejects_entire_file_unless_it_is_a_single_json_value(
    spark, allow_repeated_keys
):
    actual = documents(
        spark,
        dict(zip(MALFORMED_FILES, MALFORMED_FILES)),
        allow_repeated_keys=allow_repeated_keys,
    )
    assert actual == [(content, 0, "bad_json") for content in sorted(MALFORMED_FILES)]


def test_array_exceeding_variant_size_limit_yields_all_documents(spark):
    records_df = JsonDocumentFormat().records(create_large_array_stage(spark, 140))
    assert collect_tuples(records_df.groupBy("reject_reason").count()) == [(None, 141)]


def test_oversized_document_fails_load_without_committing(spark, warehouse):
    target = Target(
        "whole", JsonDocumentFormat(split_outer_array=False).records, ["document"]
    )
    with pytest.raises(PySparkException, match="too large for a variant in huge"):
        load_into(warehouse, create_large_array_stage(spark, 140), target, RUN)
    assert not warehouse.snapshot().tables


def test_parses_match_files_with_tidy_and_verbatim_formats(spark, data_dir):
    def summarize_document(document, is_tidy):
        revision = at(document, "meta", "revision")
        city = at(document, "info", "city")
        info = at(document, "info")
        is_integral = (
            isinstance(revision, int | Decimal)
            and not isinstance(revision, bool)
            and revision % 1 == 0
        )
        city = (
            None if not isinstance(city, str) else city.strip(" ") if is_tidy else city
        )
        key_count = (
            sum(value is not None or not is_tidy for value in info.values())
            if isinstance(info, dict)
            else None
        )
        return (
            int(revision) if is_integral else None,
            None if is_tidy and city in ("", "null", "\\n") else city,
            key_count,
        )

    expected = []
    for format_name, file in product(
        ("tidy", "verbatim"), table(data_dir, "match_files")
    ):
        parsed = parse_json(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"),
            unique_keys=format_name == "tidy",
        )
        numbered_docs = enumerate(
            (
                []
                if parsed is INVALID
                else parsed if isinstance(parsed, list) else [parsed]
            ),
            1,
        )
        expected += [
            (
                format_name,
                file["file_name"],
                record_no,
                *summarize_document(doc, format_name == "tidy"),
            )
            for record_no, doc in numbered_docs
        ]
    assert collect_tuples(json_format_options(spark, data_dir)) == sorted(expected)
