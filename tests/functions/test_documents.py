import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill.functions.documents import (
    array_length,
    canonical_text,
    is_object,
    parse_or_fail,
    parse_value,
    scalar_at,
    string_at,
    extract_string_fields,
    whole_number_at,
    drop_null_fields,
)
from lakemill.functions.masks import cover_json_keys
from tests.helpers import evaluate

# Synthetic examples of malformed JSON.
INVALID = [
    "",
    " ",
    '{"a":1',
    '{"a":1} x',
    '{"a":1}}',
    "[1]]",
    "1,2",
    "{'a':1}",
    "NaN",
    "01",
    "{1:2}",
    None,
]
INVALID += [
    '{"a":1,"a":2} x',
    '{"a":1,"a":2}]',
    '{"a":1,"a":NaN}',
    '{"a":1,a:2}',
    '{"a":1,"a":2},3',
]


def test_parse_value_requires_exactly_one_json_value(spark):
    parsed = evaluate(
        spark,
        lambda col: F.to_json(parse_value(col)),
        [' {"a": [1]}\n', "null", *INVALID],
    )
    assert parsed == ['{"a":[1]}', "null", *[None] * len(INVALID)]


def test_parse_or_fail_raises_on_malformed_json_but_allows_null(spark):
    assert evaluate(
        spark, lambda col: F.to_json(parse_or_fail(col)), ["1", "null", None]
    ) == ["1", "null", None]
    with pytest.raises(PySparkException, match="not valid JSON"):
        evaluate(spark, lambda col: F.to_json(parse_or_fail(col)), ["1 1"])


def test_distinguishes_objects_and_arrays_from_other_json_types(spark):
    inputs = ["{}", "[]", "[1, {}, null]", '"{}"', "null"]
    assert evaluate(spark, lambda col: is_object(parse_value(col)), inputs) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(spark, lambda col: array_length(parse_value(col)), inputs) == [
        None,
        0,
        3,
        None,
        None,
    ]


def test_key_lookup_is_case_sensitive_and_treats_dots_literally(spark):
    inputs = ['{"a.b": "yes"}', '{"a": {"b": "nested"}}', '{"A.B": "upper"}']
    assert evaluate(
        spark, lambda col: extract_string_fields(col, "a.b")["a.b"], inputs
    ) == ["yes", None, None]


def test_masking_does_not_leak_invalid_input(spark):
    inputs = ['{"k": [1], "z": {"k": 2}, "n": null}', '["k"]', *INVALID]
    masked = evaluate(spark, lambda col: cover_json_keys(col, ["k"], "*"), inputs)
    assert masked == ['{"n":null,"z":{"k":2},"k":"*"}', *[None] * (len(inputs) - 1)]


def test_duplicate_keys_keep_last_value_at_any_depth(spark):
    inputs = [
        '{"a": {"x": 1}, "a": {"y": 2}}',
        r'[5, {"k": [{"a": 1, "b": null, "a": "<é>"}]}]',
    ]
    expected = ['{"a":{"y":2}}', '[5,{"k":[{"a":"<é>","b":null}]}]']
    assert (
        evaluate(spark, lambda col: F.to_json(parse_or_fail(col)), inputs) == expected
    )


def test_masking_preserves_numeric_literals(spark):
    unmasked_fields = r'"a":1.0,"b":[12345678901234567890123456789012345678901,1e400,-0.50],"c":"7 \"8\" 9"'
    masked = evaluate(
        spark,
        lambda col: cover_json_keys(col, ["k"], "*"),
        [f'{{"k":1,{unmasked_fields},"k":2}}'],
    )
    assert masked == [f'{{{unmasked_fields},"k":"*"}}']


def test_canonical_text_sorts_keys_by_code_point(spark):
    inputs = [
        '{"😀": 1, "～": 2, "a": 3}',
        r'{"😀": 1, "a": 3, "～": 2}',
        r'"😀 \\ud83d"',
    ]
    assert evaluate(spark, canonical_text, inputs) == [
        *['{"a":3,"～":2,"😀":1}'] * 2,
        r"😀 \ud83d",
    ]


def test_extractors_return_only_values_of_matching_type(spark):
    def evaluate_extractor(extractor):
        inputs = [
            '"7"',
            "7",
            "7.0",
            "1e10",
            "7.5",
            "1e19",
            "true",
            "[7]",
            '{"a":7}',
            "null",
        ]
        return evaluate(spark, lambda col: extractor(parse_value(col), "$"), inputs)

    assert evaluate_extractor(string_at) == ["7", *[None] * 9]
    assert evaluate_extractor(whole_number_at) == [None, 7, 7, 10**10, *[None] * 6]
    assert evaluate_extractor(scalar_at)[6:] == ["true", None, None, None]


def test_drop_null_fields_preserves_null_array_elements_and_string_contents(spark):
    raw_json = r'{"a":null,"b":[null,{"c":null}],"d":"\"x\":null,}","e":{"f":1,"g":null,"h":null},"i":null}'
    stripped = evaluate(
        spark,
        lambda col: F.to_json(drop_null_fields(parse_value(col))),
        [raw_json, "null"],
    )
    assert stripped == [r'{"b":[null,{}],"d":"\"x\":null,}","e":{"f":1}}', "null"]
