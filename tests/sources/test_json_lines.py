from decimal import Decimal

from pyspark.sql import functions as F

from lakemill.sources.formats import Field, JsonLinesFormat
from tests.helpers import get_physical_plan, stage, collect_tuples, values

FIELDS = (
    Field("Id", "bigint"),
    Field("amount", "decimal(10,2)"),
    Field("extra", "variant"),
)


def test_plan_lowercases_each_key_and_extracts_each_number_once(spark):
    plan = get_physical_plan(
        JsonLinesFormat().records(stage(spark, {"a": "{}"}), FIELDS)
    )
    assert plan.count("schemaOfVariant") == 2
    # Expect one lower() for raw keys and one for parsed keys. Expressions after DOUBLE only apply to rounded numbers.
    assert (
        sum(node.partition("DOUBLE")[0].count("lower(") for node in plan.splitlines())
        == 2
    )


def test_edge_case_lines_are_validated_independently(spark):
    # Synthetic test data; some lines are intentionally malformed.
    expected_by_line = {
        '{"AMOUNT": 1.005e0, "id": " 7 ", "extra": [null]}': (
            None,
            7,
            Decimal("1.01"),
            "[null]",
        ),
        '{"id": 9007199254740993e0, "other": 1, "OTHER": 2}': (
            None,
            9007199254740993,
            None,
            None,
        ),
        '{"id": null, "extra": null, "": 1}': (None, None, None, None),
        "{}": (None, None, None, None),
        '{"id": ""}': ("bad_value", None, None, None),
        '{"amount": [1]}': ("bad_value", None, None, None),
        '{"id": 1, "id": 2}': ("ambiguous_key", 2, None, None),
        '{"id": 1, "ID": 1}': ("ambiguous_key", 1, None, None),
        '{"id": 1': ("bad_json", None, None, None),
        "null": ("bad_json", None, None, None),
    }
    records_df = JsonLinesFormat().records(
        stage(spark, {"a": "\n".join(expected_by_line)}), FIELDS
    )
    rows = collect_tuples(
        records_df, "raw_record", "reject_reason", "Id", "amount", F.to_json("extra")
    )
    assert {row[0]: row[1:] for row in rows} == expected_by_line


def test_preserves_rows_for_empty_unnamed_and_duplicate_files(spark):
    files_df = stage(spark, {"empty": "", "null": None, None: '{"id": 1}'})
    records_df = JsonLinesFormat().records(files_df.union(files_df), FIELDS)
    assert (
        collect_tuples(records_df, "file_name", "record_no", "Id")
        == [(None, 1, 1)] * 2 + [("empty", None, None)] * 2
    )


def test_supports_variant_only_schema(spark):
    records_df = JsonLinesFormat().records(
        stage(spark, {"a": '{"EXTRA": {"b": 1}}'}), [Field("extra", "variant")]
    )
    assert values(records_df, F.to_json("extra")) == ['{"b":1}']
