import json

import pytest

from lakemill.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    NotNull,
    PrimaryKey,
    validate,
)
from lakemill.sources.tables import create_literal_table
from tests.helpers import collect_tuples

CONSTRAINTS = [
    PrimaryKey("parent", ("code", "part")),
    NotNull("child", ("code", "n")),
    ForeignKey("child", ("code", "n"), "parent", ("code", "part")),
    ForeignKey("child", ("code",), "parent"),
]


@pytest.fixture
def tables(spark):
    parent_rows = [("a", 1), ("a", 1), ("a", 2), ("b", None)]
    child_rows = [("a", 1), ("a", 3), ("a", 3), ("b", None), (None, 1), ("c", 1)]
    return {
        "parent": create_literal_table(spark, parent_rows, "code string, part long"),
        "child": create_literal_table(spark, child_rows, "code string, n int"),
    }.get


def test_violations_are_counted_and_stored_with_their_constraint(
    warehouse, tables, as_on_a_cluster
):
    assert collect_tuples(
        validate(warehouse, CONSTRAINTS, "violations", tables=tables)
    ) == [
        ("child", "foreign_key", "code", 6, 1, False),
        ("child", "foreign_key", "code,n", 6, 3, False),
        ("child", "not_null", "code,n", 6, 2, False),
        ("parent", "primary_key", "code,part", 4, 3, False),
    ]
    violations = collect_tuples(warehouse.read("violations"), "rule", "offending_row")
    assert len(violations) == 9
    duplicate_or_null_keys = [
        tuple(json.loads(row).values())
        for rule, row in violations
        if rule == "primary_key"
    ]
    assert duplicate_or_null_keys == [("a", 1), ("a", 1), ("b", None)]


def test_enforcement_rolls_back_writes_but_commits_violations(warehouse, tables):
    with pytest.raises(
        ConstraintViolation, match="primary_key"
    ), warehouse.draft() as draft:
        draft.append("parent", tables("parent"))
        validate(
            warehouse, CONSTRAINTS[:1], "violations", tables=draft.read, enforce=True
        )
    assert set(warehouse.snapshot().tables) == {"violations"}

    warehouse.store("parent", tables("parent").dropna().distinct())
    assert collect_tuples(
        validate(warehouse, CONSTRAINTS[:1], "violations", enforce=True), "passed"
    ) == [(True,)]
    assert warehouse.read("violations").isEmpty()
