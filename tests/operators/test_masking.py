import pytest
from pyspark.sql import functions as F

from lakemill.operators.masking import MaskingRules, Policy, PolicyError, Viewer
from lakemill.plans.privacy import policies, queries
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import collect_tuples

GUEST = Viewer("GUEST")
REDACT_POLICY = Policy("stars", "string", lambda viewer, value: F.lit("*"))
UPPERCASE_POLICY = Policy("upper", "string", lambda viewer, value: F.upper(value))


@pytest.fixture
def rows(spark):
    return create_literal_table(spark, [("x", "y", 1)], "a string, b string, n int")


@pytest.fixture
def rules(rows):
    return MaskingRules(rows.schema)


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(
            lambda rules: rules.bind("a", REDACT_POLICY).bind("a", UPPERCASE_POLICY),
            id="second policy on a column",
        ),
        pytest.param(lambda rules: rules.bind("n", REDACT_POLICY), id="wrong type"),
        pytest.param(lambda rules: rules.bind("A", REDACT_POLICY), id="unknown column"),
        pytest.param(
            lambda rules: rules.bind("a", REDACT_POLICY, using=["gone"]),
            id="unknown argument",
        ),
        pytest.param(
            lambda rules: rules.tag("t", "n").bind_tag("t", REDACT_POLICY),
            id="wrong type through a tag",
        ),
        pytest.param(
            lambda rules: rules.bind_tag("t", REDACT_POLICY).bind_tag(
                "t", UPPERCASE_POLICY
            ),
            id="second policy on a tag",
        ),
        pytest.param(
            lambda rules: rules.bind_tag("t", REDACT_POLICY)
            .bind_tag("u", UPPERCASE_POLICY)
            .tag("t", "a")
            .tag("u", "a"),
            id="two tag policies on a column",
        ),
        pytest.param(
            lambda rules: rules.replace_body("stars", UPPERCASE_POLICY.body),
            id="unused policy",
        ),
    ],
)
def test_invalid_rule_changes_raise_policy_error(rules, change):
    with pytest.raises(PolicyError):
        change(rules)


def test_column_policy_overrides_tag_policy_until_unbound(rows, rules):
    rules = (
        rules.tag("t", "a", "b")
        .bind_tag("t", REDACT_POLICY)
        .bind("a", UPPERCASE_POLICY)
    )
    assert collect_tuples(rules.apply(rows, GUEST)) == [("X", "*", 1)]
    assert collect_tuples(rules.unbind("a").apply(rows, GUEST)) == [("*", "*", 1)]
    assert collect_tuples(rules.unbind_tag("t").apply(rows, GUEST)) == [("X", "y", 1)]


def test_replaced_policy_body_applies_to_all_bound_columns(rows, rules):
    rules = rules.bind("a", REDACT_POLICY).tag("t", "b").bind_tag("t", REDACT_POLICY)
    assert collect_tuples(
        rules.replace_body("stars", UPPERCASE_POLICY.body).apply(rows, GUEST)
    ) == [("X", "Y", 1)]


def test_policy_receives_unmasked_value_of_another_masked_column(rows, rules):
    copy_policy = Policy("copy", "string", lambda viewer, value, other: other)
    assert collect_tuples(
        rules.bind("a", REDACT_POLICY)
        .bind("b", copy_policy, using=["a"])
        .apply(rows, GUEST)
    ) == [("*", "x", 1)]


def test_published_table_preserves_source_columns_and_types(
    spark, awkward_dir, warehouse
):
    queries.mask_partial_role(spark, awkward_dir, role="GUEST", warehouse=warehouse)
    published_df = warehouse.read("publish.cardholders_guest")
    assert (
        published_df.dtypes[:-1] == read_table(spark, awkward_dir, "cardholders").dtypes
    )
    assert set(collect_tuples(published_df, "ssn", "credit_card_number")) == {
        (policies.MASKED_TEXT, policies.MASKED_CARD)
    }
