"""Test that each built-in run returns the same rows as its SQL equivalent, if it has one."""

import pytest

from lakemill.plans.catalog import discover_runs
from lakemill.plans.equivalents import equivalent_sql, has_equivalent
from tests.helpers import assert_same_rows, run_sql

RUNS = discover_runs()


@pytest.mark.parametrize("name", list(filter(has_equivalent, RUNS)))
def test_run_matches_sql_equivalent(spark, data_dir, name):
    assert_same_rows(
        RUNS[name](spark, data_dir), run_sql(data_dir, equivalent_sql(name))
    )
