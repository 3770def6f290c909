"""Test that every run handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakemill.plans.catalog import discover_runs
from lakemill.plans.equivalents import equivalent_sql, has_equivalent
from tests.helpers import assert_same_rows, collect_rows, run_sql

RUNS = discover_runs()

# These runs report on their own steps, so they return rows even for empty input.
REPORT_ROW_COUNTS = {
    "match_constraint_checks": 12,
    "device_run_audit": 6,
    "job_error_log": 2,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    """Execute all runs concurrently to save time and verify that they can share a SparkSession."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda run: collect_rows(run(spark, empty_dir)), run)
            for name, run in RUNS.items()
        }


@pytest.mark.parametrize("name", RUNS)
def test_run_on_empty_tables(results, empty_dir, name):
    rows = results[name].result()
    if has_equivalent(name):
        assert_same_rows(rows, run_sql(empty_dir, equivalent_sql(name)))
    else:
        assert len(rows) == REPORT_ROW_COUNTS.get(name, 0)
