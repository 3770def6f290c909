"""Test helpers for reading tables without Spark and comparing results."""

import math
import re
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from lakemill import RunContext
from lakemill.sources.stage import STAGE_SCHEMA
from lakemill.sources.tables import create_literal_table

RUN = RunContext(datetime(2025, 9, 8, 12), "tester", "session-1")


@cache
def table(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def values(df, column):
    return [value for (value,) in collect_tuples(df, column)]


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return the results in input order."""
    df = create_literal_table(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(df["value"])).collect()]


def stage(spark, files, modified_at=datetime(2025, 9, 1)):
    """Build a stage DataFrame from a mapping of file names to contents."""
    return create_literal_table(
        spark,
        [(name, modified_at, content) for name, content in files.items()],
        STAGE_SCHEMA,
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Assert that the plan has no Cartesian product, broadcast, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for left, right in zip(
        _sort_rows(actual, ignoring), _sort_rows(expected, ignoring), strict=True
    ):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def assert_approx_rows(actual, expected, column, key_columns):
    """Assert that the rows match, allowing ``column`` to differ by 10% or by 2, whichever is greater."""
    assert_same_rows(actual, expected, ignoring=[column])
    expected_by_key = {
        tuple(row[key] for key in key_columns): row[column] for row in expected
    }
    for row in actual:
        expected_value = expected_by_key[tuple(row[key] for key in key_columns)]
        assert abs(row[column] - expected_value) <= max(2, expected_value / 10), row


def assert_surrogate_keys(keys):
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)


def _sort_rows(rows, ignoring):
    projected_rows = [
        {name: value for name, value in sorted(row.items()) if name not in ignoring}
        for row in rows
    ]

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(projected_rows, key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
