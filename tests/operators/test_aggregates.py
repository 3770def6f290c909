"""Test summary statistics, distinct counts and modes against directly computed results."""

import random
from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from lakemill.operators.statistics import describe
from lakemill.operators.variety import distinct_counts_and_modes
from lakemill.sources.tables import create_literal_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_exact_statistics_match_numpy_across_distributions(spark):
    rng = random.Random(5)
    samples = {
        "both signs": [rng.gauss(0, 100) for _ in range(501)] + [0.0, -0.0],
        "all in one bin": [1e6 + rng.randrange(5000) for _ in range(802)],
        "mostly one value": [7.0] * 400 + [6.5, 8.0],
        "far apart": [-1e100, 5e-324, 1e-100, 1e100],
        None: [2.0, 1.0],
    }
    rows = [
        (name, value)
        for name, sample in samples.items()
        for value in [*sample, None, nan, inf]
    ]
    expected = [
        {"name": name, "column_name": "x", "value_count": len(sample)}
        | {"mean": float(np.mean(sample)), "std": float(np.std(sample, ddof=1))}
        | dict(
            zip(
                ["min_value", "q1", "median", "q3", "max_value"],
                np.percentile(sample, range(0, 101, 25)).tolist(),
            )
        )
        for name, sample in samples.items()
    ]
    assert_same_rows(
        describe(
            create_literal_table(spark, rows, "name string, x double"), ["name"], ["x"]
        ),
        expected,
    )


def test_statistics_keep_null_keys_duplicate_rows_and_all_null_columns(spark):
    rows = [
        (None, 1, 1, None),
        (None, 1, 1, None),
        (None, 1, 4, None),
        ("", None, None, 2.0),
        ("", 0, None, nan),
    ]
    df = create_literal_table(spark, rows, "name string, part int, x long, y double")
    empty_stats = (0, *[None] * 7)
    x_stats = (3, 2.0, 3**0.5, 1.0, 1.0, 1.0, 2.5, 4.0)
    y_stats = (1, 2.0, None, *[2.0] * 5)
    assert collect_tuples(describe(df, ["name", "part"], ["x", "y"])) == [
        (None, 1, "x", *x_stats),
        (None, 1, "y", *empty_stats),
        ("", None, "x", *empty_stats),
        ("", None, "y", *y_stats),
        ("", 0, "x", *empty_stats),
        ("", 0, "y", *empty_stats),
    ]
    assert collect_tuples(describe(df, [], ["x", "y"])) == [
        ("x", *x_stats),
        ("y", *y_stats),
    ]
    assert collect_tuples(describe(df.limit(0), ["name"], ["x", "y"])) == []


def test_statistics_join_before_unpivot_and_partially_aggregate_before_shuffle(
    spark, written_plans
):
    describe(
        spark.range(100).selectExpr("id % 3 AS key", "id AS x", "-id AS y"),
        ["key"],
        ["x", "y"],
    )
    downstream_plan, _, upstream_plan = written_plans[-1].partition("Expand")
    assert (
        "partial_count" in downstream_plan.rpartition("Exchange")[2]
        and "Join" in upstream_plan
    )


@pytest.mark.parametrize(
    ("groups", "tasks", "is_gathered"), [(499, 4, True), (2, 4, False), (499, 1, False)]
)
def test_statistics_rebalance_only_small_groups_spanning_partitions(
    spark, written_plans, groups, tasks, is_gathered
):
    df = spark.range(0, 20_000, numPartitions=tasks).selectExpr(
        f"nullif(id % {groups}, 0) AS key", "id AS x"
    )
    stats_df = describe(df, ["key"], ["x"])
    assert ("REBALANCE" in written_plans[0].partition("Expand")[2]) == is_gathered
    expected = [
        (key or None, *np.percentile(range(key, 20_000, groups), [25, 50, 75]))
        for key in range(groups)
    ]
    assert collect_tuples(stats_df, "key", "q1", "median", "q3") == expected


@pytest.mark.parametrize(
    "max_rows_in_a_list", [0, 10, 1000], ids=["all large", "mixed", "all small"]
)
def test_distinct_counts_and_modes_match_across_aggregation_strategies(
    spark, max_rows_in_a_list
):
    rng = random.Random(7)
    groups = {
        key: [rng.choice([None, 1, 2, 3]) for _ in range(size)]
        for key, size in [(None, 40), (1, 4), (2, 300)]
    }
    groups |= {3: [None, None], 4: [3, 2, 2, 3, None, None, None]}
    rows = [
        (key, number, number and "cba"[number - 1])
        for key, numbers in groups.items()
        for number in numbers
    ]
    df = create_literal_table(spark, rows, "key int, number long, label string")

    expected = []
    for key in groups:
        counts = Counter(
            label for row_key, _, label in rows if row_key == key and label
        )
        expected.append(
            (
                key,
                len(counts),
                min(counts, key=lambda label: (-counts[label], label), default=None),
            )
        )
    sizes_df = df.groupBy("key").agg(F.count("*").alias("rows"))
    assert (
        collect_tuples(
            distinct_counts_and_modes(
                df,
                ["key"],
                sizes_df,
                {"n": "number"},
                {"top": "label"},
                max_rows_in_a_list,
            )
        )
        == expected
    )
