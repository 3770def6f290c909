"""Test the range-based operators on data spanning multiple range partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakemill.operators import ordering
from lakemill.operators.joined_text import join_texts, join_texts_in_pages
from lakemill.sources.tables import create_literal_table
from tests.helpers import collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

GROUPS = {
    None: range(0, 40),
    "few": range(40, 43),
    "hot": range(43, 1500),
    "one": range(1500, 1501),
}


@pytest.fixture
def rows(spark):
    records = [
        (group, number) for group, numbers in GROUPS.items() for number in numbers
    ]
    random.Random(1).shuffle(records)
    return create_literal_table(
        spark, records, "group string, number long"
    ).repartition(5)


@pytest.mark.parametrize("rows_per_file", ["0", "70"])
def test_all_rows_are_numbered_without_gaps(rows, settings, rows_per_file):
    settings({"spark.sql.files.maxRecordsPerFile": rows_per_file})
    numbered_df = ordering.number_rows(rows, [F.desc("number")], "place")
    assert len(numbered_df.inputFiles()) >= 8
    assert collect_tuples(numbered_df, "number", "place") == [
        (number, 1501 - number) for number in range(1501)
    ]


@pytest.mark.parametrize("count", [0, 3, 1200, 9999])
def test_top_n_rows_globally_and_per_group(rows, count):
    global_top_df = ordering.top_n_rows(rows, ["number"], count, "place")
    assert collect_tuples(global_top_df, "place", "number") == list(
        enumerate(range(1501)[:count], 1)
    )
    group_top_df = ordering.top_per_group(rows, ["group"], ["number"], count, "place")
    assert collect_tuples(group_top_df, "number", "place") == [
        (n, n - numbers[0] + 1) for numbers in GROUPS.values() for n in numbers[:count]
    ]


def test_running_totals_accumulate_across_range_partitions(rows):
    totals_df = ordering.running_total(rows, ["group"], ["number"], "number", "total")
    expected = [
        pair
        for numbers in GROUPS.values()
        for pair in zip(numbers, accumulate(numbers))
    ]
    assert collect_tuples(totals_df, "number", "total") == expected


def test_join_texts_concatenates_in_order_and_skips_nulls(rows):
    text_df = rows.withColumn(
        "text",
        F.when(~F.col("number").between(40, 700), F.col("number").cast("string")),
    )
    expected = []
    for group, numbers in GROUPS.items():
        non_null_texts = [str(number) for number in numbers if not 40 <= number <= 700]
        expected.append(
            (group, ",".join(non_null_texts), len(non_null_texts), sum(numbers))
        )
    assert (
        collect_tuples(
            join_texts(text_df, ["group"], ["number"], "text", ",", ["number"])
        )
        == expected
    )


def test_duplicate_rows_are_split_by_page_size(spark):
    df = spark.range(25).selectExpr("'g' AS group", "0 AS number", "'x' AS text")
    pages_df = join_texts_in_pages(df, ["group"], ["number"], "text", "", page_size=10)
    assert collect_tuples(pages_df) == [
        ("g", 1, "x" * 10, 10),
        ("g", 2, "x" * 10, 10),
        ("g", 3, "x" * 5, 5),
    ]


def test_results_are_deterministic_when_lost_shuffle_output_is_recomputed(spark, rows):
    ranked_df = ordering.rank_in_group(rows, ["group"], ["number"], "rank")
    concatenated_df = join_texts(
        ranked_df.selectExpr("*", "string(rank) AS text"),
        ["group"],
        ["number"],
        "text",
        ",",
    )
    expected = [
        (group, ",".join(str(n + 1) for n in range(len(numbers))), len(numbers))
        for group, numbers in GROUPS.items()
    ]
    assert collect_tuples(concatenated_df) == expected

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_tuples(concatenated_df) == expected


@pytest.mark.parametrize(
    "count", [ordering.MAX_TOP_N_PER_TASK, ordering.MAX_TOP_N_PER_TASK + 1]
)
def test_rank_column_is_int_regardless_of_top_n_limit(spark, count):
    df = spark.range(3).withColumn("key", F.col("id") % 2)
    assert (
        dict(ordering.top_per_group(df, ["key"], ["id"], count, "place").dtypes)[
            "place"
        ]
        == "int"
    )
