import operator

import pytest

from lakemill.operators import routines
from lakemill.plans.history.queries import summary_stats
from lakemill.sources.tables import create_literal_table
from tests.helpers import (
    assert_same_rows,
    evaluate,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

SCHEMA = "key string, amount long"


def test_sql_udf_is_inlined(spark):
    routines.register_sql_udf(spark, "twice", {"x": "bigint"}, "bigint", "x + x")
    doubled_df = spark.sql("SELECT twice(id) FROM range(3)")
    assert collect_tuples(doubled_df) == [
        (0,),
        (2,),
        (4,),
    ] and "Python" not in get_physical_plan(doubled_df)


def test_scalar_udf_receives_declared_types_when_called_from_sql(spark):
    routines.register_scalar_udf(
        spark, "type_of", ["double"], "string", lambda value: type(value).__name__
    )
    assert collect_tuples(
        spark.sql("SELECT type_of(x) FROM VALUES (1), (NULL) AS t(x)")
    ) == [(None,), ("float",)]


@pytest.mark.parametrize("batch_size", ["1", "1000"])
def test_pandas_udf_rounds_arguments_regardless_of_batch_size(
    spark, settings, batch_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    negate_udf = routines.register_pandas_udf(
        spark, "negate", ["decimal(3,0)"], "bigint", operator.neg
    )
    assert evaluate(spark, negate_udf, [2.5, None, 999.5, -0.4], "double") == [
        -3,
        None,
        None,
        0,
    ]


def test_udf_handler_file_is_distributed_to_executors(spark, tmp_path):
    handler_path = tmp_path / "own_handlers.py"
    handler_path.write_text("def backwards(text):\n    return text[::-1]\n")
    reverse_udf = routines.register_udf_from_file(
        spark, "backwards", ["string"], "string", str(handler_path), "backwards"
    )
    assert evaluate(spark, reverse_udf, ["abc", None]) == ["cba", None]


def test_skewed_partition_is_aggregated_in_slices_and_merged(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = create_literal_table(
        spark, [("hot", 1)] * 90 + [(None, 2)] * 3, SCHEMA
    ).repartition(3)

    def sum_amounts(pdf):
        return pdf.head(1).assign(amount=pdf["amount"].sum())

    expected = [(None, 6), ("hot", 90)]
    assert (
        collect_tuples(
            routines.apply_and_merge(
                df, ["key"], sum_amounts, sum_amounts, SCHEMA, slice_rows=10
            )
        )
        == expected
    )


def test_summary_stats_accepts_custom_routine(spark, sample_dir, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})

    def get_largest_scan(pdf):
        return pdf.sort_values("bytes_scanned", ascending=False).head(1)

    routine = routines.PartitionRoutine(
        get_largest_scan,
        get_largest_scan,
        "execution_status string, bytes_scanned long",
    )
    actual_df = summary_stats(
        spark,
        sample_dir,
        key="execution_status",
        columns=["bytes_scanned"],
        routine=routine,
    )
    expected_sql = "SELECT execution_status, max(bytes_scanned) AS bytes_scanned FROM query_history GROUP BY ALL"
    assert_same_rows(actual_df, run_sql(sample_dir, expected_sql))
