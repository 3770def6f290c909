import pytest
from pyspark.sql import functions as F

from lakemill.operators.joins import join_on_any, lookup
from lakemill.sources.tables import create_literal_table
from tests.helpers import get_physical_plan, collect_tuples


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, "nothing")])
def test_lookup_matches_null_keys_only_when_enabled(spark, match_nulls, found):
    df = create_literal_table(spark, [(None,), (1,), (2,)], "ours int")
    lookup_df = create_literal_table(
        spark, [(None, "nothing"), (1, "one")], "theirs int, name string"
    )
    joined_df = lookup(df, lookup_df, {"ours": "theirs"}, match_nulls=match_nulls)
    assert collect_tuples(joined_df) == [(None, found), (1, "one"), (2, None)]


def test_lookup_splits_skewed_partition_unlike_plain_join(
    spark, settings, as_on_a_cluster
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "hash(id) AS load"
    )
    counts_df = spark.range(5000).groupBy((F.col("id") % 999).alias("key")).count()

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 200_000
        return "skew=true" in get_physical_plan(joined_df)

    assert uses_skew_join(lookup(df, counts_df, ["key"])) and not uses_skew_join(
        df.join(counts_df, "key", "left")
    )


def test_join_on_any_matches_or_join_without_nested_loop(spark):
    keys = [None, 1, 2, 9]
    left_df = create_literal_table(
        spark, [(a, b) for a in keys for b in keys] * 2, "a int, b int"
    )
    right_df = create_literal_table(spark, [(None,), (1,), (2,), (2,)], "key int")
    joined_df = join_on_any(left_df, ["a", "b"], right_df, "key")
    assert collect_tuples(joined_df, "a", "b", "key") == collect_tuples(
        left_df.join(right_df, F.expr("key = a OR key = b"))
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)
