from lakemill.plans.equivalents import equivalent_sql
from lakemill.plans.history import queries
from tests.helpers import assert_same_rows, collect_rows, run_sql, table, collect_tuples
from tests.models.values import group_rows, non_null_values


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = group_rows(
        run_sql(data_dir, equivalent_sql("statement_measures")),
        "warehouse_name",
        "column_name",
    )
    rows = collect_rows(queries.summary_stats_approx(spark, data_dir))
    exact_stats = run_sql(data_dir, equivalent_sql("summary_stats"))
    assert_same_rows(rows, exact_stats, ignoring=["mean", "std", "q1", "median", "q3"])
    for row in rows:
        group_values = non_null_values(
            groups[row["warehouse_name"], row["column_name"]], "value"
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (row[name] is None) == (not group_values)
            assert (
                sum(value < row[name] for value in group_values)
                <= (quantile + 0.01) * len(group_values) + 1
            )
            assert (
                sum(value <= row[name] for value in group_values)
                >= (quantile - 0.01) * len(group_values) - 1
            )


def test_last_n_selects_exactly_n_statements_despite_ties(spark, awkward_dir):
    overall_df = queries.mean_elapsed_by_database(
        spark, awkward_dir, counts=[1, 2, 3]
    ).filter("database_name IS NULL")
    assert collect_tuples(overall_df, "last_n", "queries", "mean_elapsed_ms") == [
        (1, 1, 2),
        (2, 2, 751),
        (3, 3, 502),
    ]


def test_search_prevents_sql_injection(spark, awkward_dir):
    assert queries.query_history_search(
        spark, awkward_dir, text_like="%' OR '1'='1"
    ).isEmpty()
    assert queries.query_history_search(
        spark, awkward_dir, statuses=["x') OR ('1'='1"]
    ).isEmpty()


def test_search_limit_returns_earliest_matches(spark, awkward_dir):
    matches_df = queries.query_history_search(spark, awkward_dir, limit=2)
    assert collect_tuples(matches_df, "place", "query_id") == [(1, "q1"), (2, "q3")]


def test_archiving_is_idempotent(spark, awkward_dir, warehouse):
    first_result = collect_tuples(
        queries.surrogate_keys_union(spark, awkward_dir, warehouse=warehouse)
    )
    assert (
        collect_tuples(
            queries.surrogate_keys_union(
                spark, awkward_dir, cutoffs=[], warehouse=warehouse
            )
        )
        == first_result
    )
    assert spark.table("archived_statements").count() == len(
        table(awkward_dir, "query_history")
    )
