"""Trace run lineage by joining logged runs to query history and resolving their call hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.hierarchy import find_roots
from lakemill.operators.joins import join_on_any, lookup
from lakemill.operators.ordering import top_per_group

QUERY_ID_COLUMNS = ("parent_query_id", "current_query_id")


def join_runs_to_statements(
    log_df: DataFrame, query_history_df: DataFrame
) -> DataFrame:
    """Join each run to query history on its current or parent query ID. Only the matching ID column is populated."""
    return join_on_any(log_df, QUERY_ID_COLUMNS, query_history_df, "query_id").select(
        "event_log_id",
        "query_id",
        "customer_code",
        "category",
        *(
            F.when(F.col(join_key) == F.col("query_id"), F.col(join_key)).alias(
                join_key
            )
            for join_key in QUERY_ID_COLUMNS
        ),
        (F.col("total_elapsed_time") / 1000).alias("elapsed_seconds"),
        "warehouse_name",
        "warehouse_size",
        "warehouse_type",
        "cluster_number",
        "execution_status",
    )


def find_callers(log_df: DataFrame) -> DataFrame:
    """Return each run's ``caller``: the lowest ID among other runs whose current query is this run's parent query."""
    run_id = F.col("event_log_id")
    # Keep the two lowest IDs per query so that the lowest run can fall back to the second instead of itself.
    query_runs_df = log_df.select("current_query_id", run_id).filter(
        "current_query_id IS NOT NULL"
    )
    lowest_two_df = top_per_group(
        query_runs_df, ["current_query_id"], [run_id], 2, "place"
    )
    candidates_df = lowest_two_df.groupBy("current_query_id").agg(
        F.min(run_id).alias("lowest"), F.max(run_id).alias("second")
    )
    caller_id = F.coalesce(
        F.nullif(F.col("lowest"), run_id), F.nullif(F.col("second"), run_id)
    )
    child_runs_df = log_df.select(run_id, "parent_query_id")
    return lookup(
        child_runs_df, candidates_df, {"parent_query_id": "current_query_id"}
    ).select(run_id, caller_id.alias("caller"))


def find_root_callers(log_df: DataFrame) -> DataFrame:
    """Return each run's root caller and depth in the call hierarchy, or nulls if the call chain has a cycle."""
    roots_df = find_roots(find_callers(log_df), "event_log_id", "caller")
    return roots_df.select(
        "event_log_id", F.col("root").alias("root_log_id"), F.col("depth").cast("int")
    )
