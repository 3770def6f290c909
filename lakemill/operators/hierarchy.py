"""Resolve the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import union_all

# Pointer jumps between materializations. Three jumps quadruple the distance a pointer covers.
_JUMPS_PER_PASS = 3


def find_roots(edges_df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return each node's ``root`` and its ``depth`` below that root.

    ``edges_df`` has one row per node, and ``parent`` references another node or is null for a root. Both results
    are null for a node whose ancestor chain contains a cycle. There is no limit on depth.

    Uses pointer jumping: each node repeatedly replaces its ancestor pointer with that ancestor's pointer, so the
    number of passes is logarithmic in the depth. Resolved nodes are not materialized again.
    """
    is_root = F.col(parent).isNull()
    pointers_df = materialize(
        edges_df.select(
            node,
            F.coalesce(parent, node).alias("root"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("arrived"),
        ),
        "pointers",
    )
    resolved_dfs = []
    while True:
        status_counts = dict(pointers_df.groupBy("arrived").count().collect())
        # Depths are contiguous, so if a pass resolves no nodes, all remaining nodes are in or descend from a cycle.
        if not (status_counts.get(True) and status_counts.get(False)):
            break
        all_nodes_df = union_all([*resolved_dfs, pointers_df])
        resolved_dfs.append(pointers_df.filter("arrived"))
        pointers_df = materialize(
            _jump_pointers(pointers_df.filter("NOT arrived"), all_nodes_df, node),
            "pointers",
        )
    is_resolved = F.col("arrived")
    return union_all([*resolved_dfs, pointers_df]).select(
        node,
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def _jump_pointers(
    unresolved_df: DataFrame, all_nodes_df: DataFrame, node: str
) -> DataFrame:
    ancestors_df = all_nodes_df.toDF("_ancestor", "_next", "_further", "_next_is_root")
    for _ in range(_JUMPS_PER_PASS):
        unresolved_df = lookup(
            unresolved_df, ancestors_df, {"root": "_ancestor"}
        ).select(
            node,
            F.col("_next").alias("root"),
            (F.col("depth") + F.col("_further")).alias("depth"),
            F.col("_next_is_root").alias("arrived"),
        )
    return unresolved_df
