"""Predefined queries over a data directory containing the ``query_history`` and ``copy_history`` tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.times import build_period_conditions
from lakemill.operators.routines import PartitionRoutine, apply_and_merge
from lakemill.operators.statistics import describe, describe_approximately
from lakemill.plans.history import statements
from lakemill.plans.history.loads import latest_load_status
from lakemill.sources.tables import read_table
from lakemill.sources.warehouse import Warehouse

HISTORY = "query_history"
MEASURES = (
    "total_elapsed_time",
    "bytes_scanned",
    "rows_written_to_result",
    "cluster_number",
)


def failed_queries_top(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the failed statements with the highest query IDs."""
    failures_df = statements.latest_failures(
        read_table(spark, data_dir, HISTORY), count
    )
    output_columns = (
        "query_id",
        "query_text",
        "warehouse_name",
        "start_time",
        "total_elapsed_time",
    )
    return failures_df.select(F.col("place").cast("int"), *output_columns)


def query_history_search(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = HISTORY,
    text_like: str = "%car_repairs%",
    statuses: Sequence[str] = (statements.SUCCESS, statements.FAIL),
    earliest: datetime = datetime(2025, 8, 1),
    latest: datetime = datetime(2025, 9, 1),
    limit: int | None = None,
) -> DataFrame:
    """Filter statements that ran on a warehouse by text, status and start time, and number them chronologically."""
    output_columns = (
        "query_id",
        "query_text",
        "execution_status",
        "warehouse_name",
        "start_time",
    )
    criteria = statements.SearchCriteria(
        text_like, statuses, earliest, latest, filled_columns=["warehouse_name"]
    )
    return criteria.hits(
        read_table(spark, data_dir, table).select(*output_columns), limit
    ).select("place", *output_columns)


def mean_elapsed_by_database(
    spark: SparkSession, data_dir: str, *, counts: Sequence[int] = (1_000, 1_000_000)
) -> DataFrame:
    """Average elapsed time and result rows over the latest n statements, per database and overall, for each n."""
    return statements.recent_means(read_table(spark, data_dir, HISTORY), counts)


def summary_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "warehouse_name",
    columns: Sequence[str] = MEASURES,
    routine: PartitionRoutine | None = None,
) -> DataFrame:
    """Compute query history summary statistics per key, using exact quartiles or a custom ``routine``."""
    history_df = read_table(spark, data_dir, HISTORY)
    if routine:
        return apply_and_merge(history_df.select(key, *columns), [key], *routine)
    return describe(history_df, [key], columns)


def summary_stats_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "warehouse_name",
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute query history summary statistics per key in a single scan, using approximate quartiles."""
    return describe_approximately(read_table(spark, data_dir, HISTORY), [key], columns)


def surrogate_keys_union(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = (datetime(2025, 8, 20),),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Archive query history by period with odd and even surrogate keys, and return the union view of both tables."""
    warehouse = warehouse or Warehouse.temporary(spark)
    history_df = read_table(spark, data_dir, HISTORY)
    for period_condition in build_period_conditions(F.col("start_time"), cutoffs):
        statements.archive_statements(warehouse, history_df.filter(period_condition))
    return statements.publish_archive(warehouse, "archived_statements").select(
        "id", "source_table", "query_id"
    )


def load_history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status of each file's latest load attempt by target table."""
    return latest_load_status(read_table(spark, data_dir, "copy_history"))
