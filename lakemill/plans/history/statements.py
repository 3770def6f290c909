"""Search, aggregate and archive query history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.times import start_of_hour, timestamp_literal
from lakemill.operators.changes import filter_new_rows
from lakemill.operators.keys import append_with_sequential_keys
from lakemill.operators.ordering import top_n_rows, number_rows
from lakemill.operators.rollup import roll_up
from lakemill.operators.views import publish_view
from lakemill.session import run_concurrently
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Warehouse

SUCCESS, FAIL = "SUCCESS", "FAIL"
CHRONOLOGICAL_ORDER = ("start_time", "query_id")

# Archive tables and their initial surrogate keys. Both sequences increment by two, so their keys never collide.
STANDARD = "archive.standard"
TRANSIENT = "archive.transient"
FIRST_KEYS = {STANDARD: 1, TRANSIENT: 2}


@dataclass(frozen=True)
class SearchCriteria:
    """Query history filters, combined with AND. Values are passed as literals and never interpolated into SQL.

    ``text_like`` is a case-insensitive LIKE pattern. Both bounds of the time range are inclusive.
    """

    text_like: str | None = None
    statuses: Sequence[str] | None = None
    earliest: datetime | None = None
    latest: datetime | None = None
    filled_columns: Sequence[str] = ()

    def hits(self, history_df: DataFrame, limit: int | None = None) -> DataFrame:
        """Return all matching statements, or the first ``limit``, with a chronological row number in ``place``."""
        if self.text_like is not None:
            history_df = history_df.filter(F.col("query_text").ilike(self.text_like))
        if self.statuses is not None:
            history_df = history_df.filter(
                F.col("execution_status").isin(list(self.statuses))
            )
        if self.earliest is not None:
            history_df = history_df.filter(
                F.col("start_time") >= timestamp_literal(self.earliest)
            )
        if self.latest is not None:
            history_df = history_df.filter(
                F.col("start_time") <= timestamp_literal(self.latest)
            )
        for column in self.filled_columns:
            history_df = history_df.filter(F.isnotnull(column))
        if limit is None:
            # A sort reads its input twice, so materialize the matches to avoid rescanning the full history.
            return number_rows(
                materialize(history_df, "hits"), CHRONOLOGICAL_ORDER, "place"
            )
        return top_n_rows(history_df, CHRONOLOGICAL_ORDER, limit, "place")


def latest_failures(history_df: DataFrame, limit: int) -> DataFrame:
    """Return the failed statements with the highest query IDs, with their rank in ``place``."""
    return top_n_rows(
        history_df.filter(F.col("execution_status") == FAIL),
        [F.desc("query_id")],
        limit,
        "place",
    )


def recent_means(history_df: DataFrame, counts: Sequence[int]) -> DataFrame:
    """Average elapsed time and result rows over the latest n statements, for each n in ``counts``.

    Each n produces one row per database plus an overall row, which has a null database and also includes
    statements with no database. To avoid a global sort, hourly counts locate the hour containing the n-th latest
    statement. Only that hour is sorted; all later hours are included in full.
    """
    start_time = F.col("start_time")
    projected_df = history_df.select(
        *CHRONOLOGICAL_ORDER,
        "database_name",
        "total_elapsed_time",
        "rows_written_to_result",
    )
    hourly_counts = sorted(
        history_df.groupBy(start_of_hour(start_time)).count().collect(), reverse=True
    )

    def get_latest_statements(limit: int) -> DataFrame:
        for hour, row_count in hourly_counts:
            if row_count >= limit:
                is_later = start_time >= timestamp_literal(hour + timedelta(hours=1))
                boundary_hour_df = projected_df.filter(
                    (start_time >= timestamp_literal(hour)) & ~is_later
                )
                top_n_df = top_n_rows(
                    boundary_hour_df,
                    [F.desc(column) for column in CHRONOLOGICAL_ORDER],
                    limit,
                    "place",
                )
                return projected_df.filter(is_later).unionByName(top_n_df.drop("place"))
            limit -= row_count
        return projected_df

    recent_df = union_all(
        get_latest_statements(count).withColumn("last_n", F.lit(count).cast("bigint"))
        for count in set(counts)
    )
    means_df = roll_up(
        recent_df,
        ["last_n"],
        ["database_name"],
        "level",
        F.count("*").alias("queries"),
        F.avg("total_elapsed_time").alias("mean_elapsed_ms"),
        F.avg("rows_written_to_result").alias("mean_rows_written"),
    )
    return means_df.filter("level = 1 OR database_name IS NOT NULL").drop("level")


def archive_statements(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Archive new statements with chronological surrogate keys: odd for successes, even for all others."""
    is_success = F.col("execution_status").eqNullSafe(SUCCESS)
    statements_df = history_df.select(*CHRONOLOGICAL_ORDER, "execution_status")
    with warehouse.draft() as txn:

        def append_new_rows(table: str, df: DataFrame) -> None:
            new_rows_df = filter_new_rows(txn, table, df, ["query_id"])
            append_with_sequential_keys(
                txn,
                table,
                new_rows_df,
                "id",
                CHRONOLOGICAL_ORDER,
                FIRST_KEYS[table],
                step=len(FIRST_KEYS),
            )

        dfs_by_table = {
            STANDARD: statements_df.filter(is_success),
            TRANSIENT: statements_df.filter(~is_success),
        }
        run_concurrently(
            txn.spark,
            [partial(append_new_rows, table, df) for table, df in dfs_by_table.items()],
        )


def publish_archive(warehouse: Warehouse, view_name: str) -> DataFrame:
    """Publish a UNION ALL view of both archive tables, with each row's origin in ``source_table``."""
    snapshot = warehouse.snapshot()
    archive_dfs = (
        snapshot.read(table).withColumn("source_table", F.lit(table.rpartition(".")[2]))
        for table in FIRST_KEYS
    )
    return publish_view(union_all(archive_dfs), view_name)
