"""Per-table load status derived from the account-wide load history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET = ("table_catalog_name", "table_schema_name", "table_name")


def latest_load_status(copy_history_df: DataFrame) -> DataFrame:
    """Return the file count, total attempts and latest load time by target table and each file's latest status.

    Ties on load time are broken by the greatest status. Duplicate rows count as a single attempt.
    """
    per_file_df = (
        copy_history_df.distinct()
        .groupBy(*TARGET, "file_name")
        .agg(
            F.max(F.struct("last_load_time", "status")).alias("latest"),
            F.count("*").alias("attempts"),
        )
    )
    return per_file_df.groupBy(*TARGET, "latest.status").agg(
        F.count("*").alias("files"),
        F.sum("attempts").alias("attempts"),
        F.max("latest.last_load_time").alias("newest_load_time"),
    )
