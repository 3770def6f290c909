"""Streaming readers for folders that continuously receive new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files a week older than the newest it has seen. Late-arriving files must still be loaded.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once. The byte limit splits a large backlog across micro-batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` using the given schema."""
    return (
        create_file_stream_reader(spark, max_bytes_per_batch)
        .schema(schema)
        .parquet(folder)
    )
