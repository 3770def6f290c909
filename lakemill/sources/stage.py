"""Readers for stages, the locations that hold files to be loaded.

Loads take a stage as a DataFrame with one row per file, which they filter and join before any file is read.
A folder stage is a file listing with a ``path`` column. A packed stage (a Parquet table of many small files) and a
stream hold the ``content`` inline, as in ``STAGE_SCHEMA``. These functions return the same columns for either kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.times import from_unix_micros
from lakemill.sources import folders
from lakemill.sources.arrivals import create_file_stream_reader
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.tables import read_for_parsing, read_table

STAGE_SCHEMA = "file_name string, last_modified timestamp_ntz, content string"
LISTING_COLUMNS = ("file_name", "last_modified", "size_bytes")
# Matches paths in which any component starts with a dot or an underscore.
_HIDDEN_NAME_PATTERN = "(^|/)[._]"


def read_named_stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stage ``name`` from its subfolder of ``data_dir`` if that exists, otherwise from its packed table."""
    folder = f"{data_dir}/{name}"
    return (
        read_stage(spark, folder)
        if HadoopPath(spark, folder).exists()
        else read_for_parsing(spark, data_dir, name)
    )


def list_named_stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``list_stage_files`` for the stage that ``read_named_stage`` reads."""
    folder = f"{data_dir}/{name}"
    is_packed = not HadoopPath(spark, folder).exists()
    return list_stage_files(
        read_table(spark, data_dir, name) if is_packed else read_stage(spark, folder)
    )


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """List all files currently under ``folder`` by relative path, including empty and hidden files.

    A file is opened only if a load needs it. It may be uncompressed, or compressed with gzip, bzip2 or Zstandard.
    """
    return folders.list_folder(spark, folder)


def stream_stage(
    spark: SparkSession, folder: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under ``folder`` as they arrive, using Spark's file source.

    Spark infers compression from the file extension and skips the files that ``find_files_skipped_by_stream`` returns.
    """
    reader = (
        create_file_stream_reader(spark, max_bytes_per_batch)
        .format("text")
        .options(wholetext=True, recursiveFileLookup=True)
    )
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    prefix = HadoopPath(spark, folder).absolute_path().rstrip("/") + "/"
    return reader.load(folder).select(
        F.substr(path, F.lit(len(prefix) + 1)).alias("file_name"),
        from_unix_micros(F.unix_micros("_metadata.file_modification_time")).alias(
            "last_modified"
        ),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.md5("value").alias("file_md5"),
        F.make_valid_utf8("value").alias("content"),
    )


def find_files_skipped_by_stream(
    listing: DataFrame, include_hidden: bool = True
) -> DataFrame:
    """Return the files that Spark's file source skips: empty files and, with ``include_hidden``, hidden files."""
    is_hidden = F.col("file_name").rlike(_HIDDEN_NAME_PATTERN)
    return listing.filter(
        F.when(is_hidden, include_hidden).otherwise(F.col("size_bytes") == 0)
    )


def is_folder_stage(files: DataFrame) -> bool:
    """Return whether a stage's rows reference files in storage rather than inline content."""
    return "path" in files.columns


def list_stage_files(files: DataFrame) -> DataFrame:
    """Return a stage's ``LISTING_COLUMNS``. No file is opened, but a packed table without sizes must be scanned."""
    return (files if is_folder_stage(files) else _measured(files)).select(
        *LISTING_COLUMNS
    )


def file_versions(files: DataFrame) -> DataFrame:
    """Return the listing with ``file_md5``, the hash of each file's decompressed content."""
    return (
        folders.with_hashes(files) if is_folder_stage(files) else _measured(files)
    ).select(*LISTING_COLUMNS, "file_md5")


def read_whole_files(files: DataFrame) -> DataFrame:
    """Return the ``file_versions`` columns with each file's full ``content``."""
    return folders.with_contents(files) if is_folder_stage(files) else _measured(files)


def line_pieces(files: DataFrame) -> DataFrame:
    """Return the ``file_versions`` columns with line-aligned ``content`` chunks and their ``lines_before`` offsets."""
    if is_folder_stage(files):
        return folders.with_line_chunks(files, folders.PIECE_BYTES)
    return _measured(files).withColumn("lines_before", F.lit(0))


def _measured(packed_stage: DataFrame) -> DataFrame:
    metadata_columns = {
        "size_bytes": F.octet_length("content").cast("bigint"),
        "file_md5": F.md5("content"),
    }
    return packed_stage.withColumns(
        {
            name: value
            for name, value in metadata_columns.items()
            if name not in packed_stage.columns
        }
    )
