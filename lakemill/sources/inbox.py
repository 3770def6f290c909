"""A temporary stage that a job creates and populates itself, and can therefore safely purge."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemill.sources import folders
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import materialize, get_shared_folder
from lakemill.sources.stage import read_stage, stream_stage
from lakemill.sources.tables import empty_table
from lakemill.sources.workers import resolve_arrow_path


class Inbox:
    """A stage backed by a new folder in shared scratch space, retained until the application ends.

    The library only deletes files it created, so this is the only kind of stage that a load can purge. The inbox
    generates its own folder and internal file names, and maps them to the original names in a table.
    No argument, setting or file name can therefore redirect it to another path.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = HadoopPath(spark, get_shared_folder(spark)).make_temporary_child(
            "inbox"
        )
        self._received = empty_table(
            spark, "file_name string, last_modified timestamp_ntz, own_name string"
        )

    def receive(self, files: DataFrame) -> None:
        """Write the files of a packed stage to the inbox, superseding earlier files with the same name."""
        folder = self._folder
        written_df = folders.write_files(
            files, lambda _: f"{folder}/{uuid.uuid4().hex}"
        )
        mapping_df = written_df.select(
            "file_name",
            "last_modified",
            F.substring_index("path", "/", -1).alias("own_name"),
        )
        self._received = materialize(
            self._received.join(mapping_df, "file_name", "left_anti").union(mapping_df),
            "received",
        )

    def files(self) -> DataFrame:
        """Return a stage of the files currently in storage, materialized because a load reads it several times."""
        return materialize(
            self._under_given_names(read_stage(self._spark, self._folder)), "staged"
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive. Call ``receive`` between streaming runs, not during one."""
        return self._under_given_names(
            stream_stage(self._spark, self._folder, max_bytes_per_batch)
        )

    def discard(self, file_names: DataFrame) -> None:
        """Delete the files received under the given ``file_name`` values. Unknown names are ignored."""
        folder = self._folder

        def delete_files(rows: Iterator[Row]) -> None:
            filesystem, base_path = resolve_arrow_path(folder)
            for row in rows:
                if filesystem.get_file_info(f"{base_path}/{row.own_name}").is_file:
                    filesystem.delete_file(f"{base_path}/{row.own_name}")

        # Prune the name mapping too, or every later listing would be joined against all files ever received.
        # Update it last, so that an interruption leaves no orphaned files.
        remaining_df = materialize(
            self._received.join(file_names, "file_name", "left_anti"), "received"
        )
        self._received.select("own_name").join(
            remaining_df, "own_name", "left_anti"
        ).foreachPartition(delete_files)
        self._received = remaining_df

    def _under_given_names(self, stage: DataFrame) -> DataFrame:
        stored_df = stage.drop("last_modified").withColumnRenamed(
            "file_name", "own_name"
        )
        return stored_df.join(self._received, "own_name").drop("own_name")
