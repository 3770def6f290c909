"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakemill.sources.filesystem import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each shared folder to the scratch subfolder this process created in it.
_scratch_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Data written there is retained until the application ends."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = HadoopPath(
            spark, shared_folder
        ).make_temporary_child("lakemill")
    return f"{_scratch_folders[shared_folder]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, keeps non-deterministic results stable across retries, and gives the optimizer
    accurate size statistics. Unlike a cache, it survives executor loss and supports column pruning.
    """
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the context exits. Use for large, short-lived tables."""
    spark = rows.sparkSession
    with HadoopPath(spark, get_shared_folder(spark)).passing_child(
        "lakemill"
    ) as folder:
        yield materialize_to_parquet(rows, f"{folder}/{label}")


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffle_space(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as each write finishes, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
