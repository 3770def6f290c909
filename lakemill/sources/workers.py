"""Helpers for Python code on executors: library distribution and file system access."""

from __future__ import annotations

import io
import os
import re
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so that it need not be installed there."""
    if spark.sparkContext not in _shipped_contexts:
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_modules(archive, resources.files("lakemill"), "lakemill")
        path = f"{new_scratch_path(spark, 'library')}.zip"
        HadoopPath(spark, path).create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it.

    Supports locally mounted paths and any store that PyArrow supports, such as HDFS or S3.
    """
    path = re.sub("^file:(//)?", "", path)
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _add_modules(archive: zipfile.ZipFile, package: Traversable, name: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
