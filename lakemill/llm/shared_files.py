"""Helpers for tasks to write and memory-map files directly in a directory shared by all executors.

The directory can be a local mount or on any filesystem Arrow supports, such as HDFS or S3.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from lakemill.sources.workers import resolve_arrow_path


def make_attempt_file_name(prefix: str) -> str:
    """Return a file name unique to this task attempt.

    The task emits the name as a row, and readers use those rows as a manifest. A failed or duplicate attempt
    therefore cannot corrupt a file or add one to the output.
    """
    return f"{prefix}-{uuid.uuid4().hex}.arrows"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = resolve_arrow_path(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. Every task attempt must write the same content."""
    temp_path = make_attempt_file_name(path)
    with create(temp_path) as file:
        yield file
    filesystem, fs_path = resolve_arrow_path(path)
    filesystem.move(resolve_arrow_path(temp_path)[1], fs_path)


def read_buffer(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is on a local mount and read into memory otherwise."""
    filesystem, fs_path = resolve_arrow_path(path)
    with (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    ) as file:
        return file.read_buffer()


def read_parquet(path: str) -> pa.Table:
    """Read a small Parquet table without Spark."""
    filesystem, fs_path = resolve_arrow_path(path)
    return pq.read_table(fs_path, filesystem=filesystem)
