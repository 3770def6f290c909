"""Basic file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Other schemes are object stores, where a rename is a copy but an upload is atomic.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")


class HadoopPath:
    """A file or folder, accessed through Hadoop for consistent behavior on local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme and host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def total_bytes(self) -> int:
        """Return the size of the file, or the total size of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the entire content of a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file with the same guarantees as ``create``."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_path = self._unfinished()
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def replace_text(self, text: str) -> None:
        """Atomically overwrite a small file, so that readers see either the old text or the new."""
        scheme = self._system.getUri().getScheme()
        # Bypass local checksums: they live in a sidecar file that cannot be updated atomically with the data.
        filesystem = (
            self._system.getRawFileSystem() if scheme == "file" else self._system
        )
        write_path = (
            self._unfinished() if scheme in _ATOMIC_RENAME_SCHEMES else self._path
        )
        with closing(filesystem.create(write_path, True)) as stream:
            stream.write(text.encode())
        if scheme in _ATOMIC_RENAME_SCHEMES and not filesystem.rename(
            write_path, self._path
        ):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(
                filesystem.getUri(), filesystem.getConf()
            ).rename(write_path, self._path, options)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        child = HadoopPath(self._spark, f"{self._text}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child._path)
        self._system.deleteOnExit(child._path)
        return child.qualified()

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        child = self.make_temporary_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(HadoopPath(self._spark, child)._path, True)

    def _unfinished(self) -> JavaObject:
        return self._path.suffix(f".{uuid.uuid4().hex}.unfinished")
