"""List, hash and read the files in a folder on the executors.

Spark's built-in file sources list on one machine, skip empty files and names starting with ``.`` or ``_``, and do not
accept a DataFrame of paths. A load must account for every file and open only the new ones, so the listing here is a
regular DataFrame, and tasks open only the files that remain after filters and joins. Spark still does all the parsing.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemill.functions.times import from_unix_micros
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import create_literal_table, union_all
from lakemill.sources.workers import resolve_arrow_path, ship_library

FOLDERS_PER_TASK = 500
PIECE_BYTES = 16 << 20

_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 1 << 16
# Magic bytes that identify each compression codec.
_CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\(\xb5/\xfd",
}
_SIGNATURE_BYTES = 10


def list_folder(
    spark: SparkSession, folder: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """List the relative ``file_name``, ``last_modified``, ``size_bytes`` and ``path`` of every file under ``folder``.

    Each task scans up to ``folders_per_task`` folders and defers any others it discovers to the next pass.
    """
    root = HadoopPath(spark, folder).qualified().rstrip("/")

    def walk(start: str) -> Iterator[tuple]:
        filesystem, base_path = resolve_arrow_path(root)
        queue, listed_count = [start], 0
        while listed_count < min(len(queue), folders_per_task):
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{queue[listed_count]}")
            ):
                name = queue[listed_count] + entry.base_name
                if entry.type == fs.FileType.Directory:
                    queue.append(f"{name}/")
                elif entry.is_file:
                    yield name, entry.mtime_ns // 1000, entry.size
            listed_count += 1
        yield from ((name, None, None) for name in queue[listed_count:])

    pending_df = create_literal_table(spark, [("",)], "start string")
    pending_count = 1
    listings = []
    while pending_count:
        repartitioned_df = pending_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism)
        )
        entries_df = _flat_map_rows(
            repartitioned_df,
            walk,
            ["start"],
            "file_name string, micros long, size_bytes long",
        )
        listings.append(materialize(entries_df.drop("start"), "listing"))
        pending_df = (
            listings[-1].where("size_bytes IS NULL").selectExpr("file_name AS start")
        )
        pending_count = pending_df.count()
    last_modified = from_unix_micros(F.col("micros"))
    path = F.concat(F.lit(f"{root}/"), "file_name")
    files_df = union_all(listings).where("size_bytes IS NOT NULL")
    return files_df.select(
        "file_name",
        last_modified.alias("last_modified"),
        "size_bytes",
        path.alias("path"),
    )


def with_hashes(listing: DataFrame) -> DataFrame:
    """Add ``file_md5``, computed by streaming each file's decompressed bytes."""

    def hash_file(path: str) -> Iterator[tuple]:
        with _open_decompressed(path) as stream:
            md5 = hashlib.md5()
            while chunk := stream.read(PIECE_BYTES):
                md5.update(chunk)
        yield (md5.hexdigest(),)

    return _flat_map_rows(
        _repartition_by_size(listing, "size_bytes"),
        hash_file,
        ["path"],
        "file_md5 string",
    )


def with_compression(listing: DataFrame) -> DataFrame:
    """Add the ``codec`` detected from each file's magic bytes, or null for an uncompressed file."""

    def read_codec(path: str) -> Iterator[tuple]:
        filesystem, fs_path = resolve_arrow_path(path)
        with filesystem.open_input_file(fs_path) as file:
            yield (_detect_codec(file),)

    repartitioned_df = _repartition_by_size(
        listing.withColumn("bytes_read", F.lit(_SIGNATURE_BYTES)), "bytes_read"
    ).drop("bytes_read")
    return _flat_map_rows(repartitioned_df, read_codec, ["path"], "codec string")


def with_contents(listing: DataFrame) -> DataFrame:
    """Add ``file_md5`` and each file's full text as ``content``. Invalid UTF-8 bytes are replaced."""

    def read_file(path: str) -> Iterator[tuple]:
        with _open_decompressed(path) as stream:
            content = stream.read()
        yield hashlib.md5(content).hexdigest(), content

    repartitioned_df = _repartition_by_size(listing, "size_bytes", for_parsing=True)
    return _decode_content(
        _flat_map_rows(
            repartitioned_df, read_file, ["path"], "file_md5 string, content binary"
        )
    )


def with_line_chunks(listing: DataFrame, chunk_bytes: int = PIECE_BYTES) -> DataFrame:
    """Like ``with_contents``, but return one row per line-aligned chunk, with its line offset in ``lines_before``.

    One task streams each file to hash it and find the chunk boundaries. Uncompressed files can then be read in
    parallel, while a compressed file is read by a single task. The job fails if a file changes between the passes.
    """

    def compute_splits(path: str) -> list[tuple]:
        md5, splits, offset, lines_before, file_checksum = hashlib.md5(), [], 0, 0, 0
        with _open_decompressed(path) as stream:
            for chunk in _iter_line_chunks(stream, chunk_bytes):
                md5.update(chunk)
                if stream.seekable():
                    splits.append((offset, len(chunk), lines_before, zlib.crc32(chunk)))
                else:
                    file_checksum = zlib.crc32(chunk, file_checksum)
                offset, lines_before = offset + len(chunk), lines_before + chunk.count(
                    b"\n"
                )
        return [
            (md5.hexdigest(), *split)
            for split in splits or [(0, offset, 0, file_checksum)]
        ]

    def read_split(
        path: str, offset: int, length: int, lines_before: int, expected_checksum: int
    ) -> Iterator[tuple]:
        checksum = 0
        with _open_decompressed(path) as stream:
            for chunk in _iter_line_chunks(
                stream.get_stream(offset, length) if stream.seekable() else stream,
                chunk_bytes,
            ):
                yield lines_before, chunk
                lines_before, checksum = lines_before + chunk.count(b"\n"), zlib.crc32(
                    chunk, checksum
                )
        if checksum != expected_checksum:
            raise OSError(f"{path} changed while it was being read")

    split_columns = ("offset", "length", "lines", "check")
    split_schema = f"file_md5 string, {' long, '.join(split_columns)} long"
    splits_df = materialize(
        _flat_map_rows(
            _repartition_by_size(listing, "size_bytes"),
            compute_splits,
            ["path"],
            split_schema,
        ),
        "spans",
    )
    repartitioned_df = _repartition_by_size(splits_df, "length", for_parsing=True)
    chunks_df = _flat_map_rows(
        repartitioned_df,
        read_split,
        ["path", *split_columns],
        "lines_before int, content binary",
    )
    return _decode_content(chunks_df.drop(*split_columns))


def write_files(
    files: DataFrame, get_path: Callable[[str], str], compression: str | None = None
) -> DataFrame:
    """Write each row's ``content`` to ``get_path(file_name)`` and return the rows with that ``path`` in its place."""

    def write_file(name: str, content: str) -> Iterator[tuple]:
        path = get_path(name)
        filesystem, fs_path = resolve_arrow_path(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        with filesystem.open_output_stream(fs_path, compression=compression) as file:
            file.write(content.encode())
        yield (path,)

    return materialize(
        _flat_map_rows(files, write_file, ["file_name", "content"], "path string").drop(
            "content"
        ),
        "written",
    )


def _repartition_by_size(
    rows: DataFrame, size: str, *, for_parsing: bool = False
) -> DataFrame:
    """Repartition based on the total file bytes in the ``size`` column. Spark only sees the small metadata rows.

    Only parsing is slow enough to justify using every core. For hashing, task startup can cost more than the work.
    """
    row_count, total_bytes = rows.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col(size) + _FILE_OPEN_COST_BYTES))
    ).first()
    num_tasks = max(
        math.ceil(total_bytes / _BYTES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism if for_parsing else 1,
    )
    return rows.repartition(max(min(num_tasks, row_count), 1))


def _flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arguments: list[str],
    added_schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the ``arguments`` columns, appending each result to its input row as ``added_schema``."""
    ship_library(rows.sparkSession)
    added_fields = StructType.fromDDL(added_schema)
    arrow_schema = to_arrow_schema(added_fields)

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        return pa.record_batch(
            [*batch.take(list(row_indices)).columns, *columns],
            pa.schema([*batch.schema, *arrow_schema]),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in arguments))
            ):
                for result in func(*values):
                    results.append((row_index, *result))
                    buffered_bytes += _FILE_OPEN_COST_BYTES + sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                    if buffered_bytes >= PIECE_BYTES:
                        yield build_output_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    return rows.mapInArrow(process_batches, StructType([*rows.schema, *added_fields]))


def _decode_content(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


@contextmanager
def _open_decompressed(path: str) -> Iterator[pa.NativeFile]:
    """Open a file, decompressing it if needed. The codec is detected from magic bytes, not the file extension."""
    filesystem, fs_path = resolve_arrow_path(path)
    with filesystem.open_input_file(fs_path) as file:
        codec = _detect_codec(file)
        file.seek(0)
        yield pa.CompressedInputStream(file, codec) if codec else file


def _detect_codec(file: pa.NativeFile) -> str | None:
    header = file.read(_SIGNATURE_BYTES)
    return next(
        (
            codec
            for codec, signature in _CODEC_SIGNATURES.items()
            if re.match(signature, header)
        ),
        None,
    )


def _iter_line_chunks(stream: pa.NativeFile, size: int) -> Iterator[bytes]:
    """Yield one or more chunks of about ``size`` bytes. Every chunk but the last ends on a line boundary."""
    buffer = stream.read(size)
    while next_block := stream.read(size):
        end = buffer.rfind(b"\n") + 1
        if end:
            yield buffer[:end]
        buffer = buffer[end:] + next_block
    yield buffer
