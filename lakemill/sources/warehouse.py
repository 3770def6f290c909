"""Named Parquet tables with staged writes and atomic commits.

Plain Parquet cannot be overwritten safely: a job that fails midway leaves neither the old rows nor the new.
So every write goes to a new folder, and a small manifest file lists the folders that make up each table::

    with warehouse.draft() as txn:
        txn.append("raw.orders", orders)
        txn.replace("report.totals", totals)

Readers see both changes once the block exits, and neither if it fails. A folder is included in full or not at all,
so any Parquet reader can read a table's ``paths``. This is not a full transactional table format: there is no
version history and no locking. Only one process may write to a warehouse at a time, and concurrent transactions
in its threads must modify different tables.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import new_scratch_path
from lakemill.sources.tables import empty_table

PartitionValue = date | int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROUTE_COLUMN = "route"


class UnknownTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class TableEntry:
    """A table's manifest entry: its definition and data folders.

    ``folders`` maps each folder to its write version, which incremental jobs use to find new rows.
    ``last_rewrite`` is the version of the latest write that was not append-only.
    """

    schema: dict
    partition_by: str | None = None
    folders: Mapping[str, int] = field(default_factory=dict)
    last_write: int = 0
    last_rewrite: int = 0
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)


def source_folder() -> Column:
    """Return the source folder of each warehouse table row, in the format ``Transaction.rewrite`` expects."""
    return F.regexp_extract("_metadata.file_path", ".*/(write=.*)/", 1)


class Snapshot:
    """A point-in-time view of the tables in a warehouse.

    ``marks`` holds the offsets of incremental jobs, which are committed atomically with their output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, TableEntry],
        marks: Mapping[str, int],
    ):
        self.spark = spark
        self.root = root
        self.tables = dict(tables)
        self.marks = dict(marks)
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def entry(self, name: str) -> TableEntry:
        """Return the table's manifest entry, or raise ``UnknownTableError``."""
        if name not in self.tables:
            raise UnknownTableError(f"There is no table {name} in {self.root}")
        return self.tables[name]

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self.entry(name).schema)

    def last_write(self, name: str) -> int:
        """Return the table's latest write version, or 0 if the table does not exist."""
        return self.tables[name].last_write if name in self.tables else 0

    def read(
        self,
        name: str,
        *,
        after_write: int = 0,
        partitions: Collection[PartitionValue] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by write version or partition. Folders are pruned before file listing."""
        folders = [
            folder
            for folder, version in self.entry(name).folders.items()
            if version > after_write
        ]
        return self._read(name, _prune_partitions(folders, partitions))

    def paths(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> list[str]:
        """Return the data folder paths of a table or the given partitions. Folder names encode partition values."""
        return [
            f"{self.root}/{folder}"
            for folder in _prune_partitions(list(self.entry(name).folders), partitions)
        ]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read table folders. They are immutable, so scans are memoized to avoid repeated file listing."""
        cache_key = (name, *folders)
        if not folders or cache_key not in self._scans:
            options = (
                {"basePath": f"{self.root}/{_get_table_folder(name)}"}
                if self.entry(name).partition_by
                else {}
            )
            self._scans[cache_key] = self.read_folders(
                folders, self.schema(name), **options
            )
        return self._scans[cache_key]

    def read_folders(
        self, folders: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        """Read warehouse folders with the given schema."""
        if not folders:
            return empty_table(self.spark, schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.select(*schema.names) if options else df


class Transaction(Snapshot):
    """A set of staged, uncommitted changes. Reads within the transaction see its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.tables, base.marks)
        self.base = base

    def last_written(self, name: str) -> DataFrame:
        """Read the table's latest write back from storage to avoid recomputing it."""
        return self.read(name, after_write=self.last_write(name) - 1)

    def was_rewritten(self, source: str, target: str) -> bool:
        """Return whether ``source`` was rewritten after the offset of ``target``, which then needs a full refresh."""
        return self.exists(source) and self.entry(source).last_rewrite > self.marks.get(
            _offset_key(source, target), 0
        )

    def unseen_rows(
        self, source: str, target: str, from_start: bool = False
    ) -> DataFrame | None:
        """Return the rows written to ``source`` after the offset of ``target``, and advance the offset.

        Returns None if there are no new writes. Rewritten rows are returned again, so callers should do a full
        refresh when ``was_rewritten`` is true.
        """
        offset = self._catch_up(source, target, from_start)
        return (
            self.read(source, after_write=offset)
            if self.last_write(source) > offset
            else None
        )

    def unseen_partitions(self, source: str, target: str) -> set[str]:
        """Return the ``source`` partitions written or emptied after the offset of ``target``, and advance the offset.

        Both tables must use the same partitioning.
        """
        offset = self._catch_up(source, target)
        folders = self.entry(source).folders
        emptied = set(map(_parse_partition_value, self.entry(target).folders)) - set(
            map(_parse_partition_value, folders)
        )
        return emptied | {
            _parse_partition_value(folder)
            for folder, version in folders.items()
            if version > offset
        }

    def create(
        self, name: str, schema: str, defaults: Mapping[str, str] | None = None
    ) -> None:
        """Create an empty table from a DDL schema if it does not exist.

        ``varchar`` columns are stored as strings, with their maximum length enforced on load. ``insert_rows`` fills
        omitted columns from ``defaults``.
        """
        columns = StructType.fromDDL(schema)
        if not set(defaults or ()) <= set(columns.names):
            raise ValueError(
                f"A default is given for a column that {name} does not have"
            )
        lengths = {
            col.name: col.dataType.length
            for col in columns
            if isinstance(col.dataType, VarcharType)
        }
        string_fields = {
            col_name: StructField(col_name, StringType()) for col_name in lengths
        }
        storage_schema = StructType(
            [string_fields.get(col.name, col) for col in columns]
        )
        self.tables.setdefault(
            name,
            TableEntry(
                storage_schema.jsonValue(),
                max_lengths=lengths,
                defaults=dict(defaults or {}),
            ),
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table. A new table is partitioned by the date or integer column ``partition_by``."""
        self._declare(name, rows.schema, partition_by)
        self._point_to(name, self._write(name, rows, self.tables[name].partition_by))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a table. ``rows`` may be derived from the table itself."""
        folders = self._write(name, rows, partition_by)
        previous_entry = self.tables.get(name, TableEntry({}))
        self.tables[name] = replace(
            previous_entry, schema=rows.schema.jsonValue(), partition_by=partition_by
        )
        self._point_to(name, folders, instead_of=previous_entry.folders)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        also: Collection[PartitionValue] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any other partitions listed in ``also``."""
        self._declare(name, rows.schema, partition_by)
        new_folders = self._write(name, rows, partition_by)
        stale_folders = _prune_partitions(
            list(self.tables[name].folders),
            [*map(_parse_partition_value, new_folders), *also],
        )
        self._point_to(name, new_folders, instead_of=stale_folders)

    def clear(self, name: str) -> None:
        """Truncate a table if it exists, preserving its schema."""
        if self.exists(name) and self.entry(name).folders:
            self._point_to(name, [], instead_of=self.entry(name).folders)

    def rewrite(
        self,
        name: str,
        source_folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given folders with ``transform`` applied. Partitions are always rewritten in full."""
        entry = self.entry(name)
        stale_folders = [
            f"{_get_table_folder(name)}/{folder}" for folder in source_folders
        ]
        if entry.partition_by:
            stale_folders = _prune_partitions(
                list(entry.folders), list(map(_parse_partition_value, stale_folders))
            )
        transformed_df = transform(self._read(name, stale_folders))
        self._declare(name, transformed_df.schema, None)
        self._point_to(
            name,
            self._write(name, transformed_df, entry.partition_by),
            instead_of=stale_folders,
        )

    def write_routed(self, name: str, rows: DataFrame, route: Column) -> dict[str, str]:
        """Write rows partitioned by ``route`` in a single pass, and return the folders keyed by route value.

        The folders are written under table ``name``, but belong to no table until they are attached.
        """
        folders = self._write(
            name, rows.withColumn(_ROUTE_COLUMN, route), _ROUTE_COLUMN, gather=False
        )
        return {_parse_partition_value(folder): folder for folder in folders}

    def attach(self, name: str, folders: Sequence[str], schema: StructType) -> None:
        """Append folders that ``write_routed`` wrote for this table, exposing only the columns in ``schema``."""
        self._declare(name, schema, None)
        if self.tables[name].partition_by:
            raise ValueError(
                f"Folders cannot be attached to the partitioned table {name}"
            )
        self._point_to(name, folders)

    def _declare(self, name: str, schema: StructType, partition_by: str | None) -> None:
        entry = self.tables.setdefault(
            name, TableEntry(schema.jsonValue(), partition_by)
        )
        if _column_types(self.schema(name)) != _column_types(schema):
            raise ValueError(
                f"{name} is {self.schema(name).simpleString()}, not {schema.simpleString()}"
            )
        if partition_by not in (None, entry.partition_by):
            raise ValueError(f"{name} is not partitioned by {partition_by}")

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None, gather: bool = True
    ) -> list[str]:
        folder = f"{_get_table_folder(name)}/write={uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if partition_by and gather:
            # Rebalance to avoid writing one file per task in every partition. Skewed partitions are still split.
            rows = rows.hint("rebalance", partition_by)
        # Variant shredding only adds overhead here: documents are read in full and may have data-dependent keys.
        writer = rows.write.option("spark.sql.variant.inferShreddingSchema", "false")
        if not partition_by:
            writer.parquet(path)
            return [folder]
        writer.partitionBy(partition_by).parquet(path)
        return _list_partition_folders(self.spark, self.root, folder)

    def _point_to(
        self, name: str, folders: Sequence[str], instead_of: Collection[str] = ()
    ) -> None:
        entry = self.entry(name)
        dropped_folders = set(instead_of)
        new_version = entry.last_write + 1
        retained = {
            folder: version
            for folder, version in entry.folders.items()
            if folder not in dropped_folders
        }
        last_rewrite = new_version if dropped_folders else entry.last_rewrite
        self.tables[name] = replace(
            entry,
            folders=retained | dict.fromkeys(folders, new_version),
            last_write=new_version,
            last_rewrite=last_rewrite,
        )

    def _catch_up(self, source: str, target: str, from_start: bool = False) -> int:
        """Advance the offset of ``target`` to the latest ``source`` version, and return the offset to resume from."""
        offset_key = _offset_key(source, target)
        start_offset = 0 if from_start else self.marks.get(offset_key, 0)
        self.marks[offset_key] = self.last_write(source)
        return start_offset


class Warehouse:
    """A set of tables under one root folder. Names have the form ``layer.table``, such as ``clean.readings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, str(root)).qualified()
        self._pointer = HadoopPath(spark, f"{self.root}/_current.json")
        self._publishing = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's scratch space, which lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed state."""
        manifest = (
            json.loads(self._pointer.read_text())
            if self._pointer.exists()
            else {"tables": {}, "marks": {}}
        )
        tables = {
            name: TableEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot. Later commits do not affect the result."""
        return self.snapshot().read(name)

    def store(
        self, name: str, rows: DataFrame, *, if_absent: bool = False
    ) -> DataFrame:
        """Create or replace a table and return it. With ``if_absent``, an existing table is left unchanged."""
        with self.draft() as txn:
            if not (if_absent and txn.exists(name)):
                txn.replace(name, rows)
        return txn.read(name)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction, and commit it atomically if the block exits without an error."""
        txn = Transaction(self.snapshot())
        yield txn
        self._publish(txn)

    def unused_paths(self) -> list[str]:
        """List orphaned folders left by overwrites or failed jobs. Call this only when no job is running.

        Overwritten and deleted rows remain in these folders until the warehouse's owner removes them.
        """
        tables = self.snapshot().tables
        active_folders = {
            folder for entry in tables.values() for folder in entry.folders
        }
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}

        def find_orphans(parent: str) -> Iterator[str]:
            for folder in _list_partition_folders(self.spark, self.root, parent):
                if folder in active_parents:
                    yield from find_orphans(folder)
                elif folder not in active_folders:
                    yield folder

        return sorted(
            f"{self.root}/{folder}"
            for table_root in set(map(_get_table_folder, tables))
            for folder in find_orphans(table_root)
        )

    def _publish(self, txn: Transaction) -> None:
        changed_tables = _get_changed_entries(txn.tables, txn.base.tables)
        changed_offsets = _get_changed_entries(txn.marks, txn.base.marks)
        if not changed_tables and not changed_offsets:
            return
        with self._publishing:
            latest = self.snapshot()
            entries = {
                name: asdict(entry)
                for name, entry in (latest.tables | changed_tables).items()
            }
            self._pointer.replace_text(
                json.dumps({"tables": entries, "marks": latest.marks | changed_offsets})
            )


def _offset_key(source: str, target: str) -> str:
    return f"{target} from {source}"


def _get_table_folder(name: str) -> str:
    """Return a table's relative folder. Names can come from control tables, so they are sanitized for use in paths."""
    return "/".join(
        re.sub(r"[^A-Za-z0-9_]", "-", part) or "-" for part in name.split(".")
    )


def _list_partition_folders(spark: SparkSession, root: str, parent: str) -> list[str]:
    """List the ``key=value`` folders directly under a warehouse folder."""
    location = HadoopPath(spark, f"{root}/{parent}")
    return (
        [f"{parent}/{child}" for child in location.child_names() if "=" in child]
        if location.exists()
        else []
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _prune_partitions(
    folders: Sequence[str], values: Collection[PartitionValue] | None
) -> list[str]:
    selected_values = {
        _NULL_PARTITION if value is None else str(value) for value in values or ()
    }
    return [
        folder
        for folder in folders
        if values is None or _parse_partition_value(folder) in selected_values
    ]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _get_changed_entries(after: Mapping, before: Mapping) -> dict:
    return {key: value for key, value in after.items() if before.get(key) != value}
