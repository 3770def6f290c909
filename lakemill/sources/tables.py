"""Input tables: Parquet tables in a folder, and small tables of constants."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemill.sources.filesystem import HadoopPath

# Loads a table by name, e.g. ``spark.table``, ``Warehouse.read`` or the result of ``make_table_loader``.
TableLoader = Callable[[str], DataFrame]

# Spark creates one scan task per 4 MB, so with less than half of that per core most cores stay idle.
_MIN_BYTES_PER_CORE = 2 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def make_table_loader(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a memoized function that loads tables from ``data_dir`` by name."""
    return cache(partial(read_table, spark, data_dir))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text to parse, repartitioning it across all cores if its scan would leave them underused.

    JSON compresses twentyfold, so a table that Spark reads in one task can take minutes to parse.
    A large table already has enough splits and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopPath(spark, get_table_path(data_dir, name)).total_bytes()
        < num_cores * _MIN_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` via Arrow, so that it has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from any query plan."""
    return create_literal_table(spark, [], schema)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
