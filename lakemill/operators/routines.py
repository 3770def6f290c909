"""Register and run user-defined functions. Prefer SQL UDFs, which are inlined and run entirely in the JVM."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

ColumnFunction = Callable[..., Column]
FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]

ROWS_PER_SLICE = 500_000
_MAX_LONG_DIGITS = 18


class PartitionRoutine(NamedTuple):
    """A user-defined, two-phase aggregation that ``apply_and_merge`` runs per key."""

    summarize: FrameFunction
    merge: FrameFunction
    schema: str


def register_sql_udf(
    spark: SparkSession,
    name: str,
    arguments: Mapping[str, str],
    return_type: str,
    body: str,
) -> ColumnFunction:
    """Register a scalar SQL UDF. ``body`` is a SQL expression over ``arguments``, a mapping of name to type."""
    signature = ", ".join(
        f"{argument} {data_type}" for argument, data_type in arguments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS {return_type} RETURN {body}"
    )
    return lambda *columns: F.call_function(name, *columns)


def register_scalar_udf(
    spark: SparkSession,
    name: str,
    argument_types: Sequence[str],
    return_type: str,
    handler: Callable,
) -> ColumnFunction:
    """Register an Arrow-optimized scalar Python UDF that returns null if any argument is null."""

    def null_safe_handler(*values):
        return None if None in values else handler(*values)

    spark.udf.register(
        f"{name}_handler", F.udf(null_safe_handler, return_type, useArrow=True)
    )
    return _declare(spark, name, argument_types, return_type)


def register_pandas_udf(
    spark: SparkSession,
    name: str,
    argument_types: Sequence[str],
    return_type: str,
    handler: Callable[..., pd.Series],
) -> ColumnFunction:
    """Register a pandas UDF that takes one Series per argument and returns a Series of the same length."""

    def process_batch(*columns: pd.Series) -> pd.Series:
        return handler(*columns)

    spark.udf.register(f"{name}_handler", F.pandas_udf(process_batch, return_type))
    return _declare(spark, name, argument_types, return_type)


def register_udf_from_file(
    spark: SparkSession,
    name: str,
    argument_types: Sequence[str],
    return_type: str,
    file_path: str,
    handler_name: str,
) -> ColumnFunction:
    """Register ``handler_name`` from a Python file as a scalar UDF. The file is distributed to every executor."""
    spark.sparkContext.addPyFile(file_path)
    module_name = PurePosixPath(file_path).stem
    cached_handler = None

    def call_handler(*values):
        nonlocal cached_handler
        cached_handler = cached_handler or getattr(
            importlib.import_module(module_name), handler_name
        )
        return cached_handler(*values)

    return register_scalar_udf(spark, name, argument_types, return_type, call_handler)


def apply_and_merge(
    rows: DataFrame,
    keys: Sequence[str],
    summarize: FrameFunction,
    merge: FrameFunction,
    schema: str,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a two-phase pandas aggregation over groups of any size.

    ``summarize`` reduces any slice of a group to a partial aggregate: a few rows matching ``schema``, which
    includes the keys. ``merge`` combines a group's partial aggregates. Both run map-side, on about
    ``slice_rows`` rows at a time, so only one partial aggregate per task and group is shuffled.
    """
    group_cols = list(keys)

    def apply_per_group(
        func: FrameFunction, frames: list[pd.DataFrame]
    ) -> pd.DataFrame:
        groups = pd.concat(frames, ignore_index=True).groupby(
            group_cols, dropna=False, sort=False
        )
        return pd.concat(func(group) for _, group in groups)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partials, buffer = [], []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= slice_rows:
                partials.append(apply_per_group(summarize, buffer))
                buffer = []
        if buffer:
            partials.append(apply_per_group(summarize, buffer))
        yield from [apply_per_group(merge, partials)] if len(partials) > 1 else partials

    # Partial aggregates are small but slow to merge, so set the partition count to stop AQE from coalescing them.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    shuffled = rows.mapInPandas(aggregate_partition, schema).repartition(
        num_partitions, *group_cols
    )
    return shuffled.groupBy(*group_cols).applyInPandas(lambda pdf: merge(pdf), schema)


def _declare(
    spark: SparkSession, name: str, argument_types: Sequence[str], return_type: str
) -> ColumnFunction:
    """Wrap a Python handler in a SQL UDF so that arguments are cast to the declared types for every caller."""
    arguments = {
        f"argument_{index}": data_type for index, data_type in enumerate(argument_types)
    }
    cast_args = (
        f"CAST({argument} AS {_transport_type(data_type)})"
        for argument, data_type in arguments.items()
    )
    udf = register_sql_udf(
        spark, name, arguments, return_type, f"{name}_handler({', '.join(cast_args)})"
    )
    return lambda *columns: udf(
        *(
            col.try_cast(dtype)
            for col, dtype in zip(columns, argument_types, strict=True)
        )
    )


def _transport_type(data_type: str) -> str:
    """Map scale-0 decimals that fit in a long to ``bigint``, so pandas uses native integers instead of objects."""
    parsed = DataType.fromDDL(data_type)
    fits_in_long = (
        isinstance(parsed, DecimalType)
        and parsed.scale == 0
        and parsed.precision <= _MAX_LONG_DIGITS
    )
    return "bigint" if fits_in_long else data_type
