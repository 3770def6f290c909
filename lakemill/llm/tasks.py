"""Helpers for running Arrow and NumPy code inside Spark tasks on size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemill.llm.ragged import lengths_to_offsets
from lakemill.sources.workers import ship_library

Batches = Iterable[pa.RecordBatch]
# A batch of output rows in columnar form: one Arrow array, NumPy array or list per column.
Columns = Sequence

TEXT_CHUNK_BYTES = 2 << 20
# Fixed per-row overhead, so that chunks of empty texts are also bounded in size.
_ROW_BYTES = 128


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text`` column."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def map_texts(
    documents: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of texts and return ``doc_id`` plus the computed columns for each document."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in portions(batches, "text", TEXT_CHUNK_BYTES):
            yield chunk["doc_id"], *func(chunk["text"])

    return map_batches(
        select_texts(documents), process_partition, f"doc_id bigint, {schema}"
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``."""
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _as_batches(func(batches), arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``func``, which receives the record batches followed by the grouping key values."""
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(
        key_values: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            func(batches, *(value.as_py() for value in key_values)), arrow_schema
        )

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each cogroup. The caller must bound the group size."""
    arrow_schema = _prepare(left.sparkSession, schema)
    # toDF assigns new column expression ids; otherwise Spark rejects two DataFrames with shared lineage as ambiguous.
    groups = (
        left.toDF(*left.columns)
        .groupBy(key)
        .cogroup(right.toDF(*right.columns).groupBy(key))
    )
    return groups.applyInArrow(
        lambda lhs, rhs: pa.table(list(func(lhs, rhs)), schema=arrow_schema), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable:
    """Wrap ``func`` as a single-column Arrow UDF. Filters on other columns can be pushed down past it."""
    arrow_type = _prepare(spark, f"result {return_type}").types[0]

    def run(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    return F.arrow_udf(run, return_type)


def portions(batches: Batches, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks, each ending with the row that brings its text or binary ``column`` to ``size`` bytes."""
    pending, remaining_bytes = [], size
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        byte_offsets = lengths_to_offsets(lengths.astype(np.int64) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                chunk = _concat_batches(pending)
                pending = []
                remaining_bytes = size
                yield chunk
    if pending:
        yield _concat_batches(pending)


def chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Split texts into size-bounded chunks, always returning at least one."""
    chunks = portions([pa.record_batch({"text": texts})], "text", TEXT_CHUNK_BYTES)
    return [chunk["text"] for chunk in chunks] or [texts]


def _as_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield results as record batches, then release unused Arrow memory.

    Python workers are reused across tasks, and NumPy cannot reuse memory held by the Arrow pool.
    """
    for columns in results:
        yield pa.record_batch(list(columns), schema=arrow_schema)
    pa.default_memory_pool().release_unused()


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
