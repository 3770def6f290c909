"""Write streams to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from lakemill.sources.tables import empty_table
from lakemill.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], object]


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all data that arrived since the last run of the stream ``name`` to ``handler``, then stop.

    Intended to run on a schedule. The checkpoint is stored in the warehouse, alongside the target tables. Each
    state store partition writes a file per micro-batch, so set ``state_partitions`` if the state is small.
    """
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda rows, batch_id: commit_batch(
                warehouse, name, handler, rows, batch_id
            )
        )
        .outputMode(mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(availableNow=True)
    )
    with (
        _override_shuffle_partitions(stream_df.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.start()
    query.awaitTermination()
    if _offset_key(name) not in warehouse.snapshot().marks:
        # No data has arrived yet. Create the tables with an empty batch whose ID precedes Spark's first batch ID.
        commit_batch(
            warehouse,
            name,
            handler,
            empty_table(warehouse.spark, stream_df.schema),
            batch_id=-1,
        )


def commit_batch(
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    rows: DataFrame,
    batch_id: int,
) -> None:
    """Apply a micro-batch idempotently, skipping it if it is already committed.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID is committed
    atomically with the table changes so that replays can be detected.
    """
    offset_key = _offset_key(name)
    with warehouse.draft() as txn:
        if offset_key in txn.marks and batch_id <= txn.marks[offset_key]:
            # A stateful query only commits its state once the batch is fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        handler(txn, rows)
        txn.marks[offset_key] = batch_id


def _offset_key(name: str) -> str:
    return f"stream {name}"


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A streaming query copies the session config on start, which is the only way to set this per query.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
