"""Generate surrogate keys that continue from a table's existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.ordering import Order, number_rows
from lakemill.sources.warehouse import Transaction

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def get_max_key(draft: Transaction, name: str, key: str) -> int | None:
    """Return the highest key the table is known to have held, or None if it has never had rows.

    This high-water mark is committed with the transaction, so the next call only scans rows written since.
    """
    watermark_name = f"highest {key} of {name}"
    new_rows_df = draft.unseen_rows(name, watermark_name)
    new_max_key = (
        None if new_rows_df is None else new_rows_df.agg(F.max(key)).first()[0]
    )
    if new_max_key is not None:
        draft.marks[watermark_name] = max(
            new_max_key, draft.marks.get(watermark_name, new_max_key)
        )
    return draft.marks.get(watermark_name)


def with_surrogate_keys(
    draft: Transaction, name: str, rows: DataFrame, key: str
) -> DataFrame:
    """Assign ``rows`` unique positive keys above those in table ``name``. Keys are unordered and may have gaps.

    Keys come from Cantor pairing of the partition ID and row index, so no shuffle or count is needed. Gaps scale
    with the size of the write: 100,000 partitions of 100,000 rows each consume twice as many keys as rows.
    Keys are non-deterministic until written, so write the result once and read the keys back from the table.
    """
    first_key = (get_max_key(draft, name, key) or 0) + 1
    partition_id = F.shiftright(key, _ROW_BITS)
    row_index = F.col(key) % 2**_ROW_BITS
    key_offset = (
        F.shiftright((partition_id + row_index) * (partition_id + row_index + 1), 1)
        + partition_id
    )
    return rows.select(F.monotonically_increasing_id().alias(key), "*").withColumn(
        key, key_offset + first_key
    )


def append_with_sequential_keys(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    key: str,
    order_by: Order,
    start: int = 1,
    step: int = 1,
) -> None:
    """Append rows with gapless keys ``start``, ``start + step`` and so on, assigned in ``order_by`` order.

    If the table has rows, the sequence continues one step after its highest key.
    """
    if step < 1:
        raise ValueError("The step of a sequence must be positive")
    max_key = get_max_key(draft, name, key)
    base_key = start - step if max_key is None else max_key
    numbered_df = number_rows(rows, order_by, key)
    draft.append(
        name,
        numbered_df.select((F.col(key) * step + base_key).alias(key), *rows.columns),
    )
