"""Outbox tables that queue messages for email or chat webhooks. Delivery is handled downstream."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.changes import filter_new_rows
from lakemill.sources.warehouse import Transaction

logger = logging.getLogger(__name__)


def enqueue_new_messages(
    txn: Transaction, outbox_table: str, messages: DataFrame, keys: Sequence[str]
) -> int:
    """Append messages whose key is not already in the outbox, and return the number appended."""
    txn.append(outbox_table, filter_new_rows(txn, outbox_table, messages, keys))
    enqueued_count = txn.last_written(outbox_table).count()
    logger.info("%d message(s) posted to %s", enqueued_count, outbox_table)
    return enqueued_count


def with_chat_payload(messages: DataFrame, text_col: str = "message") -> DataFrame:
    """Add a JSON ``payload`` column for chat webhooks, with the message under the ``text`` key."""
    return messages.withColumn(
        "payload", F.to_json(F.struct(F.col(text_col).alias("text")))
    )
