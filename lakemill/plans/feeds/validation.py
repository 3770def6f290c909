"""Dry-run feed validation: report the records a load would reject and reconcile record counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.plans.feeds.catalog import Feed
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Warehouse

REJECTS = "bronze.feed_quarantine"
RECORD_COUNTS = "bronze.feed_record_counts"


def validate_feeds(
    warehouse: Warehouse, stage: DataFrame, feeds: Sequence[Feed]
) -> None:
    """Write rejected records with their source location and reason, plus total, valid and invalid counts per feed.

    A single pass produces both outputs: partial aggregation reduces each feed's valid records to one count row
    before the shuffle.
    """
    validated = union_all(_validate_records(stage, feed) for feed in feeds)
    results = materialize(validated.groupBy("feed", "fault").count(), "verdicts")
    is_rejected = F.isnotnull("fault")
    count = F.col("count")
    totals = results.groupBy("feed").agg(
        F.sum(count).alias("records_read"),
        F.sum(F.when(is_rejected, 0).otherwise(count)).alias("good_records"),
        F.count_if(is_rejected).alias("bad_records"),
    )
    with warehouse.draft() as txn:
        txn.replace(REJECTS, results.filter(is_rejected).select("feed", "fault.*"))
        txn.replace(RECORD_COUNTS, totals)


def _validate_records(stage: DataFrame, feed: Feed) -> DataFrame:
    reason = F.col("reject_reason")
    error_details = F.struct(
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.col("raw_record").alias("raw_line"),
    )
    records = feed.parse(feed.files(stage)).filter("line_no IS NOT NULL")
    return records.select(
        F.lit(feed.folder).alias("feed"),
        F.when(reason.isNotNull(), error_details).alias("fault"),
    )
