"""Raw layer: one row per snapshot document, with the full payload and source file metadata."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import get_value_at_path
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import INTEGER_PATTERN, parse_number
from lakemill.functions.times import parse_day_first_timestamp
from lakemill.operators.loading import LoadOptions, LoadReport, Target, load_into
from lakemill.operators.ordering import rank_in_group
from lakemill.sources.formats import JsonDocumentFormat, reject_documents
from lakemill.sources.warehouse import Warehouse

RAW = "raw.air_quality"
FORMAT = JsonDocumentFormat(trim_text=True)

# Document-level metadata, available without reading the nested records.
DOCUMENT_COLUMNS = (
    "stg_file_name",
    "doc_no",
    "index_record_ts",
    "json_data_records",
    "json_version",
    "stg_file_load_ts",
    "stg_file_md5",
)

# Sort columns for deduplicating documents with the same snapshot timestamp. The highest-sorting one is kept.
RECENCY = ("stg_file_load_ts", "stg_file_name", "doc_no")


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse and validate the documents in staged files. The snapshot timestamp comes from the first record.

    Documents without a valid timestamp are rejected as ``bad_time``, and those without a version as ``no_version``.
    """
    document = F.col("document")
    parsed = FORMAT.records(files).select(
        "*",
        F.col("file_name").alias("stg_file_name"),
        F.col("record_no").alias("doc_no"),
        F.col("file_stamp.last_modified").alias("stg_file_load_ts"),
        F.col("file_md5").alias("stg_file_md5"),
        evaluate_once(
            index_record_ts=parse_day_first_timestamp(
                FORMAT.tidy(get_value_at_path(document, "$.records[0].last_update"))
            ),
            json_data_records=parse_number(
                FORMAT.tidy(get_value_at_path(document, "$.total")),
                "bigint",
                INTEGER_PATTERN,
            ),
            json_version=FORMAT.tidy(get_value_at_path(document, "$.version")),
        ),
    )
    reject_reason = F.when(F.isnull("index_record_ts"), "bad_time").when(
        F.isnull("json_version"), "no_version"
    )
    return reject_documents(parsed, reject_reason)


RAW_TARGET = Target(
    RAW, parse_snapshots, (*DOCUMENT_COLUMNS, "document", "load_time"), key="id"
)


def load_raw(
    warehouse: Warehouse,
    files: DataFrame,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
    table: str = RAW,
) -> LoadReport:
    """Append documents from files not yet loaded to the raw table, and quarantine invalid documents."""
    return load_into(warehouse, files, replace(RAW_TARGET, table=table), run, options)


def rank_documents(documents: DataFrame) -> DataFrame:
    """Rank documents per snapshot timestamp, latest first, omitting payloads. Ranks above 1 are superseded."""
    latest_first = [F.desc(column) for column in RECENCY]
    ranked = rank_in_group(
        documents.select(*DOCUMENT_COLUMNS),
        ["index_record_ts"],
        latest_first,
        "latest_file_rank",
    )
    return ranked.withColumn("latest_file_rank", F.col("latest_file_rank").cast("int"))
