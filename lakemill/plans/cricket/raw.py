"""The raw layer: one row per match document, with ``meta``, ``info`` and ``innings`` stored as variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import array_length, is_object, get_value_at_path
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import INTEGER_PATTERN, parse_number
from lakemill.operators.loading import LoadOptions, LoadReport, Target, load_into
from lakemill.sources.formats import JsonDocumentFormat, reject_documents
from lakemill.sources.warehouse import Warehouse

RAW = "raw.matches"

# Strings the source uses to represent null.
NULL_MARKERS = ("", "null", "\\n")
FORMAT = JsonDocumentFormat(trim_text=True, null_words=NULL_MARKERS)

# Columns that identify a document and record its source lineage.
DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number")
LINEAGE = (*DOCUMENT_KEY, "stg_file_hashkey", "stg_modified_ts")

SUMMARY_COLUMNS = ("match_type_number", "revision", "innings_count")
PAYLOAD_COLUMNS = ("meta", "info", "innings")


def parse_matches(files: DataFrame) -> DataFrame:
    """Parse and validate the match documents in staged files.

    A document is rejected as ``bad_shape`` unless ``meta`` and ``info`` are objects and ``innings`` is an array.
    """
    document = F.col("document")
    parsed = FORMAT.records(files).select(
        "*",
        F.col("file_name").alias("stg_file_name"),
        F.col("record_no").alias("stg_file_row_number"),
        F.col("file_md5").alias("stg_file_hashkey"),
        F.col("file_stamp.last_modified").alias("stg_modified_ts"),
        *(
            get_value_at_path(document, f"$.{column}", "variant").alias(column)
            for column in PAYLOAD_COLUMNS
        ),
        evaluate_once(
            match_type_number=parse_number(
                F.trim(get_value_at_path(document, "$.info.match_type_number")),
                "bigint",
                INTEGER_PATTERN,
            ),
            revision=parse_number(
                F.trim(get_value_at_path(document, "$.meta.revision")),
                "int",
                INTEGER_PATTERN,
            ),
            innings_count=array_length(document, "$.innings"),
        ),
    )
    has_valid_structure = (
        is_object(document, "$.meta")
        & is_object(document, "$.info")
        & F.isnotnull("innings_count")
    )
    return reject_documents(parsed, F.when(~has_valid_structure, "bad_shape"))


RAW_TARGET = Target(
    RAW,
    parse_matches,
    (*LINEAGE, *SUMMARY_COLUMNS, *PAYLOAD_COLUMNS, "load_time"),
    key="document_id",
)


def load_raw(
    warehouse: Warehouse,
    files: DataFrame,
    run: RunContext,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Append documents from files not yet loaded to the raw table, and quarantine invalid documents."""
    return load_into(warehouse, files, RAW_TARGET, run, options)
