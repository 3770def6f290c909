"""Built-in cricket runs over a data directory containing the ``match_files`` stage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import (
    JSON_OBJECT_TYPE,
    string_at,
    get_value_at_path,
    whole_number_at,
)
from lakemill.functions.times import build_period_conditions
from lakemill.operators.constraints import validate
from lakemill.operators.loading import Target, load_into
from lakemill.plans.cricket import clean, dimensions, facts, star
from lakemill.plans.cricket.raw import FORMAT, LINEAGE, RAW, SUMMARY_COLUMNS, load_raw
from lakemill.session import run_concurrently
from lakemill.sources.formats import JsonDocumentFormat
from lakemill.sources.stage import read_named_stage
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Warehouse

MERGE_CUTOFF = datetime(2025, 8, 20)
COMPARED_FORMATS = {
    "tidy": replace(FORMAT, strip_null_fields=True),
    "verbatim": JsonDocumentFormat(allow_repeated_keys=True),
}

# Stored on every clean row but omitted when a clean table is displayed.
_METADATA_COLUMNS = ("document_id", "stg_file_hashkey", "stg_modified_ts")


def match_raw_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged files into the raw table, skipping invalid documents, and return it without payload columns."""
    return (
        _build_clean_layer(spark, data_dir, warehouse)
        .read(RAW)
        .select(*LINEAGE, *SUMMARY_COLUMNS)
    )


def json_format_options(
    spark: SparkSession,
    data_dir: str,
    *,
    formats: Mapping[str, JsonDocumentFormat] = COMPARED_FORMATS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the staged documents with each named JSON format and return sample fields for comparison."""
    warehouse, files, document = (
        warehouse or Warehouse.temporary(spark),
        _read_stage(spark, data_dir),
        F.col("document"),
    )

    def load_and_summarize(format_name: str) -> DataFrame:
        target = Target(
            f"raw.documents_{format_name}",
            formats[format_name].records,
            ("file_name", "record_no", "document"),
        )
        load_into(warehouse, files, target, RunContext())
        return warehouse.read(target.table).select(
            F.lit(format_name).alias("format_name"),
            "file_name",
            F.col("record_no").alias("doc_no"),
            whole_number_at(document, "$.meta.revision").alias("revision"),
            formats[format_name].tidy(string_at(document, "$.info.city")).alias("city"),
            F.array_size(
                F.map_keys(get_value_at_path(document, "$.info", JSON_OBJECT_TYPE))
            ).alias("info_keys"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(load_and_summarize, format_name) for format_name in formats]
        )
    )


def match_details(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the clean match table: event, date, teams, toss and result of every document."""
    details = _build_clean_layer(spark, data_dir, warehouse, clean.DETAILS).read(
        clean.DETAILS
    )
    return details.select(
        *details.drop(*_METADATA_COLUMNS, "balls_per_over", "officials").columns,
        "stg_modified_ts",
    )


def match_players(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the clean player table: one row per document, team and listed player."""
    return (
        _build_clean_layer(spark, data_dir, warehouse, clean.PLAYERS)
        .read(clean.PLAYERS)
        .drop(*_METADATA_COLUMNS)
    )


def match_deliveries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the clean ball-by-ball table: one row per delivery, extra type and wicket."""
    deliveries = _build_clean_layer(spark, data_dir, warehouse, clean.DELIVERIES).read(
        clean.DELIVERIES
    )
    return deliveries.drop(
        *_METADATA_COLUMNS, "extra_pos", "ball_extra_types", "ball_wickets"
    )


def match_constraint_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    enforce: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate the not-null and key constraints of the three clean tables and store the violating rows."""
    warehouse = _build_clean_layer(spark, data_dir, warehouse, *clean.TRANSFORMS)
    report = validate(
        warehouse, clean.CONSTRAINTS, "clean.match_violations", enforce=enforce
    )
    return report.withColumn("table_name", F.substring_index("table_name", ".", -1))


def star_dimensions(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the team, player, venue, match-type and referee dimensions, and list their members."""
    warehouse = _build_clean_layer(
        spark, data_dir, warehouse, clean.DETAILS, clean.PLAYERS
    )
    with warehouse.draft() as draft:
        matches = star.current_matches(draft.read(clean.DETAILS))
        players = draft.read(clean.PLAYERS).join(matches, "document_id", "left_semi")
        dimensions.extend_dimensions(draft, matches, players)
        validate(
            warehouse,
            dimensions.CONSTRAINTS,
            star.VIOLATIONS,
            tables=draft.read,
            enforce=True,
        )
    return dimensions.list_members(draft)


def star_date_dim(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the date dimension for the full range of match dates."""
    warehouse = _build_clean_layer(spark, data_dir, warehouse, clean.DETAILS)
    return warehouse.store(
        dimensions.CALENDAR, dimensions.build_calendar(warehouse.read(clean.DETAILS))
    )


def star_match_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    full: bool = True,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build or incrementally update the star schema and return denormalized match facts with both teams' totals."""
    return facts.denormalize_match_facts(
        _build_star_schema(
            spark, data_dir, warehouse, full, with_deliveries=False
        ).snapshot()
    )


def star_delivery_fact(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema and return the delivery fact table: one row per delivery, with team and player keys."""
    return (
        _build_star_schema(spark, data_dir, warehouse)
        .read(facts.DELIVERY_FACT)
        .drop(facts.YEAR)
    )


def star_batting_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the star schema and return the top run scorers per year and match type."""
    return facts.batting_leaders(
        _build_star_schema(spark, data_dir, warehouse).snapshot(), places
    )


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = MERGE_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the star schema from files before ``cutoff``, merge the rest, and return each match's merge action."""
    warehouse = warehouse or Warehouse.temporary(spark)
    files = _read_stage(spark, data_dir)
    initial_filter, incremental_filter = build_period_conditions(
        F.col("last_modified"), [cutoff]
    )
    star.load_star(warehouse, files.filter(initial_filter), RunContext())
    initial_snapshot = warehouse.snapshot()
    star.load_star(warehouse, files.filter(incremental_filter), RunContext())
    return star.match_changes(initial_snapshot, warehouse.snapshot())


def _read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_stage(spark, data_dir, "match_files")


def _build_clean_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *tables: str
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    load_raw(warehouse, _read_stage(spark, data_dir), RunContext())
    with warehouse.draft() as draft:
        clean.refresh_clean(draft, tables, full=True)
    return warehouse


def _build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    full: bool = True,
    with_deliveries: bool = True,
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    star.load_star(
        warehouse, _read_stage(spark, data_dir), RunContext(), full, with_deliveries
    )
    return warehouse
