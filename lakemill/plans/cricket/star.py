"""Star schema loading: full refresh or incremental merge of new and corrected matches.

Each match uses its latest document. Documents without a match number go to a separate table. All star tables are
updated in one transaction that commits only if key constraints pass, so readers see consistent facts and dimensions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.changes import upsert
from lakemill.operators.constraints import validate
from lakemill.operators.ordering import latest_per_key
from lakemill.plans.cricket import dimensions, facts
from lakemill.plans.cricket.clean import (
    DELIVERIES,
    DETAILS,
    PLAYERS,
    deduplicate_deliveries,
    refresh_clean,
)
from lakemill.plans.cricket.raw import load_raw
from lakemill.session import run_concurrently
from lakemill.sources.scratch import materialize
from lakemill.sources.warehouse import Transaction, Snapshot, Warehouse

CURRENT = "star.current_documents"
UNNUMBERED = "star.unnumbered_documents"
VIOLATIONS = "star.violations"

# Ordering columns for deduplication: the document with the highest values is the latest for its match.
RECENCY = ("stg_modified_ts", "stg_file_name", "stg_file_row_number", "document_id")

_FACTS = (facts.MATCH_FACT, facts.DELIVERY_FACT)
_DOCUMENT_DERIVED_TABLES = (CURRENT, UNNUMBERED, dimensions.CALENDAR, *_FACTS)
_SOURCES = (DETAILS, PLAYERS, DELIVERIES)
_MATCH_NUMBER = "match_type_number"


def load_star(
    warehouse: Warehouse,
    files: DataFrame,
    run: RunContext,
    full: bool = False,
    with_deliveries: bool = True,
) -> None:
    """Load staged files through the raw and clean layers into the star schema.

    By default, only new documents are processed and surrogate keys are preserved. With ``full``, the clean and
    star tables are rebuilt from the entire raw table. Both modes are safe to rerun if interrupted. The delivery
    fact, by far the largest table, is created only if ``with_deliveries`` is set, but always updated once it exists.
    """
    load_raw(warehouse, files, run)
    with warehouse.draft() as draft:
        refresh_clean(draft, full=full)
    with warehouse.draft() as draft:
        with_deliveries = with_deliveries or draft.exists(facts.DELIVERY_FACT)
        if _merge_new_documents(draft, full, with_deliveries):
            constraints = (
                *dimensions.CONSTRAINTS,
                *facts.MATCH_CONSTRAINTS,
                *facts.DELIVERY_CONSTRAINTS * with_deliveries,
            )
            validate(
                warehouse,
                constraints,
                VIOLATIONS,
                tables=partial(_get_rows_to_validate, draft),
                enforce=True,
            )


def current_matches(details: DataFrame) -> DataFrame:
    """Return the latest document for each non-null match number."""
    return latest_per_key(
        details.filter(F.isnotnull(_MATCH_NUMBER)), [_MATCH_NUMBER], RECENCY
    )


def match_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each match's merge action (``kept``, ``inserted`` or ``replaced``), source file, venue and totals."""
    previous = before.read(CURRENT).select(
        _MATCH_NUMBER, F.col("document_id").alias("earlier_id")
    )
    prev_id = F.col("earlier_id")
    action = (
        F.when(prev_id.isNull(), "inserted")
        .when(prev_id == F.col("document_id"), "kept")
        .otherwise("replaced")
    )
    documents = (
        after.read(CURRENT)
        .join(previous, _MATCH_NUMBER, "left")
        .withColumnRenamed(_MATCH_NUMBER, "match_id")
    )
    deliveries_by_match = after.read(facts.DELIVERY_FACT).groupBy("match_id")
    return (
        after.read(facts.MATCH_FACT)
        .select("match_id")
        .join(documents, "match_id")
        .join(
            deliveries_by_match.agg(
                F.count("*").alias("balls"), F.sum("runs").alias("runs")
            ),
            "match_id",
            "left",
        )
        .select(
            "match_id",
            action.alias("action"),
            "stg_file_name",
            "venue",
            F.zeroifnull("balls").alias("deliveries"),
            F.zeroifnull("runs").alias("batter_runs"),
        )
    )


def _merge_new_documents(draft: Transaction, full: bool, with_deliveries: bool) -> bool:
    """Merge unprocessed clean rows into the star schema and return whether there were any.

    If a source table was rewritten or the delivery fact is missing, reprocess all rows but preserve surrogate keys.
    """
    needs_backfill = with_deliveries and not draft.exists(facts.DELIVERY_FACT)
    rebuild = (
        full
        or needs_backfill
        or any(draft.was_rewritten(source, CURRENT) for source in _SOURCES)
    )
    details, players, deliveries = (
        draft.unseen_rows(source, CURRENT, rebuild) for source in _SOURCES
    )
    if details is None or players is None or deliveries is None:
        return False
    for table in (
        *_DOCUMENT_DERIVED_TABLES * rebuild,
        *(dim.table for dim in dimensions.DIMENSIONS if full),
    ):
        draft.clear(table)

    matches = materialize(_filter_newer_documents(draft, details), "matches")
    unique_deliveries = deduplicate_deliveries(deliveries)
    years = _stored_years(draft, matches)
    players = players.join(matches, "document_id", "left_semi")
    totals, *_ = run_concurrently(
        draft.spark,
        [
            lambda: materialize(facts.team_totals(unique_deliveries), "team-totals"),
            lambda: dimensions.extend_match_dimensions(draft, matches, players),
            lambda: dimensions.extend_calendar(draft, details),
        ],
    )

    def upsert_fact(table: str, updates: DataFrame) -> None:
        changed_keys = matches.select(F.col(_MATCH_NUMBER).alias("match_id"))
        upsert(
            draft, table, updates, ["match_id"], changed_keys, facts.YEAR, within=years
        )

    def load_players_and_deliveries() -> None:
        dimensions.extend_players(draft, players)
        if with_deliveries:
            upsert_fact(
                facts.DELIVERY_FACT,
                facts.delivery_facts(draft, matches, unique_deliveries),
            )

    run_concurrently(
        draft.spark,
        [
            lambda: upsert_fact(
                facts.MATCH_FACT, facts.build_match_facts(draft, matches, totals)
            ),
            load_players_and_deliveries,
            lambda: upsert(
                draft,
                CURRENT,
                matches,
                [_MATCH_NUMBER],
                partition_by=facts.YEAR,
                within=years,
            ),
            lambda: draft.append(UNNUMBERED, details.filter(F.isnull(_MATCH_NUMBER))),
        ],
    )
    return True


def _filter_newer_documents(snapshot: Snapshot, details: DataFrame) -> DataFrame:
    """Return the latest document per match, unless the same or a newer version is already stored."""
    latest_documents = current_matches(details)
    if not snapshot.exists(CURRENT):
        return latest_documents
    existing_versions = snapshot.read(CURRENT).select(
        _MATCH_NUMBER, F.struct(*RECENCY).alias("holder")
    )
    is_newer = F.col("holder").isNull() | (F.struct(*RECENCY) > F.col("holder"))
    return (
        latest_documents.join(existing_versions, _MATCH_NUMBER, "left")
        .filter(is_newer)
        .select(*details.columns)
    )


def _stored_years(snapshot: Snapshot, matches: DataFrame) -> list[int | None]:
    """Return the year partitions that contain existing versions of the given matches."""
    if not snapshot.exists(CURRENT):
        return []
    existing_matches = snapshot.read(CURRENT).join(matches, _MATCH_NUMBER, "left_semi")
    return [
        year for (year,) in existing_matches.select(facts.YEAR).distinct().collect()
    ]


def _get_rows_to_validate(draft: Transaction, table: str) -> DataFrame:
    """Return the last written rows of a fact table, or all rows of any other table.

    A merge never deletes dimension members and rewrites whole year partitions, so other fact rows remain valid.
    """
    return draft.last_written(table) if table in _FACTS else draft.read(table)
