"""Tests for the incremental jobs: partition-level rewrites and crash recovery."""

import json
from itertools import count

import pytest
from pyspark.sql import functions as F

from lakemill.operators.changes import delete_where
from lakemill.plans.air_quality import refresh
from lakemill.plans.air_quality.queries import aqi_load_once
from lakemill.plans.air_quality.readings import WIDE_COLUMNS
from lakemill.plans.cricket import dimensions, facts, star
from lakemill.sources.tables import read_table
from lakemill.sources.warehouse import Warehouse
from tests.awkward_tables import august, ball, match, snapshot
from tests.helpers import RUN, assert_same_rows, stage, table, collect_tuples
from tests.models import air_quality, cricket


class SimulatedCrash(Exception):
    pass


def run_until_commit(monkeypatch, commit_number, job):
    """Run a job and simulate a crash after commit ``commit_number`` is written but before it is published."""
    original_publish = Warehouse._publish
    commit_counter = count(1)

    def publish_or_crash(warehouse, draft):
        if next(commit_counter) == commit_number:
            raise SimulatedCrash
        original_publish(warehouse, draft)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "_publish", publish_or_crash)
        job()


def staged(spark, modified_at, **documents):
    return stage(
        spark,
        {name: json.dumps(document) for name, document in documents.items()},
        modified_at,
    )


def test_refresh_rewrites_only_partitions_with_newer_documents(spark, warehouse):
    first_ts = "01-08-2025 12:00:00"
    second_ts = "02-08-2025 12:00:00"
    initial_df = staged(
        spark,
        august(5),
        a=snapshot(first_ts, {}, {"station": "B"}),
        b=snapshot(second_ts, {}),
    )
    refresh.load_and_refresh(warehouse, initial_df, RUN)
    files_before = {
        name: set(warehouse.read(name).inputFiles())
        for name in (refresh.CLEAN, refresh.WIDE)
    }

    newer_df = staged(spark, august(6), newer=snapshot(first_ts, {"station": "C"}))
    stale_df = staged(spark, august(4), older=snapshot(second_ts, {"station": "D"}))
    refresh.load_and_refresh(warehouse, newer_df.union(stale_df), RUN)

    assert [
        station
        for _, station in collect_tuples(
            refresh.preview(warehouse), "index_record_ts", "station"
        )
    ] == ["C", "A"]
    for name, files in files_before.items():
        assert files & set(warehouse.read(name).inputFiles()) == {
            file for file in files if "=2025-08-02" in file
        }
    incremental_rows = collect_tuples(warehouse.read(refresh.WIDE))
    refresh.load_and_refresh(warehouse, initial_df, RUN, full=True)
    assert collect_tuples(warehouse.read(refresh.WIDE)) == incremental_rows


@pytest.mark.parametrize("layer", [1, 2, 3])
def test_air_quality_recovers_from_crash_at_any_layer(
    spark, awkward_dir, warehouse, monkeypatch, layer
):
    files_df = read_table(spark, awkward_dir, "aqi_files")
    refresh.load_and_refresh(
        warehouse, files_df.filter("file_name LIKE '%a.json'"), RUN
    )
    run_until_commit(
        monkeypatch, layer, lambda: refresh.load_and_refresh(warehouse, files_df, RUN)
    )
    refresh.load_and_refresh(warehouse, files_df, RUN)
    expected = air_quality.pivot_readings(table(awkward_dir, "aqi_files"))
    assert_same_rows(warehouse.read(refresh.WIDE).select(*WIDE_COLUMNS), expected)


def test_dimension_ids_are_stable_and_stale_documents_are_ignored(spark, warehouse):
    star.load_star(
        warehouse,
        staged(spark, august(5), a=match(1, ball("Al", 1)), b=match(2, ball("Al", 2))),
        RUN,
    )
    before = set(collect_tuples(dimensions.list_members(warehouse.snapshot())))

    corrected_df = staged(
        spark, august(6), newer=match(1, ball("Al", 4), ball("Al", 6), venue="Park")
    )
    stale_df = staged(spark, august(4), older=match(2, venue="Ignored"))
    star.load_star(warehouse, corrected_df.union(stale_df), RUN)

    after = set(collect_tuples(dimensions.list_members(warehouse.snapshot())))
    ((dimension, name, _, new_id),) = after - before
    assert before < after and (dimension, name) == ("venue", "Park")
    assert new_id > max(member[3] for member in before if member[0] == "venue")
    assert collect_tuples(warehouse.read(facts.DELIVERY_FACT), "match_id", "runs") == [
        (1, 4),
        (1, 6),
        (2, 2),
    ]


def test_star_merge_recovers_from_crash_before_commit_and_is_idempotent(
    spark, awkward_dir, warehouse, monkeypatch
):
    files_df = read_table(spark, awkward_dir, "match_files")
    run_until_commit(monkeypatch, 4, lambda: star.load_star(warehouse, files_df, RUN))
    assert not warehouse.snapshot().exists(facts.MATCH_FACT)

    star.load_star(warehouse, files_df, RUN)
    first_run_rows = collect_tuples(warehouse.read(facts.DELIVERY_FACT))
    star.load_star(warehouse, files_df, RUN)

    assert collect_tuples(warehouse.read(facts.DELIVERY_FACT)) == first_run_rows
    expected = [
        latest_match.fact()
        for latest_match in cricket.get_latest_matches(
            table(awkward_dir, "match_files")
        )
    ]
    assert_same_rows(facts.denormalize_match_facts(warehouse.snapshot()), expected)
    assert collect_tuples(warehouse.read(star.UNNUMBERED), "stg_file_row_number") == [
        (4,)
    ]


def test_rerun_skips_loaded_files_unless_forced(spark, awkward_dir, warehouse):
    def load_and_count(**options):
        report_df = aqi_load_once(spark, awkward_dir, warehouse=warehouse, **options)
        return report_df.selectExpr(
            "count_if(action != 'skipped')", "sum(documents_loaded)"
        ).first()

    document_count = len(air_quality.raw(table(awkward_dir, "aqi_files")))
    assert load_and_count() == (
        len(table(awkward_dir, "aqi_files")) - 1,
        document_count - 1,
    )
    assert load_and_count() == (0, 0)
    assert load_and_count(force=True) == (0, document_count)


def test_match_deletes_propagate_to_clean_and_fact_tables(spark, warehouse):
    star.load_star(
        warehouse,
        staged(spark, august(5), a=match(1, ball("Al", 1)), b=match(2, ball("Al", 2))),
        RUN,
    )
    files_df = staged(spark, august(6), newer=match(1, ball("Al", 4)))
    star.load_star(warehouse, files_df, RUN)
    members = collect_tuples(dimensions.list_members(warehouse.snapshot()))
    with warehouse.draft() as draft:
        delete_where(draft, "raw.matches", F.col("stg_file_name") != "a")
    star.load_star(warehouse, files_df, RUN)

    assert collect_tuples(warehouse.read("clean.match_details"), "stg_file_name") == [
        ("a",)
    ]
    assert collect_tuples(warehouse.read(facts.DELIVERY_FACT), "match_id", "runs") == [
        (1, 1)
    ]
    assert collect_tuples(dimensions.list_members(warehouse.snapshot())) == members


def test_delivery_fact_is_created_on_request_and_merge_skips_unaffected_partitions(
    spark, warehouse
):
    matches = {
        name: match(year, ball("Al", 1), dates=[f"{year}-05-01"])
        for name, year in (("a", 2020), ("b", 2021))
    }
    star.load_star(
        warehouse, staged(spark, august(5), **matches), RUN, with_deliveries=False
    )
    assert not warehouse.snapshot().exists(facts.DELIVERY_FACT)
    star.load_star(warehouse, staged(spark, august(5), **matches), RUN)

    before = warehouse.snapshot()
    rescheduled_df = staged(
        spark, august(6), newer=match(2021, ball("Al", 6), dates=["2022-05-01"])
    )
    star.load_star(warehouse, rescheduled_df, RUN, with_deliveries=False)
    deliveries = collect_tuples(
        warehouse.read(facts.DELIVERY_FACT), "match_id", facts.YEAR, "runs"
    )
    assert deliveries == [(2020, 2020, 1), (2021, 2022, 6)]
    for name in (facts.MATCH_FACT, facts.DELIVERY_FACT):
        assert set(before.paths(name)) & set(warehouse.snapshot().paths(name)) == set(
            before.paths(name, [2020])
        )


def test_delete_restores_superseded_snapshot_and_drops_empty_partition(
    spark, warehouse
):
    first_ts = "01-08-2025 12:00:00"
    second_ts = "02-08-2025 12:00:00"
    files_df = staged(
        spark,
        august(5),
        a=snapshot(first_ts, {}),
        b=snapshot(first_ts, {"station": "B"}),
        c=snapshot(second_ts, {}),
    )
    refresh.load_and_refresh(warehouse, files_df, RUN)
    assert (
        refresh.preview(warehouse, rows=1).count()
        == 1
        < refresh.preview(warehouse).count()
    )
    for condition, expected in ((F.col("stg_file_name") != "a", [("A",)]), (None, [])):
        with warehouse.draft() as draft:
            delete_where(draft, "raw.air_quality", condition)
        refresh.load_and_refresh(warehouse, files_df, RUN)
        assert collect_tuples(warehouse.read(refresh.WIDE), "station") == expected
