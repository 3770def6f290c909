from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill.sources.tables import create_literal_table
from lakemill.sources.warehouse import UnknownTableError, Warehouse
from tests.helpers import get_physical_plan, collect_tuples, values

MONDAY = date(2025, 9, 1)
TUESDAY = date(2025, 9, 2)


def daily(spark, *rows):
    return create_literal_table(spark, rows, "day date, amount long")


def test_tables_persist_across_warehouse_instances(spark, warehouse):
    warehouse.store("layer.numbers", spark.range(3))
    assert values(Warehouse(spark, warehouse.root).read("layer.numbers"), "id") == [
        0,
        1,
        2,
    ]
    with pytest.raises(UnknownTableError):
        warehouse.read("layer.other")


def test_draft_commits_atomically_on_exit(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append("a", spark.range(1))
        draft.append("b", draft.read("a"))
        assert not warehouse.snapshot().tables
    assert set(warehouse.snapshot().tables) == {"a", "b"}


def test_failed_write_rolls_back_draft(spark, warehouse):
    warehouse.store("a", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises(PySparkException), warehouse.draft() as draft:
        draft.append("b", spark.range(1))
        draft.marks["progress"] = 1
        draft.replace("a", failing_df)
    snapshot = warehouse.snapshot()
    assert (
        values(snapshot.read("a"), "id") == [0, 1]
        and not snapshot.exists("b")
        and not snapshot.marks
    )


def test_existing_dataframe_is_unaffected_by_overwrite(spark, warehouse):
    original_df = warehouse.store("a", spark.range(2))
    warehouse.store("a", original_df.selectExpr("id + 10 AS id"))
    assert values(warehouse.read("a"), "id") == [10, 11]
    assert values(original_df, "id") == [0, 1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("a", spark.range(2))
    with pytest.raises(ValueError, match="bigint"), warehouse.draft() as draft:
        draft.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_concurrent_drafts_on_different_tables_commit_to_one_manifest(
    spark, warehouse, tmp_path
):
    with warehouse.draft() as draft:
        draft.append("a", spark.range(5))
        warehouse.store("b", spark.range(1))
    assert warehouse.read("a").count() == 5 and warehouse.read("b").count() == 1
    assert sorted(path.name for path in (tmp_path / "warehouse").iterdir()) == [
        "_current.json",
        "a",
        "b",
    ]


def test_partitions_are_replaced_emptied_and_pruned(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append("t", daily(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)), "day")
        draft.append("t", daily(spark, (MONDAY, 4)))
        assert collect_tuples(draft.read("t", partitions=[MONDAY, None])) == [
            (None, 3),
            (MONDAY, 1),
            (MONDAY, 4),
        ]
        draft.replace_partitions("t", daily(spark, (MONDAY, 5)), "day", also=[None])
    assert collect_tuples(warehouse.read("t")) == [(MONDAY, 5), (TUESDAY, 2)]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        warehouse.read("t").filter(F.col("day") == MONDAY)
    )


def test_incremental_read_returns_each_write_once_per_consumer(spark, warehouse):
    def consume_ids(consumer, **options):
        with warehouse.draft() as draft:
            unread_df = draft.unseen_rows("source", consumer, **options)
        return None if unread_df is None else values(unread_df, "id")

    warehouse.store("source", spark.range(1))
    assert (consume_ids("x"), consume_ids("x")) == ([0], None)
    with warehouse.draft() as draft:
        draft.append("source", spark.range(1, 2))
    assert (consume_ids("x"), consume_ids("y"), consume_ids("x", from_start=True)) == (
        [1],
        [0, 1],
        [0, 1],
    )


def test_table_name_cannot_cause_path_traversal(spark, warehouse, tmp_path):
    warehouse.store("../../escaped", spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]
    assert warehouse.read("../../escaped").count() == 1


def test_unused_paths_match_unreferenced_directories(spark, warehouse, tmp_path):
    with warehouse.draft() as draft:
        draft.create("never written", "id long")
        draft.append("daily", daily(spark, (MONDAY, 1), (TUESDAY, 2)), "day")
        draft.replace_partitions("daily", daily(spark, (MONDAY, 3)), "day")
    for row_count in (1, 2):
        warehouse.store("plain", spark.range(row_count))

    def to_local_paths(uris):
        return {Path(urlparse(uri).path) for uri in uris}

    unused_dirs = to_local_paths(warehouse.unused_paths())
    active_files = {
        file
        for file in tmp_path.rglob("*.parquet")
        if unused_dirs.isdisjoint(file.parents)
    }
    assert len(unused_dirs) == 2
    assert active_files == to_local_paths(
        warehouse.read("daily").inputFiles() + warehouse.read("plain").inputFiles()
    )
