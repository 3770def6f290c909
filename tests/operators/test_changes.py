import pytest
from pyspark.sql import functions as F

from lakemill import Warehouse
from lakemill.operators.changes import (
    IDENTITY,
    INSERT_TIME,
    INSERT_USER,
    delete_where,
    backfill_column,
    insert_rows,
    update_where,
    upsert,
)
from lakemill.operators.keys import (
    append_with_sequential_keys,
    get_max_key,
    with_surrogate_keys,
)
from lakemill.sources.tables import create_literal_table
from tests.helpers import RUN, collect_tuples, values

ROWS = [(1, None), (2, 20), (2, 21), (3, 30)]


def create_key_amount_df(spark, *rows):
    return create_literal_table(spark, rows, "key int, amount long")


@pytest.fixture(params=[None, "key"], ids=["plain", "partitioned"])
def draft(request, spark, warehouse):
    with warehouse.draft() as draft:
        draft.append("t", create_key_amount_df(spark, *ROWS[:3]), request.param)
        draft.append("t", create_key_amount_df(spark, *ROWS[3:]))
        yield draft


def test_insert_casts_values_and_fills_omitted_columns_with_null(spark, draft):
    assert (
        insert_rows(draft, "t", spark.range(1).selectExpr("'4' AS key", "7 AS amount"))
        == 1
    )
    assert insert_rows(draft, "t", spark.range(1).selectExpr("8 AS amount")) == 1
    assert collect_tuples(draft.read("t")) == [(None, 8), *ROWS, (4, 7)]
    with pytest.raises(ValueError, match="no column id"):
        insert_rows(draft, "t", spark.range(1))


def test_update_reads_old_values_and_rewrites_only_affected_directories(draft):
    unaffected_files = set(draft.last_written("t").inputFiles())
    assert (
        update_where(
            draft,
            "t",
            F.col("amount") < 21,
            {"key": F.col("amount"), "amount": F.col("key")},
        )
        == 1
    )
    assert collect_tuples(draft.read("t")) == [(1, None), (2, 21), (3, 30), (20, 2)]
    assert unaffected_files < set(draft.read("t").inputFiles())


def test_column_defaults_persist_and_apply_only_to_omitted_columns(spark, warehouse):
    defaults = {
        "number": IDENTITY,
        "size": "2 + 3",
        "who": INSERT_USER,
        "at": INSERT_TIME,
    }
    with warehouse.draft() as draft:
        draft.create(
            "t",
            "number bigint, id bigint, size int, who varchar(9), at timestamp_ntz",
            defaults,
        )
    for rows in (
        spark.range(1),
        spark.range(1, 2).selectExpr("id", "NULL AS size", "'me' AS who"),
    ):
        with Warehouse(spark, warehouse.root).draft() as draft:
            insert_rows(draft, "t", rows, RUN)
            backfill_column(draft, "t", "id", F.col("id"))
    assert [row[1:] for row in collect_tuples(warehouse.read("t"))] == [
        (0, 5, "tester", RUN.now),
        (1, None, "me", RUN.now),
    ]


def test_direct_parquet_read_returns_only_current_rows_after_changes(spark, draft):
    for expected in (1, 0):
        assert delete_where(draft, "t", F.col("amount") == 20) == expected
        assert (
            update_where(draft, "t", F.col("amount") == 30, {"amount": F.lit(-1)})
            == expected
        )
    assert values(spark.read.parquet(*draft.paths("t")), "amount") == [None, -1, 21]


def test_was_rewritten_detects_deletes_but_not_appends(spark, draft):
    draft.unseen_rows("t", "reader")
    upsert(draft, "t", create_key_amount_df(spark, (9, 90)), ["key"])
    assert not draft.was_rewritten("t", "reader")
    delete_where(draft, "t", F.col("key") == 9)
    assert draft.was_rewritten("t", "reader")


def test_surrogate_key_gaps_are_bounded_by_write_size(spark, draft):
    keys = values(
        with_surrogate_keys(
            draft, "t", spark.range(0, 400, numPartitions=20), "amount"
        ),
        "amount",
    )
    assert len(set(keys)) == 400 and 30 < keys[0] and keys[-1] <= 30 + 2 * 400


def test_update_and_delete_without_matches_write_nothing(draft):
    entry_before = draft.entry("t")
    assert update_where(draft, "t", F.col("key") > 9, {"amount": F.lit(0)}) == 0
    assert delete_where(draft, "t", F.col("key") > 9) == 0
    assert draft.entry("t") == entry_before


def test_delete_keeps_rows_where_predicate_is_null(draft):
    assert delete_where(draft, "t", F.col("amount") > 20) == 2
    assert collect_tuples(draft.read("t")) == ROWS[:2]


def test_deleting_all_rows_preserves_schema(draft):
    assert (
        delete_where(draft, "t"),
        delete_where(draft, "t"),
        delete_where(draft, "t", F.lit(True)),
    ) == (4, 0, 0)
    assert draft.read("t").dtypes == [("key", "int"), ("amount", "bigint")]


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(
    spark, draft, as_on_a_cluster
):
    for _ in range(2):
        upsert(draft, "t", create_key_amount_df(spark, (2, 0), (None, 5)), ["key"])
        assert collect_tuples(draft.read("t")) == [
            (None, 5),
            (1, None),
            (2, 0),
            (3, 30),
        ]
    upsert(
        draft,
        "t",
        create_key_amount_df(spark),
        ["key"],
        replacing=create_key_amount_df(spark, (3, None)),
    )
    assert collect_tuples(draft.read("t")) == [(None, 5), (1, None), (2, 0)]


def test_backfill_adds_column_and_is_idempotent(draft):
    for _ in range(2):
        backfill_column(draft, "t", "double", F.col("key") * 2)
        assert collect_tuples(draft.read("t")) == [
            (key, amount, key * 2) for key, amount in ROWS
        ]


def test_sequential_keys_continue_across_appends_without_gaps(spark, warehouse):
    with warehouse.draft() as draft:
        for rows in (spark.range(2), spark.range(0), spark.range(2, 4)):
            append_with_sequential_keys(
                draft, "s", rows, "key", [F.desc("id")], start=10, step=5
            )
    assert collect_tuples(warehouse.read("s")) == [(10, 1), (15, 0), (20, 3), (25, 2)]


def test_max_key_is_retained_after_appending_lower_keys(spark, warehouse):
    def append_and_get_max_key(rows):
        with warehouse.draft() as draft:
            draft.append("t", rows)
            return get_max_key(draft, "t", "id")

    batches = [spark.range(0), spark.range(9), spark.range(3), spark.range(20)]
    assert list(map(append_and_get_max_key, batches)) == [None, 8, 8, 19]
