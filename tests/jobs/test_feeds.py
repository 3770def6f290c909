from pyspark.sql import functions as F

from lakemill.plans.feeds import backlog, control, queries
from lakemill.plans.feeds.control import CONTROL_SCHEMA, load_from_control_table
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import RUN, stage, collect_tuples, values


def test_control_table_rerun_reads_only_forced_and_aborted_files(
    spark, awkward_dir, warehouse
):
    first = {
        row[0]: row
        for row in collect_tuples(
            queries.control_table_load(spark, awkward_dir, warehouse=warehouse)
        )
    }
    for _, target, status, _, _, rows_loaded, rows_rejected in first.values():
        if status in ("LOADED", "ABORTED"):
            assert warehouse.read(target).count() == rows_loaded
            assert warehouse.read(f"{target}_quarantine").count() == rows_rejected

    control_df = read_table(spark, awkward_dir, "load_control").withColumn(
        "force_insert", F.col("load_id") == 5
    )
    rerun_report_df = load_from_control_table(
        warehouse, control_df, read_table(spark, awkward_dir, "feed_files"), RUN
    )
    statuses = dict(collect_tuples(rerun_report_df, "load_id", "status"))
    assert (statuses[1], statuses[2], statuses[5]) == ("NO_FILES", "ABORTED", "LOADED")
    assert warehouse.read("DB.A.PRODUCT_SALES").count() == 2 * first[5][5]


def test_malformed_file_pattern_marks_control_row_invalid(
    spark, awkward_dir, warehouse
):
    df = (
        read_table(spark, awkward_dir, "load_control")
        .filter("load_id = 1")
        .withColumn("file_pattern", F.lit("["))
    )
    report_df = load_from_control_table(
        warehouse, df, read_table(spark, awkward_dir, "feed_files"), RUN
    )
    assert values(report_df, "status") == ["INVALID"]


def test_backlog_resumes_after_interruption_and_loads_new_files(spark, warehouse):
    contents = {"a": "xx", "b": "xx", "c": "xxxxx", "d": "x"}
    attempted_batches = []

    def assign_staged_files():
        files_df = stage(spark, contents).select(
            "file_name", "last_modified", F.length("content").alias("size_bytes")
        )
        backlog.assign_loads(warehouse, files_df, limit_bytes=4)

    def load_batch(draft, batch_df):
        attempted_batches.append("".join(values(batch_df, "file_name")))
        draft.append("loaded", batch_df)
        if attempted_batches == ["ab", "c"]:
            raise InterruptedError

    assign_staged_files()
    try:
        backlog.run_pending_loads(warehouse, stage(spark, contents), load_batch)
    except InterruptedError:
        contents["0"] = "x"
    assign_staged_files()
    assert backlog.run_pending_loads(warehouse, stage(spark, contents), load_batch) == 3
    assert attempted_batches == ["ab", "c", "c", "d", "0"]
    assert values(warehouse.read("loaded"), "file_name") == sorted(contents)


def make_control_row(load_id, table, file_type):
    return (
        load_id,
        f"{table.lower()}/",
        "DB",
        "S",
        table,
        file_type,
        ".*",
        None,
        "CONTINUE",
        0,
        False,
        True,
        True,
    )


def test_control_table_alone_loads_existing_tables_across_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(control, "ROWS_AT_A_TIME", 3)
    existing_df = create_literal_table(
        spark, [(False, 1, None)], "Done boolean, size_bytes int, tags array<int>"
    )
    warehouse.store("DB.S.EVENTS", existing_df)
    with warehouse.draft() as draft:
        draft.create("DB.S.CODES", "code varchar(2), line_no int, amount tinyint")
    files = {
        "events/a": '{"done": true, "SIZE_BYTES": "2.5", "tags": [1]}\n{"done": "perhaps"}',
        "codes/a": "abc,1\nd,300",
        "purchases/a": '[1, "2"]\n[3, "x"]',
    }
    targets = {"EVENTS": "JSON", "MISSING": "CSV", "CODES": "csv", "PURCHASES": "JSON"}
    control_df = create_literal_table(
        spark,
        [make_control_row(i, *target) for i, target in enumerate(targets.items())],
        CONTROL_SCHEMA,
    )

    def run_loads():
        report_df = load_from_control_table(
            warehouse, control_df, stage(spark, files), RUN
        )
        return [
            row[1:]
            for row in collect_tuples(report_df, "load_id", "status", "rows_rejected")
        ]

    assert run_loads() == [("LOADED", 1), ("INVALID", 0), ("LOADED", 1), ("LOADED", 1)]
    assert run_loads() == [
        ("NO_FILES", 0),
        ("INVALID", 0),
        ("NO_FILES", 0),
        ("NO_FILES", 0),
    ]
    assert collect_tuples(warehouse.read("DB.S.EVENTS")) == [
        (False, 1, None),
        (True, 3, [1]),
    ]
    assert collect_tuples(warehouse.read("DB.S.CODES")) == [("ab", 1, 1)]
    assert values(warehouse.read("DB.S.PURCHASES"), "price") == [1, 2]
