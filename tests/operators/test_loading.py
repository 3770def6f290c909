import pytest

from lakemill.operators.audit import read_error_log
from lakemill.operators.loading import (
    LoadOptions,
    LoadReport,
    OnError,
    Target,
    load_into,
    removable_files,
)
from lakemill.sources.formats import CsvFormat, Field
from lakemill.sources.warehouse import Transaction
from tests.helpers import RUN, stage, collect_tuples, values

NUMBERS_TARGET = Target(
    "numbers",
    lambda files: CsvFormat().records(files, [Field("number", "bigint")]),
    ["number"],
    key="id",
)
FILES = {"good": "1\n2", "mixed": "3\nx", "bad": "y", "empty": ""}


def load(warehouse, files, **options):
    return load_into(
        warehouse,
        stage(warehouse.spark, files),
        NUMBERS_TARGET,
        RUN,
        LoadOptions(**options),
    )


def test_load_accounts_for_every_record_and_file(warehouse):
    assert load(warehouse, FILES) == LoadReport(
        files_read=4, rows_loaded=3, rows_rejected=2, aborted=False
    )
    assert values(warehouse.read("numbers"), "number") == [1, 2, 3]
    quarantined = collect_tuples(
        warehouse.read("numbers_quarantine"),
        "file_name",
        "record_no",
        "reject_reason",
        "raw_record",
    )
    assert quarantined == [("bad", 1, "bad_value", "y"), ("mixed", 2, "bad_value", "x")]
    assert collect_tuples(
        warehouse.read("numbers_load_history"),
        "file_name",
        "status",
        "rows_loaded",
        "rows_rejected",
    ) == [
        ("bad", "Load failed", 0, 1),
        ("empty", "Loaded", 0, 0),
        ("good", "Loaded", 2, 0),
        ("mixed", "Partially loaded", 1, 1),
    ]


def test_only_new_and_changed_files_are_loaded_unless_forced(warehouse):
    load(warehouse, FILES)
    tables_before = warehouse.snapshot().tables
    assert (
        load(warehouse, FILES) == LoadReport(0, 0, 0, False)
        and warehouse.snapshot().tables == tables_before
    )
    assert load(warehouse, FILES | {"good": "4", "copy": FILES["good"]}).files_read == 2
    assert values(warehouse.read("numbers"), "number") == [1, 1, 2, 2, 3, 4]
    assert warehouse.read("numbers_quarantine").count() == 2
    assert load(warehouse, FILES, force=True).rows_loaded == 3


def test_surrogate_keys_increase_across_loads(warehouse):
    for number in range(3):
        load(warehouse, {f"file {number}": str(number)})
    assert [number for _, number in collect_tuples(warehouse.read("numbers"))] == [
        0,
        1,
        2,
    ]


def test_aborted_load_commits_no_rows_and_can_be_retried(warehouse):
    load(warehouse, {"earlier": "9"})
    assert load(warehouse, FILES, on_error=OnError.ABORT) == LoadReport(
        4, 0, 2, aborted=True
    )
    assert values(warehouse.read("numbers"), "number") == [9]
    assert values(read_error_log(warehouse), "error_job") == ["load numbers"]
    assert load(
        warehouse, FILES | {"mixed": "3", "bad": "4"}, on_error=OnError.ABORT
    ) == LoadReport(4, 4, 0, False)


def test_interrupt_between_data_and_history_writes_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "append", raise_interrupt)
        load(warehouse, FILES)
    load(warehouse, FILES | {"arrived meanwhile": "4"})
    assert values(warehouse.read("numbers"), "number") == [1, 2, 3, 4]


def test_file_modified_after_load_is_not_removable(spark, warehouse):
    load(warehouse, FILES)
    removable_df = removable_files(
        warehouse.snapshot(), stage(spark, FILES | {"good": "5", "new": "6"}), "numbers"
    )
    assert values(removable_df, "file_name") == ["empty"]
