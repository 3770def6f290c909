import re
from datetime import datetime
from decimal import Decimal

import pytest

from lakemill import Warehouse, cli
from lakemill.operators.loading import OnError
from lakemill.plans.catalog import discover_runs, get_module_runs
from tests.helpers import collect_tuples


def parse_cli_args(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_options_are_parsed_as_run_parameter_types():
    args = parse_cli_args("usage_spikes data --now 2025-01-02T03:04 --factor 2.5")
    assert (args.now, args.factor, args.warehouse) == (
        datetime(2025, 1, 2, 3, 4),
        Decimal("2.5"),
        None,
    )
    assert (
        parse_cli_args("aqi_raw_load data --on-error abort").on_error is OnError.ABORT
    )
    assert parse_cli_args("sales_total_for_keys data --employees 4 5").employees == [
        4,
        5,
    ]
    assert parse_cli_args("star_match_fact data --no-full").full is False


def test_streaming_run_requires_warehouse_for_checkpoints():
    with pytest.raises(SystemExit):
        parse_cli_args("stream_daily_cost landing")


def test_run_updates_specified_warehouse_and_writes_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "result")
    cli.main(
        [
            "apply_bonus",
            awkward_dir,
            "--percent",
            "10",
            "--rating",
            "1",
            "--warehouse",
            root,
            "--output",
            output,
        ]
    )
    for df in (
        spark.read.parquet(output),
        Warehouse(spark, root).read("clean.employees"),
    ):
        assert collect_tuples(df.filter("performance_rating = 1"), "bonus") == [
            (300_000,)
        ]
