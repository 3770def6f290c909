"""Shared fixtures for the Spark session, test data directories and a per-test warehouse."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lakemill import Warehouse, build_session
from tests.awkward_tables import (
    write_edge_case_tables,
    write_empty_tables,
    write_mixed_tables,
)
from tests.helpers import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC that observes DST, since results must not depend on the zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return write_empty_tables(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir, awkward_dir):
    return write_mixed_tables(tmp_path_factory.mktemp("mixed"), sample_dir, awkward_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the generated sample tables and the hand-written edge-case tables."""
    if request.param != "sample":
        request.getfixturevalue("scalable_plans_only")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def scalable_plans_only(spark, settings, monkeypatch):
    """Disable automatic broadcast joins to simulate large tables, and check the plan before each write or collect."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def patch_with_plan_check(target_class, action, get_df):
        original_method = getattr(target_class, action)

        def wrapper(self, *args):
            assert_scalable(get_df(self))
            return original_method(self, *args)

        monkeypatch.setattr(target_class, action, wrapper)

    patch_with_plan_check(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "toArrow"):
        patch_with_plan_check(type(spark.range(0)), action, lambda df: df)
