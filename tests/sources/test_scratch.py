from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import (
    freeing_shuffle_space,
    materialize,
    materialized_meanwhile,
    get_shared_folder,
)
from tests.helpers import collect_tuples


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_materialize_persists_stable_rows_to_shared_dir(spark):
    df = materialize(
        spark.range(5).select(F.current_timestamp().cast("string").alias("at")), "times"
    )
    assert collect_tuples(df) == collect_tuples(df)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_temporary_materialization_deletes_only_its_own_files_on_exit(spark):
    with freeing_shuffle_space(spark), materialized_meanwhile(
        spark.range(3), "passing"
    ) as temp_df:
        retained_df = materialize(temp_df.distinct(), "kept")
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        HadoopPath(spark, file).exists() for file in temp_files
    )
    assert collect_tuples(retained_df) == [(0,), (1,), (2,)]
