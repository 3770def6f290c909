import bz2
import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill import Warehouse
from lakemill.operators.loading import LoadOptions
from lakemill.plans.air_quality.queries import aqi_wide
from lakemill.plans.feeds.catalog import REPAIRS
from lakemill.plans.feeds.queries import csv_load_repairs
from lakemill.sources import folders
from lakemill.sources.stage import (
    file_versions,
    line_pieces,
    list_stage_files,
    read_stage,
    read_whole_files,
)
from lakemill.sources.tables import create_literal_table
from tests.helpers import RUN, assert_same_rows, table, collect_tuples
from tests.models import air_quality, feeds
from tests.models.values import md5

MODIFIED_AT = datetime(2025, 3, 9, 2, 30)


def write_file(folder, name, content, modified_at=MODIFIED_AT):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    mtime = modified_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "a stage"
    write_file(root, "day=1/plain.csv", b"\xef\xbb\xbfa,b\r\nc\n")
    write_file(root, "deep/er/packed.json.gz", "größe".encode())
    write_file(root, "100% a+b é.txt", b"bad \xff byte")
    write_file(root, "deep/empty é+.csv", b"")
    write_file(root, "_late/.hidden", bz2.compress(b"packed without saying so"))
    return root


def test_reads_whole_files_with_relative_paths(spark, folder):
    assert collect_tuples(
        read_whole_files(read_stage(spark, str(folder))),
        "file_name",
        "last_modified",
        "content",
    ) == [
        ("100% a+b é.txt", MODIFIED_AT, "bad \N{REPLACEMENT CHARACTER} byte"),
        ("_late/.hidden", MODIFIED_AT, "packed without saying so"),
        ("day=1/plain.csv", MODIFIED_AT, "\N{BYTE ORDER MARK}a,b\r\nc\n"),
        ("deep/empty é+.csv", MODIFIED_AT, ""),
        ("deep/er/packed.json.gz", MODIFIED_AT, "größe"),
    ]


@pytest.mark.parametrize("folders_per_task", [1, 500])
def test_listing_reports_on_disk_file_sizes(spark, folder, folders_per_task):
    files = [path for path in folder.rglob("*") if path.is_file()]
    expected = sorted(
        (str(path.relative_to(folder)), MODIFIED_AT, path.stat().st_size)
        for path in files
    )
    assert (
        collect_tuples(
            list_stage_files(folders.list_folder(spark, f"{folder}/", folders_per_task))
        )
        == expected
    )


def test_hashing_partitions_by_size_and_parsing_uses_default_parallelism(spark, folder):
    small_files_df = read_stage(spark, str(folder))
    large_files_df = small_files_df.withColumn("size_bytes", F.lit(2**30))
    assert [
        file_versions(df).rdd.getNumPartitions()
        for df in (small_files_df, large_files_df)
    ] == [1, 5]
    chunks_df = line_pieces(small_files_df)
    assert len(chunks_df.inputFiles()) == 1
    for parsed_df in (chunks_df, read_whole_files(small_files_df)):
        assert parsed_df.rdd.getNumPartitions() == min(
            5, spark.sparkContext.defaultParallelism
        )


@pytest.mark.parametrize("repeats", [0, 2])
def test_adds_file_hash_to_every_listing_row(spark, folder, repeats):
    files_df = read_stage(spark, str(folder))
    listing_df = files_df.union(files_df) if repeats else files_df.limit(0)
    expected = sorted(
        collect_tuples(read_whole_files(files_df), "file_name", "file_md5") * repeats
    )
    for hash_files in (file_versions, line_pieces):
        assert (
            collect_tuples(hash_files(listing_df), "file_name", "file_md5") == expected
        )


def test_runs_accept_directory_instead_of_stage_table(spark, awkward_dir, tmp_path):
    for name in ("aqi_files", "feed_files"):
        for file in table(awkward_dir, name):
            write_file(
                tmp_path / name,
                file["file_name"],
                file["content"].encode(),
                file["last_modified"],
            )
    assert_same_rows(
        aqi_wide(spark, str(tmp_path)),
        air_quality.pivot_readings(table(awkward_dir, "aqi_files")),
    )
    assert_same_rows(
        csv_load_repairs(spark, str(tmp_path)),
        feeds.good(table(awkward_dir, "feed_files"), "repairs"),
    )


def test_feed_includes_compressed_files(spark, tmp_path):
    write_file(tmp_path / "feed_files", "repairs/_a.csv.gz", b"header\nA1,,\n")
    assert collect_tuples(csv_load_repairs(spark, str(tmp_path))) == [
        ("repairs/_a.csv.gz", 2, "A1", None, None)
    ]


@pytest.mark.parametrize("name", ["repairs/large.csv", "repairs/large.csv.gz"])
def test_chunking_preserves_records_and_file_hash(
    spark, sample_dir, warehouse, tmp_path, monkeypatch, name
):
    content = "".join(
        file["content"]
        for file in feeds.filter_files(
            table(sample_dir, "feed_files"), "repairs", ".csv"
        )
    )
    write_file(tmp_path / "stage", name, content.encode())
    monkeypatch.setattr(folders, "PIECE_BYTES", 20_000)
    staged_df = read_stage(spark, str(tmp_path / "stage"))
    assert (
        line_pieces(staged_df).filter("octet_length(content) < 21000").count()
        > len(content) / 21_000
    )

    external_history_df = create_literal_table(
        spark, [(name, md5({"content": content}))], "file_name string, file_md5 string"
    )
    assert not REPAIRS.load(
        Warehouse.temporary(spark),
        staged_df,
        RUN,
        LoadOptions(loaded_elsewhere=external_history_df),
    ).files_read
    assert REPAIRS.load(warehouse, staged_df, RUN).files_read == 1
    write_file(tmp_path / "stage", name, content.encode(), datetime(2025, 4, 1))
    assert (
        REPAIRS.load(
            warehouse, read_stage(spark, str(tmp_path / "stage")), RUN
        ).files_read
        == 0
    )
    expected = feeds.good(
        [{"file_name": "repairs/large.csv", "content": content}], "repairs"
    )
    assert_same_rows(
        warehouse.read(REPAIRS.table).select(*REPAIRS.columns),
        expected,
        ignoring=["file_name"],
    )


def test_incremental_load_does_not_reopen_processed_files(spark, warehouse, tmp_path):
    def run_load(readable_files):
        staged_df = read_stage(spark, str(tmp_path / "stage"))
        path = F.when(F.col("file_name").isin(readable_files), F.col("path")).otherwise(
            "/cannot/be/opened"
        )
        return REPAIRS.load(
            warehouse, staged_df.withColumn("path", path), RUN
        ).files_read

    for name in ("repairs/old.csv", "repairs/touched.csv"):
        write_file(tmp_path / "stage", name, b"header\nA1,,\n")
    assert run_load(["repairs/old.csv", "repairs/touched.csv"]) == 2
    for name in ("repairs/new.csv", "repairs/touched.csv"):
        write_file(tmp_path / "stage", name, b"header\nA1,,\n", datetime(2025, 4, 1))
    assert (run_load(["repairs/new.csv", "repairs/touched.csv"]), run_load([])) == (
        1,
        0,
    )


def test_job_fails_if_file_changes_between_hashing_and_reading(spark, tmp_path):
    write_file(tmp_path, "a.csv", b"first")
    chunks_df = line_pieces(read_stage(spark, str(tmp_path)))
    write_file(tmp_path, "a.csv", b"other")
    with pytest.raises(PySparkException, match="changed while"):
        chunks_df.collect()
