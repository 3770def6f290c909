import math
import uuid
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import correlation, fmean

import pyarrow.parquet as pq

from lakemill.plans.workloads import generated, queries, scans
from tests.helpers import RUN, collect_rows, table, collect_tuples, values
from tests.models.values import group_rows, non_null_values


def test_repair_table_has_equal_car_count_per_customer(spark, data_dir):
    size = len(table(data_dir, "employees"))
    rows = collect_tuples(queries.generate_repair_table(spark, data_dir))
    assert Counter(row[:2] for row in rows) == {
        (f"A{n:03}", date(2025, 8, 1)): size for n in range(1, 11)
    }
    digits = max(5, len(str(10 * size)))
    assert sorted(car for _, _, car in rows) == [
        f"ABC{n:0{digits}}" for n in range(1, 10 * size + 1)
    ]


def test_car_number_padding_widens_to_avoid_truncation(spark):
    repairs_df = generated.generate_repairs(spark, 2, 50_000, date(2025, 8, 1))
    assert collect_tuples(repairs_df.selectExpr("min(car)", "max(car)")) == [
        ("ABC000001", "ABC100000")
    ]


def test_random_measures_are_uniform_and_independent(spark, sample_dir):
    size = len(table(sample_dir, "employees"))
    rows = sorted(
        collect_rows(queries.generate_random_measures(spark, sample_dir)),
        key=lambda row: row["row_no"],
    )
    assert len({uuid.UUID(row["row_uuid"]) for row in rows}) == 3 * size
    series = []
    for group in group_rows(rows, "group_id").values():
        assert non_null_values(group, "row_no") == list(range(size))
        series += [non_null_values(group, f"col{column}") for column in range(1, 6)]
    for index, samples in enumerate(series):
        assert len(samples) == size and 1.5 <= min(samples) and max(samples) <= 1000.5
        assert abs(fmean(samples) - 501) <= 1500 / math.sqrt(size)
        assert all(
            abs(correlation(samples, other)) < 5 / math.sqrt(size)
            for other in series[:index]
        )


def test_random_values_depend_on_seed_not_parallelism(spark):
    def generate_samples(seed):
        return values(generated.random_measures(spark, ["x"], 50, 0, 1, seed), "col1")

    baseline = generate_samples(seed=7)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert (
        values(generated.random_measures(other_session, ["x"], 50, 0, 1, 7), "col1")
        == baseline
        != generate_samples(seed=8)
    )


def test_addresses_are_sorted_within_and_across_files(
    spark, sample_dir, warehouse, tmp_path, as_on_a_cluster
):
    ranked_rows = collect_tuples(
        queries.address_full_sort(spark, sample_dir, warehouse=warehouse),
        "sort_pos",
        "customer_id",
    )
    files = sorted(Path(tmp_path).rglob("part-*.parquet"))
    stored_ids = [
        customer_id
        for file in files
        for customer_id in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    ]
    assert len(files) > 1 and ranked_rows == list(enumerate(stored_ids, 1))


def test_steps_report_progress_and_error_type(spark, warehouse):
    steps = {
        "fine": lambda: spark.range(3),
        "broken": lambda: spark.table("missing"),
        "never": lambda: spark.range(1),
    }
    assert scans.run_steps(warehouse, steps, RUN) == "STATEMENT_OR_EXPRESSION_ERROR"
    progress = collect_tuples(warehouse.read(scans.PROGRESS_TABLE), "step", "outcome")
    assert progress == [
        ("broken", "STATEMENT_OR_EXPRESSION_ERROR"),
        ("fine", "SUCCESS"),
    ]
