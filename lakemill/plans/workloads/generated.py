"""Large synthetic tables for load tests. Rows derive from their index, so partitions are generated independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def generate_repairs(
    spark: SparkSession, num_customers: int, rows_per_customer: int, month: date
) -> DataFrame:
    """Generate ``rows_per_customer`` repairs per customer (``A001``, ``A002``, ...), each with a unique car code."""

    def format_code(
        prefix: str, number: Column, max_value: int, min_digits: int
    ) -> Column:
        return F.concat(
            F.lit(prefix),
            F.lpad(number.cast("string"), max(min_digits, len(str(max_value))), "0"),
        )

    num_rows = num_customers * rows_per_customer
    index = F.col("id")
    return spark.range(num_rows).select(
        format_code(
            "A",
            F.call_function("div", index, F.lit(rows_per_customer)) + 1,
            num_customers,
            3,
        ).alias("customer_code"),
        F.lit(month).alias("run_month"),
        format_code("ABC", index + 1, num_rows, 5).alias("car"),
    )


def random_measures(
    spark: SparkSession,
    groups: Sequence[str],
    rows_per_group: int,
    low: float,
    high: float,
    seed: int,
    num_columns: int = 5,
) -> DataFrame:
    """Generate numbered rows per group, with a random UUID and independent uniform samples from ``low`` to ``high``.

    Each sample is a hash of the seed, group, column and row number. Unlike ``rand``, it is independent of partitioning.
    """

    def sample_uniform(column_no: int) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "group_id", F.lit(column_no), "row_no"),
            64 - _FRACTION_BITS,
        )
        return (bits * ((high - low) / 2**_FRACTION_BITS) + low).alias(
            f"col{column_no}"
        )

    df = (
        spark.range(rows_per_group)
        .select(F.explode(F.lit(list(groups))), "id")
        .toDF("group_id", "row_no")
    )
    return df.select(
        "*", F.uuid().alias("row_uuid"), *map(sample_uniform, range(1, num_columns + 1))
    )
