"""Per-group summary statistics for numeric columns. Nulls and non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.functions.numbers import finite
from lakemill.operators.joins import lookup
from lakemill.operators.ordering import running_total
from lakemill.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Resolution of the log-scale histogram used to locate quartiles. Each bin is about 9% wider than the previous one.
_BINS_PER_DOUBLING = 8
# Added to the logarithm so that even the smallest positive double falls in a higher bin than zero.
_LOG2_OFFSET = 1080
# Approximate size of a group's histogram in input rows: around a hundred bins, each the size of ten values.
_ROWS_PER_HISTOGRAM = 1000


def describe(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact, linearly interpolated quartiles per group and column.

    Spark's built-in exact percentile holds all of a group's values in one task. Instead, a first scan builds a
    histogram that provides the moments and identifies the few bins containing the quartiles. A second scan filters
    to those bins, and only their values go through a distributed sort.
    """
    if not keys:
        return describe(rows.withColumn("_all", F.lit(0)), ["_all"], columns).drop(
            "_all"
        )
    group_cols = [*keys, "column_name"]
    values = _unpivot_values(
        _repartition_sparse_groups(rows, keys), keys, columns
    ).withColumn("bin", _bin(F.col("value")))
    histogram = materialize(_histogram(values, group_cols), "histogram")

    count = F.sum("count")
    sum_squared_deviations = F.sum(
        F.col("count")
        * (F.col("variance") + (F.col("mean") - F.col("group_mean")) ** 2)
    )
    moments = histogram.groupBy(*group_cols).agg(
        count.alias("value_count"),
        F.max("group_mean").alias("mean"),
        F.when(count > 1, F.sqrt(sum_squared_deviations / (count - 1))).alias("std"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    stats = lookup(
        moments,
        _exact_quartiles(rows, histogram, keys, columns),
        group_cols,
        match_nulls=True,
    )
    return stats.select(
        *group_cols, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_approximately(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per group and column.

    Quartiles are within ``rank_error`` of the true rank. A single scan builds a mergeable sketch of bounded
    size for each group and column.
    """

    def build_summary(column: str) -> Column:
        value = finite(F.col(column).cast("double"))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.percentile_approx(
                value, list(QUARTILES.values()), round(1 / rank_error)
            ).alias("estimates"),
            F.max(value).alias("max_value"),
        )

    summaries = rows.groupBy(*keys).agg(
        F.array(*map(build_summary, columns)).alias("summaries")
    )
    estimates = [
        F.get("estimates", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summaries.select(*keys, F.inline("summaries")).select(
        *keys, "column_name", "value_count", "min_value", *estimates, "max_value"
    )


def _repartition_sparse_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance by key if groups span partitions with too few rows in each to benefit from partial aggregation.

    Otherwise every task would shuffle a histogram for every group, and both task and group counts grow with
    the table. The rebalance hint still splits skewed groups.
    """
    hashes = rows.select(
        F.xxhash64(*keys).alias("group"),
        F.xxhash64(F.spark_partition_id(), *keys).alias("in_task"),
    )
    num_rows, num_groups, num_histograms = hashes.agg(
        F.count("*"), *map(F.approx_count_distinct, hashes.columns)
    ).first()
    is_sparse = (
        num_histograms > 2 * num_groups
        and num_rows < num_histograms * _ROWS_PER_HISTOGRAM
    )
    return rows.hint("rebalance", *keys) if is_sparse else rows


def _unpivot_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    numeric = rows.select(
        *keys,
        *(finite(F.col(column).cast("double")).alias(column) for column in columns),
    )
    return numeric.unpivot(list(keys), list(columns), "column_name", "value")


def _bin(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing bin index. About 34,000 bins cover all doubles."""
    magnitude = F.ceil((F.log2(F.abs(value)) + _LOG2_OFFSET) * _BINS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)


def _histogram(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    bins = values.groupBy(*group_cols, "bin").agg(
        F.count("value").alias("count"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_window = Window.partitionBy(*group_cols)
    group_count = F.sum("count").over(group_window)
    return bins.withColumns(
        {
            "group_count": group_count,
            "group_mean": F.try_divide(F.sum("sum").over(group_window), group_count),
            "below": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
        }
    )


def _filter_values_in_bins(
    rows: DataFrame, bins: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the values that fall in ``bins``, in long format. There are at most six bins per group and column.

    Joining before the unpivot looks up each row once. Joining after would shuffle each value with its key and name.
    """
    bin_aggs, filtered_cols = [], {}
    for index, column in enumerate(columns):
        value = finite(F.col(column).cast("double"))
        bins_col = f"_bins_{index}"
        bin_aggs.append(
            F.collect_list(F.when(F.col("column_name") == column, F.col("bin"))).alias(
                bins_col
            )
        )
        filtered_cols[column] = F.when(F.array_contains(bins_col, _bin(value)), value)
    filtered = lookup(
        rows, bins.groupBy(*keys).agg(*bin_aggs), keys, "inner", match_nulls=True
    ).withColumns(filtered_cols)
    return _unpivot_values(filtered, keys, columns).filter(F.isnotnull("value"))


def _exact_quartiles(
    rows: DataFrame, histogram: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles by ranking only the values in the bins that contain them.

    A row representing ``count`` values, preceded by ``below`` smaller ones, covers ranks ``[below, below + count)``.
    """
    group_cols = [*keys, "column_name"]
    positions = {
        name: (F.col("group_count") - 1) * quantile
        for name, quantile in QUARTILES.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(position)), F.col("value")))
        upper = F.max(F.when(contains_rank(F.ceil(position)), F.col("value")))
        return lower + (upper - lower) * F.max(position % 1)

    ranks = [
        round_func(position)
        for position in positions.values()
        for round_func in (F.floor, F.ceil)
    ]
    target_bins = histogram.filter(reduce(or_, map(contains_rank, ranks))).select(
        *group_cols, "bin", "group_count", "below"
    )
    value_counts = (
        _filter_values_in_bins(rows, target_bins, keys, columns)
        .groupBy(*group_cols, "value")
        .count()
    )
    binned = lookup(
        value_counts.withColumn("bin", _bin(F.col("value"))),
        target_bins,
        [*group_cols, "bin"],
        match_nulls=True,
    )
    cumulative_counts = running_total(
        binned.drop("bin"), [*group_cols, "below"], ["value"], "count", "within_bin"
    )
    ranked = cumulative_counts.withColumn(
        "below", F.col("below") + F.col("within_bin") - F.col("count")
    )
    return ranked.groupBy(*group_cols).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
