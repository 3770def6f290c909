"""Small deterministic samples of large tables, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversampling by this many rows on top of twice the sample size makes a shortfall extremely unlikely.
_OVERSAMPLE_ROWS = 100


def sample_distinct_keys(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` distinct non-null values of ``key`` with the lowest hashes, or all if there are fewer.

    A plain sort and limit would send ``size`` rows from every task to a single task, so keys are first filtered
    by a hash threshold.
    """
    keys = rows.select(key).dropna()
    key_hash = F.xxhash64(key)
    fraction = (2 * size + _OVERSAMPLE_ROWS) / max(
        keys.agg(F.approx_count_distinct(key)).first()[0], 1
    )
    return (
        keys.filter(key_hash <= (fraction - 0.5) * 2.0**64)
        .distinct()
        .orderBy(key_hash)
        .limit(size)
    )
