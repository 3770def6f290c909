"""Find virtual machines with out-of-bounds settings and look up their owners."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import is_full_match
from lakemill.operators.changes import filter_new_rows
from lakemill.operators.joins import lookup
from lakemill.sources.warehouse import Warehouse

SETTINGS_HISTORY = "ops.vm_settings_history"
SHARED_MACHINES = "ops.vm_shared_machines"

# Minimum and maximum allowed values (inclusive), for the settings that have them.
LOWER_BOUNDS = {"s1": 5}
UPPER_BOUNDS = {"s2": 500}


def summarize_machine_owners(ownership: DataFrame) -> DataFrame:
    """Return the minimum ``owner_id`` and the number of distinct ``owners`` for each machine.

    Ownership records store ``vm_id`` as a string. Only all-digit IDs are kept, and leading zeros are ignored.
    """
    vm_id = F.when(
        is_full_match(F.col("vm_id"), "[0-9]+"), F.col("vm_id").try_cast("bigint")
    )
    vm_owners = ownership.select(vm_id.alias("vm_id"), "emp_id").dropna()
    return vm_owners.groupBy("vm_id").agg(
        F.min("emp_id").alias("owner_id"), F.count_distinct("emp_id").alias("owners")
    )


def find_shared_machines(ownership: DataFrame) -> DataFrame:
    """Return machines with multiple owners. Each ``vm_id`` is expected to map to a single owner."""
    return summarize_machine_owners(ownership).filter("owners > 1")


def find_out_of_bounds_settings(
    settings: DataFrame,
    lower_bounds: Mapping[str, int] = LOWER_BOUNDS,
    upper_bounds: Mapping[str, int] = UPPER_BOUNDS,
) -> DataFrame:
    """Return settings with a value below their lower bound or above their upper bound."""
    name, value = F.col("vm_setting"), F.col("value")
    conditions = [
        (name == setting) & (value < bound) for setting, bound in lower_bounds.items()
    ]
    conditions += [
        (name == setting) & (value > bound) for setting, bound in upper_bounds.items()
    ]
    return settings.filter(F.array_contains(F.array(F.lit(False), *conditions), True))


def record_violations(
    warehouse: Warehouse, settings: DataFrame, ownership: DataFrame, check_date: date
) -> None:
    """Append the day's new violations and their owners to the history, and overwrite ``SHARED_MACHINES``."""
    violations = lookup(
        find_out_of_bounds_settings(settings),
        summarize_machine_owners(ownership),
        ["vm_id"],
    ).select(
        "file_name",
        "line_no",
        "vm_id",
        "vm_setting",
        F.col("value").alias("setting_value"),
        "owner_id",
        F.lit(check_date).alias("check_date"),
    )
    with warehouse.draft() as txn:
        key_columns = ["check_date", "file_name", "line_no"]
        txn.append(
            SETTINGS_HISTORY,
            filter_new_rows(txn, SETTINGS_HISTORY, violations, key_columns),
        )
        txn.replace(SHARED_MACHINES, find_shared_machines(ownership))
