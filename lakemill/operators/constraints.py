"""Validate not-null, primary key and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import lookup
from lakemill.sources.tables import TableLoader, create_literal_table, union_all
from lakemill.sources.warehouse import Warehouse

REPORT_SCHEMA = "table_name string, rule string, column_name string, checked_rows long, bad_rows long, passed boolean"


class ConstraintViolation(RuntimeError):
    """Raised when rows violate an enforced constraint."""


@dataclass(frozen=True)
class Constraint(ABC):
    """Base class for a constraint on one column or a combination of columns."""

    rule: ClassVar[str]
    table: str
    columns: tuple[str, ...]

    @abstractmethod
    def offending_rows(self, tables: TableLoader) -> DataFrame:
        """Return the rows that violate the constraint."""


@dataclass(frozen=True)
class NotNull(Constraint):
    """None of the columns may be null."""

    rule = "not_null"

    def offending_rows(self, tables: TableLoader) -> DataFrame:
        return tables(self.table).filter(_any_null(self.columns))

    def bad_row_count(self) -> Column:
        """Return an aggregate that counts violations, so all not-null checks on a table can share one scan."""
        return F.count_if(_any_null(self.columns))


@dataclass(frozen=True)
class KeyConstraint(Constraint):
    """A constraint evaluated per key, using the statistics from ``_aggregate_key_stats``."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate on the key statistics that is true for keys violating the constraint."""

    def offending_rows(self, tables: TableLoader) -> DataFrame:
        join_keys = dict(zip(self.columns, _key_slot_types(tables, self), strict=True))
        invalid_keys_df = (
            _aggregate_key_stats(tables, [self])
            .filter(self.is_broken())
            .select(*join_keys.values())
        )
        return lookup(
            tables(self.table),
            invalid_keys_df,
            join_keys,
            "left_semi",
            match_nulls=True,
        )


@dataclass(frozen=True)
class PrimaryKey(KeyConstraint):
    """The key must be unique and contain no nulls. Every row with a duplicate key is a violation."""

    rule = "primary_key"

    def is_broken(self) -> Column:
        return F.expr("has_null OR rows > 1")


@dataclass(frozen=True)
class ForeignKey(KeyConstraint):
    """Every key without nulls must exist in ``parent``. ``parent_columns`` defaults to the same column names."""

    rule = "foreign_key"
    parent: str
    parent_columns: tuple[str, ...] = ()

    def is_broken(self) -> Column:
        return F.expr("NOT has_null AND NOT in_parent")


def validate(
    warehouse: Warehouse,
    constraints: Sequence[Constraint],
    violations_table: str,
    *,
    tables: TableLoader | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check constraints, store violating rows as JSON with their constraint, and return a per-constraint report.

    ``tables`` loads a table by name and defaults to reading the warehouse. Pass a transaction's ``read`` together
    with ``enforce`` to prevent tables that violate a constraint from being committed.
    """
    tables = cache(tables or warehouse.snapshot().read)
    counts = _count_rows(tables, constraints)
    violated = [constraint for constraint in constraints if counts[constraint]]
    with warehouse.draft() as draft:
        if violated:
            draft.replace(
                violations_table,
                union_all(
                    _find_violations(tables, constraint) for constraint in violated
                ),
            )
        else:
            draft.clear(violations_table)
    if violated and enforce:
        details = "; ".join(
            f"{' '.join(_describe(constraint))}: {counts[constraint]}"
            for constraint in violated
        )
        raise ConstraintViolation(
            f"Rows break constraints, see {violations_table}. {details}"
        )
    report = [
        (
            *_describe(constraint),
            counts[constraint.table],
            counts[constraint],
            not counts[constraint],
        )
        for constraint in constraints
    ]
    return create_literal_table(warehouse.spark, report, REPORT_SCHEMA)


def _count_rows(tables: TableLoader, constraints: Sequence[Constraint]) -> Counter:
    """Count the rows per table and the violations per constraint in a single Spark query."""
    key_constraints = [
        constraint
        for constraint in constraints
        if isinstance(constraint, KeyConstraint)
    ]
    not_null_constraints = [
        constraint for constraint in constraints if isinstance(constraint, NotNull)
    ]
    table_names = list(dict.fromkeys(constraint.table for constraint in constraints))
    subjects = [*key_constraints, *not_null_constraints, *table_names]

    count_dfs = []
    for name in table_names:
        count_exprs = {
            name: F.count("*"),
            **{
                rule: rule.bad_row_count()
                for rule in not_null_constraints
                if rule.table == name
            },
        }
        counts_by_index = F.map_from_arrays(
            F.lit(list(map(subjects.index, count_exprs))),
            F.array(*count_exprs.values()),
        )
        count_dfs.append(
            tables(name).agg(F.explode(counts_by_index).alias("subject", "rows"))
        )
    if key_constraints:
        is_violated = F.array(
            *(constraint.is_broken() for constraint in key_constraints)
        )[F.col("subject")]
        count_dfs.append(
            _aggregate_key_stats(tables, key_constraints)
            .filter(is_violated)
            .groupBy("subject")
            .agg(F.sum("rows").alias("rows"))
        )
    return Counter(
        {
            subjects[index]: row_count
            for index, row_count in union_all(count_dfs).collect()
        }
    )


def _aggregate_key_stats(
    tables: TableLoader, constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Compute ``rows``, ``has_null`` and ``in_parent`` per constraint and key. ``subject`` is the constraint index.

    All constraints share one scan per table and one shuffle. Partial aggregation reduces a hot key to one row per task.
    """
    slot_types = {
        slot: data_type
        for constraint in constraints
        for slot, data_type in _key_slot_types(tables, constraint).items()
    }
    structs_by_table = defaultdict(list)
    for constraint_index, constraint in enumerate(constraints):
        key_sources = [(constraint.table, constraint.columns, False)]
        if isinstance(constraint, ForeignKey):
            key_sources.append(
                (
                    constraint.parent,
                    constraint.parent_columns or constraint.columns,
                    True,
                )
            )
        for table, columns, is_parent in key_sources:
            columns_by_slot = dict(
                zip(_key_slot_types(tables, constraint), columns, strict=True)
            )
            structs_by_table[table].append(
                _key_struct_sql(
                    constraint_index, columns_by_slot, is_parent, slot_types
                )
            )
    keys_df = union_all(
        tables(table).selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
    return keys_df.groupBy("subject", "has_null", *slot_types).agg(
        F.count_if(~F.col("is_parent")).alias("rows"),
        F.bool_or("is_parent").alias("in_parent"),
    )


def _key_struct_sql(
    constraint_index: int,
    columns_by_slot: Mapping[str, str],
    is_parent: bool,
    slot_types: Mapping[str, str],
) -> str:
    """Build the SQL struct expression for one key. With dozens of keys, this is much faster than building Columns."""
    quoted_columns = {
        slot: f"`{column.replace('`', '``')}`"
        for slot, column in columns_by_slot.items()
    }
    has_null = " OR ".join(f"{column} IS NULL" for column in quoted_columns.values())
    slot_exprs = (
        f"try_cast({quoted_columns.get(slot, 'NULL')} AS {data_type}) AS {slot}"
        for slot, data_type in slot_types.items()
    )
    return f"struct({constraint_index} AS subject, {has_null} AS has_null, {is_parent} AS is_parent, {', '.join(slot_exprs)})"


def _key_slot_types(tables: TableLoader, constraint: KeyConstraint) -> dict[str, str]:
    """Map the statistics columns (slots) holding a constraint's key to their types. Keys of the same types share slots."""
    schema = tables(constraint.table).schema
    data_types = (
        schema[column].dataType.simpleString() for column in constraint.columns
    )
    return {
        re.sub(r"\W", "_", f"key{position}_{data_type}"): data_type
        for position, data_type in enumerate(data_types)
    }


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _describe(constraint: Constraint) -> tuple[str, str, str]:
    return constraint.table, constraint.rule, ",".join(constraint.columns)


def _find_violations(tables: TableLoader, constraint: Constraint) -> DataFrame:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    violations_df = constraint.offending_rows(tables).select(
        *map(F.lit, _describe(constraint)), row_json
    )
    return violations_df.toDF("table_name", "rule", "column_name", "offending_row")
