"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so each is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines projected expressions into filters, which would reparse a document for every
    predicate that references it. The optimizer never inlines generator output, so the generator acts as a barrier.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
