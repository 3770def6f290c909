"""Materialized views of append-only tables, masked before any data is written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemill.operators.masking import MaskingRules, Viewer
from lakemill.sources.warehouse import Warehouse
from lakemill.streaming.runner import run_available_now


def maintain_masked_view(
    rows: DataFrame,
    warehouse: Warehouse,
    view: str,
    rules: MaskingRules,
    viewer: Viewer,
) -> None:
    """Mask a stream's new rows for ``viewer`` and append them to the table ``view``."""
    run_available_now(
        rules.apply(rows, viewer),
        warehouse,
        view,
        lambda txn, masked_df: txn.append(view, masked_df),
    )
