"""Load purchase batches from files containing one JSON array of prices per line.

Each batch is validated as a single row before being exploded, so neither atomic nor partial loads need a join
or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.functions.documents import parse_value, get_value_at_path
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.numbers import DECIMAL_PATTERN, parse_number
from lakemill.operators.flatten import flatten_array
from lakemill.operators.loading import LoadReport, Target, load_into
from lakemill.plans.feeds.catalog import filter_staged_files
from lakemill.sources.formats import split_lines
from lakemill.sources.warehouse import Warehouse

PURCHASES = "bronze.purchases"


def purchase_files(stage: DataFrame) -> DataFrame:
    """Return the staged files for the purchases feed."""
    return filter_staged_files(stage, "purchases", ".json")


def read_batches(files: DataFrame) -> DataFrame:
    """Parse each line of ``files`` into integer ``prices`` and a 1-based ``first_bad_pos``.

    A valid price is null, a JSON number, or a string of digits with an optional sign and fraction. Invalid values
    become null in ``prices``. If the line is not a JSON array, ``prices`` is null and ``first_bad_pos`` is 0.
    """
    values = parse_value(F.col("raw_record"), "array<variant>")
    with_text = F.transform(
        values,
        lambda value: F.struct(
            value.alias("value"), get_value_at_path(value).alias("text")
        ),
    )
    batches = split_lines(files).select(
        "*", evaluate_once(items=F.transform(with_text, _parse_price))
    )
    is_bad = F.transform(
        "items", lambda item: item["is_given"] & item["price"].isNull()
    )
    first_bad_pos = F.when(F.isnull("items"), 0).otherwise(
        F.nullifzero(F.array_position(is_bad, True)).cast("int")
    )
    line_no = F.col("record_no").alias("line_no")
    prices = F.col("items.price").alias("prices")
    return batches.select(
        "*", line_no, prices, evaluate_once(first_bad_pos=first_bad_pos)
    ).drop("items")


def load_purchases(
    warehouse: Warehouse, files: DataFrame, run: RunContext, *, atomic: bool
) -> LoadReport:
    """Load new files into ``PURCHASES``. See ``purchase_target`` for error handling."""
    return load_into(
        warehouse, files, purchase_target(PURCHASES, run, atomic=atomic), run
    )


def purchase_target(table: str, run: RunContext, *, atomic: bool) -> Target:
    """Build a load target with one order per price. Invalid batches are quarantined with their ``first_bad_pos``.

    If ``atomic``, one invalid price rejects the whole batch. Otherwise, the prices before it are loaded.
    """

    def parse(pending_files: DataFrame) -> DataFrame:
        first_bad_pos = F.col("first_bad_pos")
        accepted_count = F.lit(0) if atomic else F.greatest(first_bad_pos - 1, F.lit(0))
        accepted = F.coalesce(F.slice("prices", 1, accepted_count), F.array())
        # For an invalid batch, append a null placeholder to the accepted prices. It becomes the quarantine row.
        items = F.when(first_bad_pos.isNull(), F.col("prices")).otherwise(
            F.concat(accepted, F.array(F.lit(None)))
        )
        exploded = flatten_array(
            read_batches(pending_files), items, "item_pos", "price", outer=True
        )
        is_rejected = first_bad_pos.isNotNull() & (F.col("item_pos") > accepted_count)
        return exploded.withColumns(
            {
                "record_no": F.when(F.isnotnull("item_pos"), F.col("record_no")),
                "reject_reason": F.when(
                    is_rejected,
                    F.when(first_bad_pos == 0, "bad_json").otherwise("bad_value"),
                ),
                "order_date": run.timestamp,
            }
        )

    columns = ("file_name", "line_no", "item_pos", "price", "order_date")
    return Target(table, parse, columns, "sale_id", ("first_bad_pos",))


def map_prices(
    batches: DataFrame, func: Callable[[Column], Column], output_col: str
) -> DataFrame:
    """Apply ``func`` to each price in each batch, preserving order. Batches that are not JSON arrays are dropped."""
    mapped = F.transform("prices", func).alias(output_col)
    return batches.filter("prices IS NOT NULL").select("file_name", "line_no", mapped)


def _parse_price(item: Column) -> Column:
    """Parse a price as a bigint. Scientific notation is allowed in JSON numbers but not in quoted strings."""
    text = item["text"]
    is_quoted = F.to_json(item["value"]).startswith('"')
    price = F.coalesce(
        parse_number(text, "bigint", DECIMAL_PATTERN),
        F.when(~is_quoted, parse_number(text, "bigint")),
    )
    return F.struct(price.alias("price"), text.isNotNull().alias("is_given"))
