"""Quarterly customer purchase profiles and their rollup by market."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.numbers import finite, divide_and_round, to_hundredths
from lakemill.operators.rollup import level_label, roll_up
from lakemill.operators.variety import distinct_counts_and_modes
from lakemill.plans.sales.orders import MARKET, located_customers, orders_between
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import TableLoader

# Labels for the four rollup levels of the cohort report, most granular first.
LEVEL_LABELS = (
    "CUSTOMER_SEGMENT_DETAIL",
    "NATION_REGION_SUMMARY",
    "REGION_SUMMARY",
    "GLOBAL_SUMMARY",
)

# Conditional order counts in a profile: output column -> (source column, value to match).
ORDER_COUNT_FILTERS = {
    "urgent_orders": ("o_orderpriority", "1-URGENT"),
    "low_priority_orders": ("o_orderpriority", "5-LOW"),
    "completed_orders": ("o_orderstatus", "F"),
    "open_orders": ("o_orderstatus", "O"),
}
RETURNED_FLAG = "R"

_MONEY_TYPE = "decimal(18,2)"
_QUARTER_COLUMNS = ("order_year", "order_quarter")
_PROFILE_KEY = ["c_custkey", "quarter_start"]
_DISTINCT_COUNT_COLUMNS = {
    "unique_parts_purchased": "l_partkey",
    "unique_suppliers": "l_suppkey",
}
_ORDER_COLUMNS = (
    "o_orderkey",
    *_PROFILE_KEY,
    "order_day",
    "order_cents",
    "o_orderpriority",
    "o_orderstatus",
)


def build_quarterly_profiles(
    load_table: TableLoader,
    first_day: date,
    end_day: date,
    manufacturer: str = "p_type",
    shipping_mode: str = "l_linestatus",
) -> DataFrame:
    """Build one profile per customer and quarter from line items with a matching order, part and supplier.

    An order's value is counted once per line item. ``manufacturer`` and ``shipping_mode`` are column names in the
    part and line item tables. Ties for the most frequent value resolve to the lowest value.

    Pre-aggregating by order turns seven of the twelve distinct counts into plain counts. It also yields each
    profile's row count, which ``distinct_counts_and_modes`` uses to choose a safe strategy for the other five.
    """
    distinct_columns = {
        **_DISTINCT_COUNT_COLUMNS,
        "unique_brands": "p_brand",
        "unique_manufacturers": manufacturer,
        "unique_shipping_modes": shipping_mode,
    }
    mode_columns = {
        "most_purchased_brand": "p_brand",
        "most_used_manufacturer": manufacturer,
        "preferred_shipping_mode": shipping_mode,
    }
    lines_df = materialize(
        _join_order_lines(load_table, first_day, end_day, distinct_columns.values()),
        "order-lines",
    )
    totals_df = materialize(
        _aggregate_profile_totals(lines_df, distinct={}), "order-totals"
    )
    stats_df = distinct_counts_and_modes(
        lines_df, _PROFILE_KEY, totals_df, distinct_columns, mode_columns
    )
    return _join_customers(
        load_table,
        stats_df.join(totals_df, _PROFILE_KEY),
        distinct_columns,
        mode_columns,
    )


def build_cohort_profiles(
    load_table: TableLoader, first_day: date, end_day: date
) -> DataFrame:
    """Build the quarterly profile columns that ``build_cohort_report`` needs, in one pass without materializing."""
    lines_df = _join_order_lines(
        load_table, first_day, end_day, _DISTINCT_COUNT_COLUMNS.values()
    )
    return _join_customers(
        load_table,
        _aggregate_profile_totals(lines_df, _DISTINCT_COUNT_COLUMNS),
        _DISTINCT_COUNT_COLUMNS,
        favourites=(),
    )


def build_cohort_report(profiles_df: DataFrame) -> DataFrame:
    """Roll up quarterly profiles by segment, nation, region and overall, highest revenue first per level and quarter.

    Profile metrics are aggregated as is: amounts are already rounded to 0.01 million per customer, distinct
    counts are summed, and averages of averages are unweighted.
    """
    rollup_df = roll_up(
        profiles_df,
        _QUARTER_COLUMNS,
        MARKET,
        "grouping_level",
        F.count("*").alias("unique_customers"),
        F.sum("total_orders").alias("total_orders_all"),
        F.sum("unique_parts_purchased").alias("total_unique_parts"),
        F.sum("unique_suppliers").alias("total_unique_suppliers"),
        F.sum("total_order_value_millions")
        .cast(_MONEY_TYPE)
        .alias("total_revenue_millions"),
        F.sum("total_discount_millions")
        .cast(_MONEY_TYPE)
        .alias("total_discounts_millions"),
        F.sum("total_tax_millions").cast(_MONEY_TYPE).alias("total_tax_millions"),
        F.avg(F.col("avg_order_value").cast("double")).alias(
            "avg_order_value_across_customers"
        ),
        F.avg("customer_lifetime_days").alias("avg_customer_lifetime_days"),
        F.avg("active_months").alias("avg_active_months_per_customer"),
        F.avg(finite(F.col("account_balance"))).alias("avg_account_balance"),
    )
    customer_count = F.col("unique_customers")
    revenue = F.col("total_revenue_millions")
    return rollup_df.select(
        "grouping_level",
        level_label("grouping_level", LEVEL_LABELS).alias("analysis_level"),
        *rollup_df.columns[1:],
        divide_and_round(revenue * 100, customer_count * 100, 2)
        .cast(_MONEY_TYPE)
        .alias("revenue_per_customer"),
        divide_and_round(F.col("total_orders_all"), customer_count, 1)
        .cast("decimal(18,1)")
        .alias("orders_per_customer"),
    ).orderBy(
        "grouping_level",
        *_QUARTER_COLUMNS,
        revenue.desc_nulls_last(),
        *map(F.asc_nulls_last, MARKET),
    )


def _join_customers(
    load_table: TableLoader,
    totals_df: DataFrame,
    distinct: Iterable[str],
    favourites: Iterable[str],
) -> DataFrame:
    measure_columns = totals_df.drop(
        *_PROFILE_KEY, "rows", "total_orders", *distinct, *favourites
    ).columns
    return totals_df.join(located_customers(load_table), "c_custkey").select(
        "c_custkey",
        F.year("quarter_start").alias("order_year"),
        F.quarter("quarter_start").alias("order_quarter"),
        "customer_name",
        "account_balance",
        *MARKET,
        "total_orders",
        *distinct,
        *measure_columns,
        *favourites,
    )


def _join_order_lines(
    load_table: TableLoader,
    first_day: date,
    end_day: date,
    extra_columns: Iterable[str],
) -> DataFrame:
    """Join the large tables once. Monetary values stay in integer hundredths until the final aggregation."""
    orders_df = orders_between(load_table, first_day, end_day).withColumns(
        {
            "c_custkey": F.col("o_custkey"),
            "quarter_start": F.trunc("o_orderdate", "quarter"),
            "order_day": F.col("o_orderdate").cast("date"),
            "order_cents": to_hundredths(F.col("o_totalprice")),
        }
    )
    amount_columns = {
        "price": "l_extendedprice",
        "discount": "l_discount",
        "tax": "l_tax",
    }
    return (
        load_table("lineitem")
        .join(load_table("part"), F.col("l_partkey") == F.col("p_partkey"))
        .join(
            load_table("supplier"),
            F.col("l_suppkey") == F.col("s_suppkey"),
            "left_semi",
        )
        .join(orders_df.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            *dict.fromkeys([*_ORDER_COLUMNS, *extra_columns]),
            *(
                to_hundredths(F.col(column)).alias(name)
                for name, column in amount_columns.items()
            ),
            finite(F.col("l_quantity")).alias("quantity"),
            (F.col("l_returnflag") == RETURNED_FLAG).alias("is_returned"),
        )
    )


def _aggregate_profile_totals(
    lines_df: DataFrame, distinct: Mapping[str, str]
) -> DataFrame:
    """Aggregate line and order counts, amounts, quantities, dates and the ``distinct`` counts per profile.

    Each line item is exploded into one row for its order and one per ``distinct`` column, with the other non-key
    columns set to null. A group then covers one order or one value of a profile, spreading skewed customers across tasks.
    """
    order_columns = [
        column
        for column in lines_df.columns
        if column not in (*_PROFILE_KEY, *distinct.values())
    ]
    grouping_ids = dict.fromkeys(order_columns, 0) | {
        column: gid for gid, column in enumerate(distinct.values(), 1)
    }
    exploded_df = lines_df.withColumn(
        "facet", F.explode(F.lit(list(range(len(distinct) + 1))))
    ).withColumns(
        {
            column: F.when(F.col("facet") == gid, F.col(column))
            for column, gid in grouping_ids.items()
        }
    )
    price = F.col("price")
    per_order_df = exploded_df.groupBy(*_ORDER_COLUMNS, *distinct.values()).agg(
        F.count("o_orderkey").alias("lines"),
        F.bool_or("is_returned").alias("has_return"),
        F.sum(price).alias("price"),
        F.count(price).alias("priced_lines"),
        F.sum(price * F.col("discount")).alias("discount"),
        F.sum(price * F.col("tax")).alias("tax"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("counted_lines"),
    )

    def decimal_sum(amount: Column) -> Column:
        return F.sum(amount.cast("decimal(19,0)")).cast("decimal(27,0)")

    def sum_in_millions(amount: Column, scale: int) -> Column:
        return (decimal_sum(amount) * F.lit(Decimal(10) ** -(6 + scale))).cast(
            _MONEY_TYPE
        )

    def mean(amount: Column, count: Column) -> Column:
        return divide_and_round(decimal_sum(amount), F.sum(count) * 100, 2).cast(
            _MONEY_TYPE
        )

    order_value = F.col("order_cents") * F.col("lines")
    order_day = F.col("order_day")
    measures = (
        F.bit_count(F.bit_or(F.expr("shiftleft(1, month(order_day))")))
        .cast("bigint")
        .alias("active_months"),
        *(
            F.count_if(F.col(column) == code).alias(name)
            for name, (column, code) in ORDER_COUNT_FILTERS.items()
        ),
        F.count_if("has_return").alias("orders_with_returns"),
        sum_in_millions(order_value, 2).alias("total_order_value_millions"),
        sum_in_millions(F.col("price"), 2).alias("total_extended_price_millions"),
        sum_in_millions(F.col("discount"), 4).alias("total_discount_millions"),
        sum_in_millions(F.col("tax"), 4).alias("total_tax_millions"),
        mean(order_value, F.when(order_value.isNotNull(), F.col("lines"))).alias(
            "avg_order_value"
        ),
        mean(F.col("price"), F.col("priced_lines")).alias("avg_line_item_value"),
        F.sum("quantity").alias("total_quantity_ordered"),
        F.try_divide(F.sum("quantity"), F.sum("counted_lines")).alias(
            "avg_quantity_per_line"
        ),
        F.min(order_day).alias("first_order_date"),
        F.max(order_day).alias("last_order_date"),
        F.datediff(F.max(order_day), F.min(order_day)).alias("customer_lifetime_days"),
    )
    counts = (
        F.count(column).alias(name)
        for name, column in {"total_orders": "o_orderkey", **distinct}.items()
    )
    return per_order_df.groupBy(_PROFILE_KEY).agg(
        F.sum("lines").alias("rows"), *counts, *measures
    )
