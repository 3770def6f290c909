import math
from fractions import Fraction
from statistics import fmean

from lakemill.plans.equivalents import equivalent_sql
from lakemill.plans.sales import queries
from tests.helpers import assert_same_rows, collect_rows, run_sql, values
from tests.models.values import (
    group_rows,
    non_null_values,
    select_columns,
    round_half_up,
)

MARKET_COLUMNS = ["region_name", "nation_name", "market_segment"]


def test_cohort_rollup_aggregates_customer_profiles(spark, data_dir):
    levels = {
        0: "CUSTOMER_SEGMENT_DETAIL",
        1: "NATION_REGION_SUMMARY",
        3: "REGION_SUMMARY",
        7: "GLOBAL_SUMMARY",
    }
    expanded_profiles = [
        profile
        | {"grouping_level": level, "analysis_level": label}
        | dict.fromkeys(MARKET_COLUMNS[3 - rollup_depth :])
        for profile in run_sql(data_dir, equivalent_sql("customer_quarter_profile"))
        for rollup_depth, (level, label) in enumerate(levels.items())
    ]
    group_keys = [
        "grouping_level",
        "analysis_level",
        "order_year",
        "order_quarter",
        *MARKET_COLUMNS,
    ]
    expected = [
        select_columns(profiles[0], *group_keys) | _build_cohort_row(profiles)
        for profiles in group_rows(expanded_profiles, *group_keys).values()
    ]

    rows = collect_rows(queries.customer_cohort_rollup(spark, data_dir))
    assert_same_rows(rows, expected)

    def sort_key(row):
        revenue = row["total_revenue_millions"]
        return (
            row["grouping_level"],
            row["order_year"],
            row["order_quarter"],
            math.inf if revenue is None else -revenue,
        )

    assert rows == sorted(rows, key=sort_key)


def _build_cohort_row(profiles):
    sum_columns = {
        "total_orders_all": "total_orders",
        "total_unique_parts": "unique_parts_purchased",
        "total_unique_suppliers": "unique_suppliers",
        "total_revenue_millions": "total_order_value_millions",
        "total_discounts_millions": "total_discount_millions",
        "total_tax_millions": "total_tax_millions",
    }
    mean_columns = {
        "avg_order_value_across_customers": "avg_order_value",
        "avg_customer_lifetime_days": "customer_lifetime_days",
        "avg_active_months_per_customer": "active_months",
        "avg_account_balance": "account_balance",
    }
    customer_count = len({profile["c_custkey"] for profile in profiles})
    row = {"unique_customers": customer_count}
    for name, source_column in (sum_columns | mean_columns).items():
        finite_values = list(
            filter(math.isfinite, non_null_values(profiles, source_column))
        )
        row[name] = (
            (sum if name in sum_columns else fmean)(finite_values)
            if finite_values
            else None
        )
    revenue = row["total_revenue_millions"]
    row["revenue_per_customer"] = (
        None
        if revenue is None
        else round_half_up(Fraction(revenue) / customer_count, 2)
    )
    row["orders_per_customer"] = round_half_up(
        Fraction(row["total_orders_all"], customer_count), 1
    )
    return row
