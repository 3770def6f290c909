"""Bonus and taxable income calculations, using decimal arithmetic with HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.changes import update_where
from lakemill.sources.warehouse import Warehouse

# Tax parameters: the flat deduction, rates by tax code, the default rate for other codes, and the fraction
# of salary that an exemption must exceed to apply.
STANDARD_DEDUCTION = 30_000
RATES = {"A": Decimal("0.10"), "B": Decimal("0.15"), "C": Decimal("0.20")}
DEFAULT_RATE = Decimal("0.30")
EXEMPTION_THRESHOLD = Decimal("0.3")

_WHOLE_DECIMAL_TYPE = "decimal(20,0)"


def award_bonus(warehouse: Warehouse, table: str, percent: Decimal, rating: int) -> int:
    """Set the bonus to a percentage of salary for employees with ``rating``, and return the updated row count."""
    bonus = F.col("salary") * F.lit(Decimal(percent) / 100)
    with warehouse.draft() as txn:
        return update_where(
            txn, table, F.col("performance_rating") == rating, {"bonus": bonus}
        )


def compute_taxable_income(
    salary: Column, tax_code: Column, exemption: Column
) -> Column:
    """Return taxable income as a non-negative integer, or null if the salary is zero or either amount is null."""
    salary = salary.cast(_WHOLE_DECIMAL_TYPE)
    exemption = exemption.cast(_WHOLE_DECIMAL_TYPE)
    tax_rate = F.coalesce(
        *(F.when(tax_code == code, F.lit(rate)) for code, rate in RATES.items()),
        F.lit(DEFAULT_RATE),
    )
    excess_over_threshold = exemption - salary * F.lit(EXEMPTION_THRESHOLD)
    exemption_applies = F.when(salary > 0, excess_over_threshold > 0).otherwise(
        excess_over_threshold < 0
    )
    income = (
        salary * (1 - tax_rate)
        - STANDARD_DEDUCTION
        - F.when(exemption_applies, exemption).otherwise(0)
    )
    return F.when(
        (salary != 0) & exemption.isNotNull(),
        F.greatest(income, F.lit(0)).cast(_WHOLE_DECIMAL_TYPE).cast("bigint"),
    )


def with_taxable_income(employees_df: DataFrame, raise_percent: Decimal) -> DataFrame:
    """Add columns for each employee's taxable income before and after a raise."""
    salary = F.col("salary")
    tax_columns = (F.col("tax_code"), F.col("tax_exemption"))
    raised_salary = salary * F.lit(1 + Decimal(raise_percent) / 100)
    return employees_df.withColumns(
        {
            "taxable_income": compute_taxable_income(salary, *tax_columns),
            "taxable_income_raised": compute_taxable_income(
                raised_salary, *tax_columns
            ),
        }
    )
