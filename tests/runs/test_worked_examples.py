"""Tests with hand-calculated expected results. All personal data and numbers are synthetic."""

from datetime import date, time
from decimal import Decimal

import pytest

from lakemill.operators.masking import Viewer
from lakemill.operators.views import sum_across_tables
from lakemill.plans.payroll.queries import taxable_income
from lakemill.plans.privacy.queries import mask_other_roles
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import collect_tuples


@pytest.fixture
def folder_with(spark, sample_dir, tmp_path):
    """Return a function that writes Parquet tables from partial rows, filling omitted columns with nulls."""

    def write_tables(**tables):
        for name, rows in tables.items():
            schema = read_table(spark, sample_dir, name).schema
            full_rows = [[row.get(column) for column in schema.names] for row in rows]
            create_literal_table(spark, full_rows, schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_tables


def test_taxable_income(spark, folder_with):
    cases = {
        ("100000.00", "A", "30000.00"): (60_000, 69_000),
        ("100000.00", "B", "30000.50"): (24_999, 63_500),
        ("50000.50", "c", "0.00"): (5_001, 8_501),
        ("30000.00", "C", "0.00"): (0, 0),
        ("0.40", None, "1.00"): (None, None),
    }
    employees = [
        {
            "emp_id": emp_id,
            "salary": Decimal(salary),
            "tax_code": tax_code,
            "tax_exemption": Decimal(exemption),
        }
        for emp_id, (salary, tax_code, exemption) in enumerate(cases)
    ]
    assert [
        row[-2:]
        for row in collect_tuples(
            taxable_income(spark, folder_with(employees=employees))
        )
    ] == list(cases.values())


def test_masking_for_unprivileged_roles_before_and_during_office_hours(
    spark, folder_with
):
    cardholder = {
        "customer_id": 1,
        "credit_card_number": "4111",
        "annual_income": Decimal(5),
        "gender": "F",
        "state": "ny",
    }
    input_dir = folder_with(cardholders=[cardholder | {"mobile_number": "555-0199"}])
    masked_rows = collect_tuples(
        mask_other_roles(
            spark,
            input_dir,
            viewers=[Viewer("PUBLIC", time(8, 59)), Viewer("TEMP", time(9))],
        )
    )
    common_values = (1, "***MASKED***", "*" * 16, "***MASKED***", date(1900, 1, 1))
    assert masked_rows == [
        ("PUBLIC", "08:59", *common_values, -1, "***-***-0199", "F", "ny"),
        ("TEMP", "09:00", *common_values, 5, "***-***-0199", "*******", "ny"),
    ]


def test_totals_across_tables(spark):
    amounts = {"a": [(1,), (None,), (2,)], "b": [(10,)], "none": []}
    totals_df = sum_across_tables(
        lambda name: create_literal_table(spark, amounts[name], "amount long"),
        list(amounts),
        "amount",
    )
    assert collect_tuples(totals_df) == [
        ("a", 3, 3),
        ("all", 4, 13),
        ("b", 1, 10),
        ("none", 0, 0),
    ]
