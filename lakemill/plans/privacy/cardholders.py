"""Maintain and publish the cardholder table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.changes import (
    IDENTITY,
    INSERT_TIME,
    INSERT_USER,
    backfill_column,
)
from lakemill.operators.masking import Viewer
from lakemill.operators.views import publish_view
from lakemill.plans.privacy.policies import build_table_rules, build_view_rules
from lakemill.sources.warehouse import Warehouse

CARDHOLDERS = "clean.cardholders"
REGISTER = "clean.cardholder_register"
PROVIDER = "credit_card_provider"

CARDHOLDER_SCHEMA = """
    customer_id bigint, first_name string, last_name string, gender string, ssn string, date_of_birth date,
    credit_card_number string, credit_card_expiry date, credit_card_cvv string, annual_income decimal(12,2),
    mobile_number string, address_line1 string, address_line2 string, city string, state string, zip_code string,
    country string, created_at timestamp_ntz, created_by string, updated_at timestamp_ntz, updated_by string
"""

_REGISTER_DEFAULTS = {
    "row_id": IDENTITY,
    "is_reviewed": "false",
    "created_at": INSERT_TIME,
    "created_by": INSERT_USER,
    "updated_at": INSERT_TIME,
    "updated_by": INSERT_USER,
}

# Card providers keyed by the first digit of the card number.
PROVIDERS = {"4": "VISA", "5": "MASTERCARD", "3": "AMEX", "6": "DISCOVER"}
UNKNOWN_PROVIDER = "UNKNOWN"


def card_provider() -> Column:
    """Derive the card provider from the first digit of the card number. The result is never null."""
    first_digit = F.substring("credit_card_number", 1, 1)
    return F.coalesce(
        *(
            F.when(first_digit == digit, provider)
            for digit, provider in PROVIDERS.items()
        ),
        F.lit(UNKNOWN_PROVIDER),
    )


def backfill_providers(warehouse: Warehouse, table: str = CARDHOLDERS) -> None:
    """Add the provider column to an existing cardholder table and backfill it for all rows."""
    with warehouse.draft() as txn:
        backfill_column(txn, table, PROVIDER, card_provider())


def create_register(warehouse: Warehouse) -> None:
    """Create the ``REGISTER`` table of cardholders with an identity column, a review flag and audit columns."""
    with warehouse.draft() as txn:
        txn.create(
            REGISTER,
            f"row_id bigint, {CARDHOLDER_SCHEMA}, is_reviewed boolean",
            _REGISTER_DEFAULTS,
        )


def publish_masked_table(
    warehouse: Warehouse, cardholders_df: DataFrame, viewer: Viewer
) -> DataFrame:
    """Write a full copy of the table, masked for ``viewer``, for readers with the same role."""
    masked_df = build_table_rules(cardholders_df.schema).apply(cardholders_df, viewer)
    return warehouse.store(f"publish.cardholders_{viewer.role.lower()}", masked_df)


def publish_masked_view(
    cardholders_df: DataFrame, viewer: Viewer, name: str
) -> DataFrame:
    """Publish a masked view for ``viewer``. View policies are applied after table policies and take precedence."""
    table_masked_df = build_table_rules(cardholders_df.schema).apply(
        cardholders_df, viewer
    )
    return publish_view(
        build_view_rules(cardholders_df.schema).apply(table_masked_df, viewer), name
    )
