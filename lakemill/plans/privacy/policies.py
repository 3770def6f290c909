"""Masking policies and column bindings for the cardholder table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.functions.masks import (
    mask_digits,
    mask_prefix,
    mask_with_visible_suffix,
    mask_all_but_last,
)
from lakemill.operators.masking import MaskingRules, Policy, Viewer

# Roles with full access, partial access to identifiers, and access to gender for customers in certain states.
ADMIN_ROLES = ("SYSADMIN", "ACCOUNTADMIN")
PARTIAL_ACCESS_ROLES = ("USERADMIN",)
GENDER_ROLES = ("PUBLIC", "USERADMIN")
GENDER_STATES = ("NY", "CA")
OFFICE_HOURS = range(9, 17)

# Placeholders for fully and partially masked values.
MASKED_TEXT = "***MASKED***"
MASKED_PII = "***PII***"
MASKED_FINANCIAL = "***PII FINANCE***"
MASKED_CARD = "*" * 16
MASKED_GENDER = "*******"
MASKED_DATE = date(1900, 1, 1)
MASKED_INCOME = -1
ID_MASK_PREFIX = "xxx-xx-"
PHONE_MASK_PREFIX = "***-***-"

VISIBLE_SUFFIX_LENGTH = 4
FULL_ID_LENGTH = 11


def mask_unless_admin(mask_fn: Callable[..., Column]) -> Callable[..., Column]:
    """Build a policy body that leaves the value unmasked for admin roles and applies ``mask_fn`` for all others."""

    def policy_body(viewer: Viewer, value: Column, *extra_columns: Column) -> Column:
        return (
            value
            if viewer.role in ADMIN_ROLES
            else mask_fn(viewer, value, *extra_columns)
        )

    return policy_body


def _mask_id_prefix(viewer: Viewer, value: Column) -> Column:
    return (
        mask_prefix(value, ID_MASK_PREFIX)
        if viewer.role in PARTIAL_ACCESS_ROLES
        else F.lit(MASKED_TEXT)
    )


def _mask_government_id(viewer: Viewer, value: Column) -> Column:
    return F.when(
        F.length(value) >= FULL_ID_LENGTH, _mask_id_prefix(viewer, value)
    ).otherwise(MASKED_TEXT)


def _mask_card_number(viewer: Viewer, value: Column) -> Column:
    return (
        mask_all_but_last(value, VISIBLE_SUFFIX_LENGTH)
        if viewer.role in PARTIAL_ACCESS_ROLES
        else F.lit(MASKED_CARD)
    )


def _mask_income(viewer: Viewer, value: Column) -> Column:
    return value if viewer.at.hour in OFFICE_HOURS else F.lit(MASKED_INCOME)


def _mask_gender(viewer: Viewer, value: Column, state: Column) -> Column:
    is_visible = F.upper(state).isin(*GENDER_STATES) & F.lit(
        viewer.role in GENDER_ROLES
    )
    return F.when(is_visible, value).otherwise(MASKED_GENDER)


ID_PREFIX = Policy("id_start", "string", mask_unless_admin(_mask_id_prefix))
GOVERNMENT_ID = Policy(
    "government_id", "string", mask_unless_admin(_mask_government_id)
)
CARD_NUMBER = Policy("card_number", "string", mask_unless_admin(_mask_card_number))
BIRTH_DATE = Policy(
    "birth_date", "date", mask_unless_admin(lambda viewer, value: F.lit(MASKED_DATE))
)
INCOME = Policy("income", "decimal", mask_unless_admin(_mask_income))
DIGITS = Policy(
    "digits", "string", mask_unless_admin(lambda viewer, value: mask_digits(value))
)
PHONE = Policy(
    "phone",
    "string",
    mask_unless_admin(
        lambda viewer, value: mask_with_visible_suffix(
            value, PHONE_MASK_PREFIX, VISIBLE_SUFFIX_LENGTH
        )
    ),
)
GENDER = Policy("gender", "string", mask_unless_admin(_mask_gender))
PERSONAL_DATA = Policy(
    "personal_data", "string", lambda viewer, value: F.lit(MASKED_PII)
)
FINANCIAL_DATA = Policy(
    "financial_data", "string", lambda viewer, value: F.lit(MASKED_FINANCIAL)
)


def build_table_rules(schema: StructType) -> MaskingRules:
    """Build the masking rules for the cardholder table. The schema must include the provider column."""
    return (
        MaskingRules(schema)
        .bind("ssn", GOVERNMENT_ID)
        .bind("credit_card_provider", GOVERNMENT_ID)
        .bind("credit_card_number", CARD_NUMBER)
        .bind("date_of_birth", BIRTH_DATE)
        .bind("annual_income", INCOME)
        .bind("mobile_number", PHONE)
        .bind("gender", GENDER, using=["state"])
    )


def build_tag_rules(schema: StructType) -> MaskingRules:
    """Build stricter, tag-based rules that mask PII for all roles. Phone numbers keep their column-level policy."""
    return (
        MaskingRules(schema)
        .tag("personal", "ssn", "credit_card_number", "mobile_number")
        .tag("finance", "credit_card_number")
        .bind_tag("personal", PERSONAL_DATA)
        .bind("mobile_number", PHONE)
    )


def build_view_rules(schema: StructType) -> MaskingRules:
    """Build the rules for published views, which mask the card number for all roles."""
    return MaskingRules(schema).bind("credit_card_number", FINANCIAL_DATA)
