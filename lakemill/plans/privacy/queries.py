"""Predefined queries over a data directory containing the ``cardholders`` table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.changes import delete_where
from lakemill.operators.masking import (
    MaskingRules,
    PolicyError,
    Viewer,
    expand_variants,
)
from lakemill.plans.privacy import policies
from lakemill.plans.privacy.cardholders import (
    CARDHOLDERS,
    PROVIDER,
    backfill_providers,
    card_provider,
    publish_masked_table,
    publish_masked_view,
)
from lakemill.sources.tables import read_table, union_all
from lakemill.sources.warehouse import Warehouse

NOON = time(12)

# Sample viewers covering each type of role and the boundaries of office hours.
SAMPLE_VIEWERS = (
    Viewer("SYSADMIN", time(3)),
    Viewer("ACCOUNTADMIN", time(17)),
    Viewer("PUBLIC", time(8, 59)),
    Viewer("PUBLIC", time(16, 59)),
    Viewer("ANALYST", time(9)),
    Viewer("ANALYST", time(17)),
)

# Migration from simple masks to the final policies. The second change is rejected: the column is still bound.
POLICY_CHANGES: tuple[Callable[[MaskingRules], MaskingRules], ...] = (
    lambda rules: rules.bind("mobile_number", policies.DIGITS).bind(
        "ssn", policies.ID_PREFIX
    ),
    lambda rules: rules.bind("mobile_number", policies.PHONE),
    lambda rules: rules.unbind("mobile_number"),
    lambda rules: rules.bind("mobile_number", policies.PHONE).replace_body(
        "id_start", policies.GOVERNMENT_ID.body
    ),
)

_SENSITIVE_COLUMNS = (
    "ssn",
    "credit_card_number",
    PROVIDER,
    "date_of_birth",
    "annual_income",
    "mobile_number",
    "gender",
)


def card_provider_backfill(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the card provider column in the stored cardholder table."""
    warehouse = _store_cardholders(spark, data_dir, warehouse)
    backfill_providers(warehouse)
    return warehouse.read(CARDHOLDERS).select(
        "customer_id", "credit_card_number", PROVIDER
    )


def delete_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    expired_before: date = date(2025, 9, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Delete cardholders with expired cards from the stored table and return the remaining rows."""
    with _store_cardholders(spark, data_dir, warehouse).draft() as txn:
        delete_where(txn, CARDHOLDERS, F.col("credit_card_expiry") < expired_before)
    return txn.read(CARDHOLDERS).select(
        "customer_id", "last_name", "credit_card_expiry", "updated_at"
    )


def mask_partial_role(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = "USERADMIN",
    at: time = NOON,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the cardholder table masked for the given role and time of day."""
    warehouse = warehouse or Warehouse.temporary(spark)
    published_df = publish_masked_table(
        warehouse, _read_cardholders_with_provider(spark, data_dir), Viewer(role, at)
    )
    return published_df.select("customer_id", *_SENSITIVE_COLUMNS, "state")


def mask_other_roles(
    spark: SparkSession, data_dir: str, *, viewers: Sequence[Viewer] = SAMPLE_VIEWERS
) -> DataFrame:
    """Apply the table's masking policies for each viewer, returning one row per cardholder and viewer."""
    cardholders_df = _read_cardholders_with_provider(spark, data_dir)
    rules = policies.build_table_rules(cardholders_df.schema)
    variants = [
        {
            "viewer_role": F.lit(viewer.role),
            "viewed_at": F.lit(f"{viewer.at:%H:%M}"),
            **rules.masks(viewer),
        }
        for viewer in viewers
    ]
    return expand_variants(cardholders_df, variants).select(
        "viewer_role", "viewed_at", "customer_id", *_SENSITIVE_COLUMNS, "state"
    )


def mask_policy_changes(
    spark: SparkSession, data_dir: str, *, role: str = "USERADMIN"
) -> DataFrame:
    """Preview a sequence of policy changes, reporting whether each is accepted and the masked output for ``role``."""
    cardholders_df = read_table(spark, data_dir, "cardholders")
    rules = MaskingRules(cardholders_df.schema)
    variants = []
    for change_no, apply_change in enumerate(POLICY_CHANGES, 1):
        try:
            rules, accepted = apply_change(rules), True
        except PolicyError:
            accepted = False
        variants.append(
            {
                "change_no": F.lit(change_no),
                "accepted": F.lit(accepted),
                **rules.masks(Viewer(role)),
            }
        )
    return expand_variants(cardholders_df, variants).select(
        "change_no", "customer_id", "accepted", "mobile_number", "ssn"
    )


def mask_by_tag(
    spark: SparkSession, data_dir: str, *, roles: Sequence[str] = ("SYSADMIN", "PUBLIC")
) -> DataFrame:
    """Return the cardholders with tag-based PII masking applied for each role."""
    cardholders_df = read_table(spark, data_dir, "cardholders")
    rules = policies.build_tag_rules(cardholders_df.schema)
    masked_df = expand_variants(
        cardholders_df,
        [{"viewer_role": F.lit(role), **rules.masks(Viewer(role))} for role in roles],
    )
    return masked_df.select(
        "viewer_role",
        "customer_id",
        "last_name",
        "ssn",
        "credit_card_number",
        "mobile_number",
    )


def masked_view(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str] = ("SYSADMIN", "USERADMIN"),
    at: time = NOON,
) -> DataFrame:
    """Publish a view with a stricter card number policy for each role, and return its union with the masked table."""
    cardholders_df = _read_cardholders_with_provider(spark, data_dir)
    output_columns = (
        "customer_id",
        "ssn",
        "credit_card_number",
        "date_of_birth",
        "mobile_number",
    )
    masked_dfs = []
    for viewer in (Viewer(role, at) for role in roles):
        dfs_by_source = {
            "view": publish_masked_view(
                cardholders_df, viewer, f"cardholders_for_{viewer.role.lower()}"
            ),
            "table": policies.build_table_rules(cardholders_df.schema).apply(
                cardholders_df, viewer
            ),
        }
        role_column = F.lit(viewer.role).alias("viewer_role")
        masked_dfs += [
            df.select(F.lit(source).alias("read_from"), role_column, *output_columns)
            for source, df in dfs_by_source.items()
        ]
    return union_all(masked_dfs)


def _read_cardholders_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cardholders").withColumn(
        PROVIDER, card_provider()
    )


def _store_cardholders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.store(
        CARDHOLDERS, read_table(spark, data_dir, "cardholders"), if_absent=True
    )
    return warehouse
