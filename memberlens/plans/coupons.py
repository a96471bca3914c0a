"""Coupon jobs: the stored ledger of claims and redemptions, and the reports that read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import coupons
from memberlens.operators.identity import identity_groups
from memberlens.operators.marketing import DEFAULT_AS_OF
from memberlens.plans.storage import VersionedTable
from memberlens.session import table_path
from memberlens.sources.tables import Sources


def store_ledger(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, valid_days: int = 8) -> DataFrame:
    """Store the ledger, then the redemptions without a claim, each replacing its previous table; the stored ledger."""
    s = Sources(spark, source_dir)
    table = VersionedTable(spark, table_path(spark, "coupon_ledger"))
    table.commit(coupons.coupon_ledger(s.coupon_claim, s.coupon_order, as_of, valid_days),
                 meta={"as_of": as_of.isoformat(), "valid_days": valid_days})
    ledger = table.read()
    VersionedTable(spark, table_path(spark, "redemptions_without_claim")).commit(
        coupons.redemptions_without_claim(s.coupon_order, ledger))
    return ledger


def coupon_ledger(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, valid_days: int = 8) -> DataFrame:
    """Every claim with the redemption that used it and its status, stored as a table."""
    return store_ledger(spark, source_dir, as_of, valid_days).select(*coupons.LEDGER_COLUMNS)


def coupon_reminder_messages(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                             valid_days: int = 8) -> DataFrame:
    """One message per member whose unused coupons end soon."""
    s = Sources(spark, source_dir)
    ledger = coupons.coupon_ledger(s.coupon_claim, s.coupon_order, as_of, valid_days)
    return coupons.reminder_messages(s.member, s.coupon, ledger, as_of, valid_days)


def coupon_campaign_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use, orders and revenue of each coupon kind and channel."""
    s = Sources(spark, source_dir)
    return coupons.campaign_return(store_ledger(spark, source_dir), s.sales_order)


def repeat_free_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who claimed the free first-order coupon more than once, also through linked accounts."""
    s = Sources(spark, source_dir)
    return coupons.repeat_free_coupons(s.member, identity_groups(s.member), coupons.coupon_ledger(s.coupon_claim, s.coupon_order))
