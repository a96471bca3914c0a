"""Coupons from claim to redemption: which claim each redemption used, and what follows from it.

A redemption names the member and the coupon kind but not the claim, so claims are used up in the order
they were made. :func:`coupon_ledger` settles them; the other operators read its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.functions.dates import in_period, moment
from memberlens.operators.marketing import DEFAULT_AS_OF, coupon_kind
from memberlens.schemas import COMPLETED, FREE_COUPON_ID

LEDGER_COLUMNS = ["claim_id", "member_id", "coupon_id", "create_time", "redemption_id", "order_id", "redeemed_at", "status"]


def _numbered(coupon_claim: DataFrame, coupon_order: DataFrame) -> DataFrame:
    """Claims and successful redemptions with the number (``place``) of the claim they are or use, per member and coupon.

    After r redemptions and c claims in time order, the redemptions that found no claim number the highest r - c so
    far, 0 at least. A redemption that doesn't raise it uses the claim numbered r less that height. Each day of a member
    and coupon is counted by itself; totals and heights of earlier days are added then, so no long history is in one task.
    """
    key = ["member_id", "coupon_id"]
    usable = F.col("member_id").isNotNull() & F.col("coupon_id").isNotNull() & F.col("create_time").isNotNull()
    event = lambda redeemed, order: (*key, F.col("create_time").alias("at"), F.lit(redeemed).alias("redeemed"), "id", order)
    events = (coupon_claim.where(usable).select(*event(0, F.lit(None).cast("bigint").alias("order_id")))
              .unionByName(coupon_order.where(usable).select(*event(1, F.col("order_id"))))
              .withColumn("day", F.to_date("at")))
    in_day = Window.partitionBy(*key, "day").orderBy("at", "redeemed", "id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    counted = (events.withColumn("r", F.sum("redeemed").over(so_far)).withColumn("c", F.sum(1 - F.col("redeemed")).over(so_far))
               .withColumn("height", F.col("r") - F.col("c")).withColumn("height_before", F.max("height").over(before)))

    days = counted.groupBy(*key, "day").agg(F.max("r").alias("r"), F.max("c").alias("c"), F.max("height").alias("height"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("r0", F.coalesce(F.sum("r").over(earlier), F.lit(0)))
               .withColumn("c0", F.coalesce(F.sum("c").over(earlier), F.lit(0)))
               .withColumn("height0", F.greatest(F.lit(0), F.max(F.col("height") + F.col("r0") - F.col("c0")).over(earlier)))
               .select(*key, "day", "r0", "c0", "height0"))
    base = F.col("r0") - F.col("c0")
    failed_before = F.greatest("height0", F.col("height_before") + base)
    failed = F.greatest(failed_before, F.col("height") + base)
    place = F.when(F.col("redeemed") == 0, F.col("c0") + F.col("c")).when(
        failed == failed_before, F.col("r0") + F.col("r") - failed)
    return counted.join(carried, [*key, "day"]).select(*key, "at", "redeemed", "id", "order_id", place.alias("place"))


def coupon_ledger(coupon_claim: DataFrame, coupon_order: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  valid_days: int = 8) -> DataFrame:
    """One row per claim with the redemption that used it, if any, its status and its ``coupon_channel``.

    Redemptions go by time, then id, and use the member's oldest unused claim of the coupon made at or before them, however
    old. Other claims are ``open`` for ``valid_days`` days up to ``as_of``, then ``expired``; without a time they have no status.
    """
    events = _numbered(coupon_claim, coupon_order).where(F.col("place").isNotNull())
    places = events.where("redeemed = 0").select("member_id", "coupon_id", "place", F.col("id").alias("claim_id"))
    uses = events.where("redeemed = 1").select(
        "member_id", "coupon_id", "place", F.col("id").alias("redemption_id"), "order_id", F.col("at").alias("redeemed_at"))
    used = places.join(uses, ["member_id", "coupon_id", "place"]).select("claim_id", "redemption_id", "order_id", "redeemed_at")
    is_open = F.col("create_time") >= moment(as_of - dt.timedelta(days=valid_days))
    status = F.when(F.col("redemption_id").isNotNull(), "used").when(is_open, "open").when(~is_open, "expired")
    claims = coupon_claim.select(F.col("id").alias("claim_id"), "member_id", "coupon_id", "create_time", "coupon_channel")
    return claims.join(used, "claim_id", "left").select(*LEDGER_COLUMNS[:-1], status.alias("status"), "coupon_channel")


def redemptions_without_claim(coupon_order: DataFrame, ledger: DataFrame) -> DataFrame:
    """The redemptions that the ledger could give no claim."""
    used = ledger.where(F.col("redemption_id").isNotNull()).select(F.col("redemption_id").alias("id"))
    return coupon_order.join(used, "id", "left_anti")


def reminder_messages(member: DataFrame, coupon: DataFrame, ledger: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      valid_days: int = 8) -> DataFrame:
    """One message per member with a phone and unused coupons that end soon: how many, the first end, and the coupons' names."""
    start, end = as_of - dt.timedelta(days=valid_days), as_of + dt.timedelta(days=1)
    due = ledger.where(in_period("create_time", start, end) & (F.col("status") != "used")
                       & coupon_kind(F.col("coupon_id"), F.col("coupon_channel")).isNotNull() & F.col("member_id").isNotNull())
    names = coupon.select(F.col("id").alias("coupon_id"), "coupon_name")
    per_kind = due.groupBy("member_id", "coupon_id").agg(F.count(F.lit(1)).alias("claims"), F.min("create_time").alias("first"))
    per_member = per_kind.join(names, "coupon_id", "left").groupBy("member_id").agg(
        F.sum("claims").alias("claims"), F.date_add(F.to_date(F.min("first")), valid_days).alias("expires"),
        F.sort_array(F.collect_set("coupon_name")).alias("coupon_names"))
    reachable = member.where(~F.coalesce(F.col("phone"), F.lit("")).isin("", "null")).select(F.col("id").alias("member_id"), "phone")
    return reachable.join(per_member, "member_id").select("member_id", "phone", "claims", "expires", "coupon_names")


def campaign_return(ledger: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Claims, uses, completed orders and revenue per coupon kind and channel; an order counts once in each group."""
    group = ["coupon_id", "coupon_channel"]
    nothing, no_money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(10,2)")
    claims = ledger.select(*group, F.lit(1).cast("bigint").alias("claims"), F.col("status").eqNullSafe("used").cast("bigint").alias("used"),
                           nothing.alias("orders"), no_money.alias("revenue"))
    on_orders = ledger.where(F.col("redemption_id").isNotNull() & F.col("order_id").isNotNull()).select(*group, "order_id").distinct()
    completed = sales_order.where(F.col("order_status") == COMPLETED).select("order_id", "pay_price")
    orders = on_orders.join(completed, "order_id").select(
        *group, nothing.alias("claims"), nothing.alias("used"), F.lit(1).cast("bigint").alias("orders"),
        F.coalesce("pay_price", no_money).alias("revenue"))
    return claims.unionByName(orders).groupBy(*group).agg(
        F.sum("claims").alias("claims"), F.sum("used").alias("used"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue")).select(
        *group, "claims", "used", (F.col("used") / F.col("claims")).cast("double").alias("use_rate"), "orders", "revenue")


def repeat_free_coupons(member: DataFrame, groups: DataFrame, ledger: DataFrame) -> DataFrame:
    """People whose accounts together claimed the free coupon twice or more.

    ``groups`` has the linked accounts (member_id, group_id); any other member is a person by itself. Claims are counted
    per account first.
    """
    claims = ledger.where((F.col("coupon_id") == FREE_COUPON_ID) & F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status") == "used").alias("used"))
    accounts = member.select(F.col("id").alias("member_id")).join(groups.select("member_id", "group_id"), "member_id", "left")
    return (accounts.join(claims, "member_id", "left").groupBy(F.coalesce("group_id", "member_id").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("claims"), F.lit(0)).alias("free_claims"),
                 F.coalesce(F.sum("used"), F.lit(0)).alias("used")).where("free_claims >= 2"))
