"""The wide member profile: one row per member row, built from six fact tables.

Every fact table is reduced to one row per member *before* it is joined, so the
final plan is one left join chain on ``member_id`` whose inputs are all hash
partitioned on that key (one shuffle per input, none for the joins). Map-side
partial aggregation absorbs hot members such as the shared guest account.
A member with no facts of a kind gets NULL there, not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.schemas import CHANNEL_BOUGHT, FREE_COUPON_ID, PROFILE


def null_text(c: Column | str) -> Column:
    """NULL for the text 'null' that the warehouse import writes for a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit("null"), F.lit(None).cast("string")).otherwise(c)


def member_base(member: DataFrame) -> DataFrame:
    """The member's own columns under their profile names."""
    return member.select(
        F.col("id").alias("member_id"),
        null_text("phone").alias("phone"),
        F.col("sex"),
        F.col("member_channel").alias("channel"),
        null_text("mp_open_id").alias("sub_open_id"),
        F.col("address_default_id").alias("address"),
        F.to_date("create_time").alias("reg_time"),
    )


def order_facts(sales_order: DataFrame, order_item: DataFrame) -> DataFrame:
    """Per member: orders of any status, latest order day, paid total and distinct goods.

    Each order counts once however many lines it has. Lines reach the member
    through an equi-join on ``order_id`` (a unique key, so no skew), and goods are
    reduced with ``collect_set``, which a member's catalogue of goods bounds.
    """
    orders = sales_order.where(F.col("member_id").isNotNull()).select(
        "order_id", "member_id", "pay_price", "create_time")
    per_member = orders.groupBy("member_id").agg(
        F.count("order_id").alias("order_count"),
        F.to_date(F.max("create_time")).alias("order_time"),
        F.sum("pay_price").cast("decimal(20,2)").alias("order_money"),
    )
    lines = order_item.where(F.col("commodity_id").isNotNull()).select("order_id", "commodity_id")
    goods = (
        lines.join(orders.select("order_id", "member_id"), "order_id")
        .groupBy("member_id")
        .agg(F.collect_set("commodity_id").alias("goods"))
    )
    return per_member.join(goods, "member_id", "left").select(
        "member_id", "order_count", "order_time", "order_money",
        F.coalesce(F.sort_array("goods"), F.array().cast("array<bigint>")).alias("fav_goods"),
    )


def coupon_time_facts(coupon_claim: DataFrame, free_coupon_id: int = FREE_COUPON_ID) -> DataFrame:
    """Claim days of every other coupon, ascending, repeats kept.

    Claims are first counted per (member, day), so the shuffle carries at most
    one row per member and day however many claims a bulk buyer makes; the list
    with its repeats is rebuilt from those counts after the shuffle.
    """
    per_day = (
        coupon_claim.where(
            (F.col("coupon_id") != free_coupon_id)
            & F.col("member_id").isNotNull()
            & F.col("create_time").isNotNull())
        .groupBy("member_id", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("member_id").agg(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("day", "n"))),
            lambda x: F.array_repeat(x["day"], x["n"].cast("int")),
        )).alias("coupon_times"))


def claim_facts(coupon_claim: DataFrame, coupon: DataFrame, free_coupon_id: int = FREE_COUPON_ID,
                bought_channel: int = CHANNEL_BOUGHT) -> DataFrame:
    """Per member: day of the earliest free-first-order claim (any channel), and half the face
    value of the coupons bought (top-ups), summed. One aggregation over the claims.

    ``coupon`` is the small coupon catalogue; the join is left to the planner,
    which broadcasts it when its measured size is under the broadcast threshold.
    """
    prices = coupon.select(F.col("id").alias("coupon_id"), "coupon_price")
    claims = coupon_claim.where(
        F.col("member_id").isNotNull()
        & ((F.col("coupon_id") == free_coupon_id) | (F.col("coupon_channel") == bought_channel))
    ).select("member_id", "coupon_id", "coupon_channel", "create_time")
    return (
        claims.join(prices, "coupon_id", "left")
        .groupBy("member_id")
        .agg(
            F.to_date(F.min(F.when(F.col("coupon_id") == free_coupon_id, F.col("create_time"))))
            .alias("free_coupon_time"),
            F.sum(F.when(F.col("coupon_channel") == bought_channel, F.col("coupon_price") / F.lit(2)))
            .cast("decimal(24,6)").alias("charge_money"))
    )


def delivery_facts(delivery: DataFrame) -> DataFrame:
    """Ride time in seconds of each member's last completed delivery, by (pick_time, id)."""
    done = delivery.where(
        F.col("member_id").isNotNull() & F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull()
    ).select(
        "member_id",
        F.struct("pick_time", "id").alias("rank_key"),
        F.timestamp_diff("SECOND", F.col("pick_time"), F.col("arrive_time")).alias("seconds"),
    )
    return done.groupBy("member_id").agg(F.max_by("seconds", "rank_key").cast("bigint").alias("over_time"))


def feedback_facts(feedback: DataFrame) -> DataFrame:
    """Type of each member's highest-id feedback row."""
    return (
        feedback.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.max_by("feedback_type", "id").alias("feedback"))
    )


def build_member_profile(member: DataFrame, sales_order: DataFrame, order_item: DataFrame,
                         coupon: DataFrame, coupon_claim: DataFrame, delivery: DataFrame,
                         feedback: DataFrame) -> DataFrame:
    """One profile row per member row (the columns of ``schemas.PROFILE``)."""
    out = member_base(member)
    for facts in (
        order_facts(sales_order, order_item),
        claim_facts(coupon_claim, coupon),
        coupon_time_facts(coupon_claim),
        delivery_facts(delivery),
        feedback_facts(feedback),
    ):
        out = out.join(facts, "member_id", "left")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROFILE.fields])


# What the profile holds, stated in SQL over the source tables (used to test the job).
MEMBER_PROFILE_SQL = """
WITH o AS (
  SELECT member_id, count(*) AS order_count, CAST(max(create_time) AS DATE) AS order_time,
         CAST(sum(pay_price) AS DECIMAL(20,2)) AS order_money
  FROM sales_order WHERE member_id IS NOT NULL GROUP BY member_id),
g AS (
  SELECT so.member_id, list_sort(list(DISTINCT oi.commodity_id)) AS goods
  FROM sales_order so JOIN order_item oi ON oi.order_id = so.order_id
  WHERE so.member_id IS NOT NULL AND oi.commodity_id IS NOT NULL GROUP BY so.member_id),
f AS (
  SELECT member_id, CAST(min(create_time) AS DATE) AS free_coupon_time
  FROM coupon_claim WHERE coupon_id = 1 AND member_id IS NOT NULL GROUP BY member_id),
c AS (
  SELECT member_id, list_sort(list(CAST(create_time AS DATE))) AS coupon_times
  FROM coupon_claim WHERE coupon_id <> 1 AND member_id IS NOT NULL AND create_time IS NOT NULL
  GROUP BY member_id),
ch AS (
  SELECT cc.member_id, CAST(sum(cp.coupon_price / 2) AS DECIMAL(24,6)) AS charge_money
  FROM coupon_claim cc LEFT JOIN coupon cp ON cp.id = cc.coupon_id
  WHERE cc.coupon_channel = 1 AND cc.member_id IS NOT NULL GROUP BY cc.member_id),
d AS (
  SELECT member_id, arg_max(date_diff('second', pick_time, arrive_time), (pick_time, id)) AS over_time
  FROM delivery WHERE member_id IS NOT NULL AND pick_time IS NOT NULL AND arrive_time IS NOT NULL
  GROUP BY member_id),
fb AS (
  SELECT member_id, arg_max(feedback_type, id) AS feedback
  FROM feedback WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT m.id AS member_id, nullif(m.phone, 'null') AS phone, m.sex, m.member_channel AS channel,
       nullif(m.mp_open_id, 'null') AS sub_open_id, m.address_default_id AS address,
       CAST(m.create_time AS DATE) AS reg_time, o.order_count, o.order_time, o.order_money,
       CASE WHEN o.member_id IS NULL THEN NULL ELSE coalesce(g.goods, []::BIGINT[]) END AS fav_goods,
       f.free_coupon_time, c.coupon_times, ch.charge_money, CAST(d.over_time AS BIGINT) AS over_time,
       fb.feedback
FROM member m
LEFT JOIN o ON o.member_id = m.id LEFT JOIN g ON g.member_id = m.id
LEFT JOIN f ON f.member_id = m.id LEFT JOIN c ON c.member_id = m.id
LEFT JOIN ch ON ch.member_id = m.id LEFT JOIN d ON d.member_id = m.id
LEFT JOIN fb ON fb.member_id = m.id
"""


def known_before_sql(day: str, body: str) -> str:
    """``body`` run over the profile inputs as known before ``day`` (yyyy-MM-dd), in SQL."""
    bound = f"TIMESTAMP '{day} 00:00:00'"
    return (f"WITH member AS (SELECT * FROM member WHERE create_time < {bound}), "
            f"sales_order AS (SELECT * FROM sales_order WHERE create_time < {bound}), "
            f"order_item AS (SELECT * FROM order_item WHERE create_time < {bound}), "
            f"coupon_claim AS (SELECT * FROM coupon_claim WHERE create_time < {bound}), "
            f"delivery AS (SELECT * FROM delivery WHERE pick_time < {bound}) "
            f"SELECT * FROM ({body})")


# The profile as it stood at the end of 2026-11-30, stated in SQL (used to test the snapshot job).
PROFILE_SNAPSHOT_SQL = (f"SELECT DATE '2026-11-30' AS snapshot_day, * FROM "
                        f"({known_before_sql('2026-12-01', MEMBER_PROFILE_SQL)})")
