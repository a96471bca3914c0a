"""What marketing brings in: the contacts before each order, and the extra buyers of gift coupons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.operators.events import DEDUPE_BEHAVIOR_EVENTS_SQL, dedupe_behavior_events
from memberlens.schemas import CHANNEL_ISSUED, COMPLETED
from memberlens.session import checkpoint_dir

#: Kinds of contact in code-point order, which settles ties in time.
CONTACT_KINDS = ("add_cart", "click", "coupon", "present")
#: Where a point stands among the points of one moment.
START, CONTACT, END = 0, 1, 2
#: Members with this many recent orders or more are alike.
MANY_ORDERS = 3


def marketing_contacts(behavior: DataFrame, coupon_claim: DataFrame) -> DataFrame:
    """(member_id, at, kind) of tracking events, one per event, and coupon claims."""
    stage = F.lower(F.trim("stage"))
    seen = dedupe_behavior_events(behavior).where(stage.isin("present", "click", "add_cart")).select(
        "member_id", F.col("event_time").alias("at"), stage.alias("kind"))
    claims = coupon_claim.select("member_id", F.col("create_time").alias("at"), F.lit("coupon").alias("kind"))
    return seen.unionByName(claims).where("member_id is not null and at is not null")


def contacts_before_orders(orders: DataFrame, contacts: DataFrame, days: int) -> DataFrame:
    """``orders`` (member_id, moment, ...) with the number of contacts of each kind in the ``days`` before the moment,
    both ends included, and the kinds of the first and the last (NULL without contacts).

    Orders and contacts are never paired. The start and the end of each order's period are placed among the member's
    contacts, and the contacts up to either are counted. Hours are counted side by side and carry their totals forward,
    so a shared account isn't counted in one task.
    """
    contact = F.when(F.col("side") == CONTACT, F.struct("at", "kind"))
    ends = F.array(F.struct((F.col("moment") - F.make_dt_interval(F.lit(days))).alias("at"), F.lit(START).alias("side")),
                   F.struct(F.col("moment").alias("at"), F.lit(END).alias("side")))
    probes = orders.select("member_id", "moment", F.explode(ends).alias("e")).select("member_id", "moment", "e.*")
    points = probes.unionByName(contacts.withColumn("side", F.lit(CONTACT)), allowMissingColumns=True).withColumn(
        "hour", F.date_trunc("hour", "at")).withColumn("contact", contact)

    of_hour, of_member = Window.partitionBy("member_id", "hour"), Window.partitionBy("member_id")
    so_far, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    forward = of_hour.orderBy("at", "side", "kind").rowsBetween(*so_far)
    backward = of_hour.orderBy(F.desc("at"), F.desc("side"), F.desc("kind")).rowsBetween(*so_far)
    placed = points.select("member_id", "hour", "moment", "side", F.max("contact").over(forward).alias("last"),
                           F.min("contact").over(backward).alias("next"),
                           *[F.count_if(F.col("kind") == k).over(forward).alias(k) for k in CONTACT_KINDS])
    hours = points.groupBy("member_id", "hour").agg(F.max("contact").alias("last"), F.min("contact").alias("first"), *[
        F.count_if(F.col("kind") == k).alias(k) for k in CONTACT_KINDS])
    earlier, later = of_member.orderBy("hour").rowsBetween(*before), of_member.orderBy(F.desc("hour")).rowsBetween(*before)
    carried = hours.select("member_id", "hour", F.max("last").over(earlier).alias("last_before"),
                           F.min("first").over(later).alias("next_after"),
                           *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in CONTACT_KINDS])

    sign = F.when(F.col("side") == END, 1).otherwise(-1)
    found = placed.where(F.col("side") != CONTACT).join(carried, ["member_id", "hour"]).groupBy("member_id", "moment").agg(
        F.max(F.when(F.col("side") == START, F.coalesce("next", "next_after"))).alias("first"),
        F.max(F.when(F.col("side") == END, F.coalesce("last", "last_before"))).alias("last"),
        *[F.sum(sign * (F.col(k) + F.col(f"{k}_before"))).alias(k) for k in CONTACT_KINDS])
    any_contact = sum(F.col(k) for k in CONTACT_KINDS) > 0
    return orders.join(found.select("member_id", "moment", *CONTACT_KINDS, *[
        F.when(any_contact, F.col(f"{end}.kind")).alias(end) for end in ("first", "last")]), ["member_id", "moment"])


def order_attribution(sales_order: DataFrame, behavior: DataFrame, coupon_claim: DataFrame, days: int = 7) -> DataFrame:
    """Completed orders and revenue credited to each kind of contact of the ``days`` before, and to none.

    Five rows: orders by the kind of their first and of their last contact, orders shared equally among their contacts,
    and the revenue by last contact. Orders of one member at one moment have the same contacts and are counted as one row.
    """
    orders = sales_order.where(F.col("order_status") == COMPLETED).groupBy(
        "member_id", F.col("create_time").alias("moment")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("pay_price"), F.lit(0)).alias("revenue"))
    known = F.col("member_id").isNotNull() & F.col("moment").isNotNull()
    credited = contacts_before_orders(orders.where(known), marketing_contacts(behavior, coupon_claim), days).unionByName(
        orders.where(~known), allowMissingColumns=True)
    contacts = sum(F.coalesce(F.col(k), F.lit(0)) for k in CONTACT_KINDS)

    def credit(kind: str) -> F.Column:
        total = lambda value: F.coalesce(F.sum(value), F.lit(0))
        by = lambda end: F.coalesce(F.col(end), F.lit("none")) == kind
        share = F.when(contacts == 0, 1.0 if kind == "none" else 0.0).otherwise(
            F.lit(0.0) if kind == "none" else F.try_divide(F.col(kind), contacts))
        return F.struct(F.lit(kind).alias("kind"), total(F.when(by("first"), F.col("orders"))).alias("first_orders"),
                        total(F.when(by("last"), F.col("orders"))).alias("last_orders"),
                        total(F.col("orders") * share).cast("double").alias("shared_orders"),
                        total(F.when(by("last"), F.col("revenue"))).cast("decimal(20,2)").alias("revenue"))

    kinds = credited.agg(F.array(*[credit(kind) for kind in (*CONTACT_KINDS, "none")]).alias("kinds"))
    return kinds.select(F.inline("kinds"))


def coupon_uplift(member: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame, as_of: dt.date,
                  valid_days: int = 8, history_days: int = 28) -> DataFrame:
    """Extra buyers of each gift coupon: members who got one against similar members who got none that day.

    Similar members registered before the day through the same channel and have as many orders in the ``history_days``
    before it. A member buys with an order in the ``valid_days`` after the day. Members aren't paired with days: an order
    changes its member's standing on four days, and similar members are counted by adding up such changes.
    """
    checkpoint_dir(member.sparkSession)
    members = member.where("id is not null and create_time is not null").select(
        F.col("id").alias("member_id"), F.coalesce(F.col("member_channel").cast("string"), F.lit("")).alias("channel"),
        F.date_add("create_time", 1).alias("known_from"))
    last_day = as_of - dt.timedelta(days=valid_days)
    gifts = coupon_claim.where((F.col("coupon_channel") == CHANNEL_ISSUED) & F.col("member_id").isNotNull()).select(
        "member_id", "coupon_id", F.to_date("create_time").alias("day")).where(F.col("day") <= last_day).distinct().join(
        members, "member_id").where("known_from <= day").drop("known_from")

    # An order counts as history from the next day on, and as a purchase for gifts of the days before it.
    order_days = sales_order.where((F.col("order_status") == COMPLETED) & F.col("member_id").isNotNull()).groupBy(
        "member_id", F.to_date("create_time").alias("ordered")).agg(F.count(F.lit(1)).alias("n")).where("ordered is not null")
    change = lambda days, history, purchases: F.struct(
        F.date_add("ordered", days).alias("day"), (F.col("n") * history).alias("n"), F.lit(purchases).alias("purchases"))
    changes = order_days.select("member_id", F.inline(F.array(
        change(1, 1, 0), change(history_days + 1, -1, 0), change(-valid_days, 0, 1), change(0, 0, -1))))

    def standing(points: DataFrame) -> DataFrame:
        """``points`` with the member's level and whether they buy, which hold until the member's next point."""
        by_day = Window.partitionBy("member_id").orderBy("day")
        so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
        total = lambda value: F.coalesce(F.sum(value).over(so_far), F.lit(0))
        return points.select(
            *[c for c in points.columns if c not in ("n", "purchases")], F.lead("day").over(by_day).alias("until"),
            F.least(total("n"), F.lit(MANY_ORDERS)).alias("level"), (total("purchases") > 0).cast("int").alias("buys"))

    receivers = standing(changes.unionByName(gifts, allowMissingColumns=True)).where("channel is not null").drop(
        "until").checkpoint()

    # Everyone is at level 0 from registration on, and elsewhere while their orders say so.
    stays = standing(changes).where("(level > 0 or buys > 0) and day < until").join(members, "member_id").withColumn(
        "day", F.greatest("day", "known_from")).where("day < until")
    stratum = ["channel", "day", "level"]
    move = lambda day, level, sign, buyers: F.struct(
        F.col(day).alias("day"), level.alias("level"), F.lit(sign).alias("members"), buyers.alias("buyers"))
    level, buys, none = F.col("level"), F.col("buys"), F.lit(0)
    moves = stays.select("channel", F.inline(F.array(
        move("day", level, 1, buys), move("until", level, -1, -buys),
        move("day", none.cast("bigint"), -1, none), move("until", none.cast("bigint"), 1, none))))
    counts = moves.unionByName(members.selectExpr(
        "channel", "known_from as day", "0L as level", "1 as members", "0 as buyers")).groupBy(stratum).agg(
        F.sum("members").alias("members"), F.sum("buyers").alias("buyers"))

    # Peers are all members of the stratum on that day, less those who got a gift.
    gifted = receivers.select("member_id", *stratum, "buys").distinct().groupBy(stratum).agg(
        F.count(F.lit(1)).alias("gifted"), F.sum("buys").alias("gifted_buyers"))
    up_to_day = Window.partitionBy("channel", "level").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    peers = counts.unionByName(gifted, allowMissingColumns=True).select(
        *stratum, "gifted", (F.sum("members").over(up_to_day) - F.col("gifted")).alias("peers"),
        (F.sum("buyers").over(up_to_day) - F.col("gifted_buyers")).alias("buying_peers")).where(
        "gifted is not null and peers > 0").drop("gifted")
    return receivers.join(peers, stratum).groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("buys").cast("bigint").alias("buyers"),
        F.sum(F.col("buying_peers") / F.col("peers")).alias("expected")).withColumn(
        "uplift", (F.col("buyers") - F.col("expected")) / F.col("gifts"))


ORDER_ATTRIBUTION_SQL = f"""
WITH c AS (
  SELECT member_id, event_time AS "at", lower(trim(stage)) AS kind FROM ({DEDUPE_BEHAVIOR_EVENTS_SQL})
  WHERE lower(trim(stage)) IN ('present', 'click', 'add_cart')
  UNION ALL SELECT member_id, create_time, 'coupon' FROM coupon_claim),
o AS (SELECT row_number() OVER () AS o, * FROM sales_order WHERE order_status = 2),
j AS (SELECT coalesce(c.kind, 'none') AS kind, pay_price, greatest(count(c.kind) OVER (PARTITION BY o), 1) AS contacts,
             row_number() OVER (PARTITION BY o ORDER BY "at", c.kind) AS n,
             row_number() OVER (PARTITION BY o ORDER BY "at" DESC, c.kind DESC) AS back
      FROM o LEFT JOIN c ON c.member_id = o.member_id AND "at" BETWEEN create_time - INTERVAL 7 DAY AND create_time)
SELECT k.kind, count(*) FILTER (WHERE n = 1) AS first_orders, count(*) FILTER (WHERE back = 1) AS last_orders,
       coalesce(sum(1.0::DOUBLE / contacts), 0) AS shared_orders,
       CAST(coalesce(sum(pay_price) FILTER (WHERE back = 1), 0) AS DECIMAL(20,2)) AS revenue
FROM (SELECT unnest(['add_cart', 'click', 'coupon', 'present', 'none']) AS kind) k LEFT JOIN j ON j.kind = k.kind GROUP BY 1
"""

COUPON_UPLIFT_SQL = """
WITH m AS (SELECT id AS member_id, member_channel AS channel, CAST(create_time AS DATE) AS created FROM member
           WHERE id IS NOT NULL AND create_time IS NOT NULL),
g AS (SELECT DISTINCT member_id, coupon_id, CAST(create_time AS DATE) AS day FROM coupon_claim SEMI JOIN m ON
      m.member_id = coupon_claim.member_id AND m.created < CAST(coupon_claim.create_time AS DATE)
      WHERE coupon_channel = 2 AND CAST(create_time AS DATE) <= DATE '2026-11-22'),
o AS (SELECT member_id, CAST(create_time AS DATE) AS ordered FROM sales_order WHERE order_status = 2),
s AS (SELECT m.member_id, channel, day, least(count(*) FILTER (WHERE ordered < day), 3) AS level,
             coalesce(bool_or(ordered > day), false) AS buys
      FROM m JOIN (SELECT DISTINCT day FROM g) d ON created < day
      LEFT JOIN o ON o.member_id = m.member_id AND ordered BETWEEN day - 28 AND day + 8 GROUP BY 1, 2, 3),
p AS (SELECT channel, day, level, avg(buys::INT) AS share FROM s ANTI JOIN g USING (member_id, day) GROUP BY 1, 2, 3)
SELECT coupon_id, count(*) AS gifts, count(*) FILTER (WHERE buys) AS buyers, sum(share) AS expected,
       (count(*) FILTER (WHERE buys) - sum(share)) / count(*) AS uplift
FROM g JOIN s USING (member_id, day) JOIN p ON p.channel IS NOT DISTINCT FROM s.channel AND p.day = s.day AND p.level = s.level
GROUP BY 1
"""
