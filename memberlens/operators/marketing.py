"""Marketing metrics: the funnel, coupon reminders and expiry buckets, and claim conversion."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import in_period, moment
from memberlens.schemas import CHANNEL_BOUGHT, CHANNEL_ISSUED, COMPLETED, FREE_COUPON_ID

DEFAULT_AS_OF = dt.date(2026, 11, 30)
STAGES = ("present", "click", "add_cart", "ordered", "order_again", "charge_coupon")


def member_stage_flags(behavior: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame) -> DataFrame:
    """One row per member reached by any funnel stage, with a flag per stage.

    The three sources are projected to a common shape and unioned, then reduced
    by member in one aggregation (one shuffle, partially aggregated map-side).
    """
    stage = F.lower(F.trim(F.col("stage")))
    ev = behavior.where(F.col("member_id").isNotNull() & stage.isin("present", "click", "add_cart")).select(
        "member_id",
        (stage == "present").alias("present"), (stage == "click").alias("click"),
        (stage == "add_cart").alias("add_cart"),
        F.lit(0).cast("bigint").alias("completed"), F.lit(False).alias("bought"))
    orders = sales_order.where(F.col("member_id").isNotNull() & (F.col("order_status") == COMPLETED)).select(
        "member_id", F.lit(False).alias("present"), F.lit(False).alias("click"), F.lit(False).alias("add_cart"),
        F.lit(1).cast("bigint").alias("completed"), F.lit(False).alias("bought"))
    claims = coupon_claim.where(F.col("member_id").isNotNull() & (F.col("coupon_channel") == CHANNEL_BOUGHT)).select(
        "member_id", F.lit(False).alias("present"), F.lit(False).alias("click"), F.lit(False).alias("add_cart"),
        F.lit(0).cast("bigint").alias("completed"), F.lit(True).alias("bought"))
    per = ev.unionByName(orders).unionByName(claims).groupBy("member_id").agg(
        F.bool_or("present").alias("present"), F.bool_or("click").alias("click"),
        F.bool_or("add_cart").alias("add_cart"), F.sum("completed").alias("completed"),
        F.bool_or("bought").alias("bought"))
    return per.select(
        "member_id", "present", "click", "add_cart",
        (F.col("completed") >= 1).alias("ordered"),
        (F.col("completed") >= 2).alias("order_again"),
        ((F.col("completed") >= 2) & F.col("bought")).alias("charge_coupon"))


def _stage_counts():
    return [F.count_if(F.col(s)).alias(s) for s in STAGES]


def funnel(behavior: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame) -> DataFrame:
    """The six stage sizes as one row; stages need not follow each other in time."""
    return member_stage_flags(behavior, sales_order, coupon_claim).agg(*_stage_counts())


def funnel_by_channel(member: DataFrame, behavior: DataFrame, sales_order: DataFrame,
                      coupon_claim: DataFrame) -> DataFrame:
    """The six stage sizes per registration channel; unknown members fall under channel NULL."""
    in_some_stage = reduce(or_, [F.col(s) for s in STAGES])
    flags = member_stage_flags(behavior, sales_order, coupon_claim).where(in_some_stage)
    channels = member.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel"))
    return flags.join(channels, "member_id", "left").groupBy("channel").agg(*_stage_counts())


def funnel_rates(funnel_row: DataFrame) -> DataFrame:
    """One row per stage with its share of the first stage, in percent."""
    pairs = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(STAGES))
    return funnel_row.select(
        F.expr(f"stack({len(STAGES)}, {pairs}) AS (step, stage, members)"),
        F.col("present").alias("_first")).select(
        F.col("step").cast("int").alias("step"), "stage", F.col("members").cast("bigint").alias("members"),
        F.try_divide(F.col("members") * 100.0, F.col("_first")).cast("double").alias("pct_of_first"))


def coupon_kind(coupon_id: F.Column, channel: F.Column) -> F.Column:
    """'free' for issued free-first-order coupons, 'other' for any other known coupon, else NULL."""
    return (F.when((coupon_id == FREE_COUPON_ID) & (channel == CHANNEL_ISSUED), "free")
            .when(coupon_id.isNotNull() & (coupon_id != FREE_COUPON_ID), "other"))


def coupon_reminders(coupon_claim: DataFrame, as_of: dt.date = DEFAULT_AS_OF, valid_days: int = 8) -> DataFrame:
    """Claims per kind and claim day from ``as_of - valid_days`` up to the end of ``as_of``."""
    start, end = as_of - dt.timedelta(days=valid_days), as_of + dt.timedelta(days=1)
    kind = coupon_kind(F.col("coupon_id"), F.col("coupon_channel"))
    return (
        coupon_claim.where(in_period("create_time", start, end))
        .select(kind.alias("kind"), F.to_date("create_time").alias("day"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "day").agg(F.count(F.lit(1)).alias("claims"))
    )


def coupon_expiry_buckets(coupon_claim: DataFrame, as_of: dt.date = DEFAULT_AS_OF, valid_days: int = 8) -> DataFrame:
    """Recent claims by age (free coupons, ages 1-7) or days left (others: 1, 3, 5, 7).

    Always eleven rows: the buckets come from the parameters and the counts are
    joined on, zero where no claim falls in a bucket.
    """
    spark = coupon_claim.sparkSession
    buckets = [("free", a, valid_days - a) for a in range(1, 8)] + \
              [("other", valid_days - d, d) for d in (1, 3, 5, 7)]
    grid = spark.createDataFrame(buckets, "kind string, age_days int, days_left int")
    age = F.datediff(F.lit(as_of), F.to_date("create_time"))
    lo = min(b[1] for b in buckets)
    hi = max(b[1] for b in buckets)
    counts = (
        coupon_claim.where((F.col("create_time") >= moment(as_of - dt.timedelta(days=hi)))
                           & (F.col("create_time") < moment(as_of - dt.timedelta(days=lo - 1))))
        .select(coupon_kind(F.col("coupon_id"), F.col("coupon_channel")).alias("kind"), age.alias("age_days"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "age_days").agg(F.count(F.lit(1)).alias("claims"))
    )
    return grid.join(counts, ["kind", "age_days"], "left").select(
        "kind", "age_days", "days_left", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"))


def claim_to_order_rate(coupon_claim: DataFrame, sales_order: DataFrame, valid_days: int = 8) -> DataFrame:
    """Per coupon kind: claims, claims followed by a completed order of the same member
    within ``valid_days`` days (strictly after the claim), and their ratio.

    No claim is paired with every order of its member (a guest account would make
    that quadratic). Completed orders are reduced to their earliest and latest
    time per (member, day); each claim then looks up the ``valid_days + 1`` days
    it can convert on with an equi-join: any order on a day strictly inside the
    window converts it, and the first and last day are checked against their
    latest and earliest order times.
    """
    orders = (
        sales_order.where((F.col("order_status") == COMPLETED) & F.col("member_id").isNotNull()
                          & F.col("create_time").isNotNull())
        .groupBy("member_id", F.to_date("create_time").alias("day"))
        .agg(F.min("create_time").alias("first_t"), F.max("create_time").alias("last_t"))
    )
    claims = coupon_claim.where(F.col("coupon_id").isNotNull() & F.col("member_id").isNotNull()).select(
        "id", "coupon_id", "member_id", "create_time")
    probes = claims.where(F.col("create_time").isNotNull()).select(
        "id", "member_id", "create_time",
        F.explode(F.sequence(F.lit(0), F.lit(valid_days))).alias("k")).select(
        "id", "member_id", "create_time", "k", F.date_add(F.to_date("create_time"), F.col("k")).alias("day"))
    limit = F.col("create_time") + F.make_dt_interval(F.lit(valid_days))
    hit = (
        probes.join(orders, ["member_id", "day"])
        .where(((F.col("k") == 0) & (F.col("last_t") > F.col("create_time")))
               | ((F.col("k") > 0) & (F.col("first_t") <= limit)))
        .select("id").distinct()
        .withColumn("converted", F.lit(True))
    )
    return (
        claims.join(hit, "id", "left")
        .groupBy("coupon_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("converted").isNotNull()).alias("converted"))
        .select("coupon_id", "claims", "converted",
                (F.col("converted") / F.col("claims")).cast("double").alias("rate"))
    )


def abandoned_carts(member: DataFrame, behavior: DataFrame, sales_order: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members whose latest cart before ``as_of`` was followed by no order, also none later, with phone and cart time.

    Carts and orders are reduced to the latest time per member before they meet.
    """
    in_cart = (F.lower(F.trim("stage")) == "add_cart") & (F.col("event_time") < moment(as_of)) & F.col("member_id").isNotNull()
    carts = behavior.where(in_cart).groupBy("member_id").agg(F.max("event_time").alias("cart_time"))
    orders = sales_order.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.max("create_time").alias("last_order"))
    phones = member.select(F.col("id").alias("member_id"), F.nullif("phone", F.lit("null")).alias("phone"))
    left = carts.join(orders, "member_id", "left").where(F.col("last_order").isNull() | (F.col("last_order") < F.col("cart_time")))
    return phones.join(left, "member_id").select("member_id", "phone", "cart_time")


ABANDONED_CARTS_SQL = """
WITH c AS (SELECT member_id, max(event_time) AS cart_time FROM behavior
           WHERE lower(trim(stage)) = 'add_cart' AND event_time < TIMESTAMP '2026-11-30 00:00:00' GROUP BY 1)
SELECT m.id AS member_id, nullif(m.phone, 'null') AS phone, c.cart_time FROM member m JOIN c ON c.member_id = m.id
WHERE NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.member_id = m.id AND o.create_time >= c.cart_time)
"""

FUNNEL_SQL = """
WITH ev AS (
  SELECT DISTINCT member_id, lower(trim(stage)) AS s FROM behavior
  WHERE member_id IS NOT NULL AND lower(trim(stage)) IN ('present', 'click', 'add_cart')),
o AS (SELECT member_id, count(*) AS n FROM sales_order WHERE order_status = 2 AND member_id IS NOT NULL GROUP BY 1),
b AS (SELECT DISTINCT member_id FROM coupon_claim WHERE coupon_channel = 1 AND member_id IS NOT NULL)
SELECT (SELECT count(*) FROM ev WHERE s = 'present') AS present,
       (SELECT count(*) FROM ev WHERE s = 'click') AS click,
       (SELECT count(*) FROM ev WHERE s = 'add_cart') AS add_cart,
       (SELECT count(*) FROM o) AS ordered,
       (SELECT count(*) FROM o WHERE n >= 2) AS order_again,
       (SELECT count(*) FROM o WHERE n >= 2 AND member_id IN (SELECT member_id FROM b)) AS charge_coupon
"""

FUNNEL_RATES_SQL = f"""
WITH f AS ({FUNNEL_SQL}),
r AS (SELECT 1 AS step, 'present' AS stage, present AS members, present AS p FROM f
      UNION ALL SELECT 2, 'click', click, present FROM f
      UNION ALL SELECT 3, 'add_cart', add_cart, present FROM f
      UNION ALL SELECT 4, 'ordered', ordered, present FROM f
      UNION ALL SELECT 5, 'order_again', order_again, present FROM f
      UNION ALL SELECT 6, 'charge_coupon', charge_coupon, present FROM f)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(members AS BIGINT) AS members,
       CASE WHEN p = 0 THEN NULL ELSE 100.0 * members / p END AS pct_of_first FROM r
"""

FUNNEL_BY_CHANNEL_SQL = """
WITH ev AS (
  SELECT member_id, bool_or(lower(trim(stage)) = 'present') AS present, bool_or(lower(trim(stage)) = 'click') AS click,
         bool_or(lower(trim(stage)) = 'add_cart') AS add_cart
  FROM behavior WHERE member_id IS NOT NULL GROUP BY 1),
o AS (SELECT member_id, count(*) AS n FROM sales_order WHERE order_status = 2 AND member_id IS NOT NULL GROUP BY 1),
b AS (SELECT DISTINCT member_id FROM coupon_claim WHERE coupon_channel = 1 AND member_id IS NOT NULL),
ids AS (SELECT member_id FROM ev UNION SELECT member_id FROM o UNION SELECT member_id FROM b),
flags AS (
  SELECT i.member_id, coalesce(ev.present, false) AS present, coalesce(ev.click, false) AS click,
         coalesce(ev.add_cart, false) AS add_cart, coalesce(o.n, 0) >= 1 AS ordered, coalesce(o.n, 0) >= 2 AS order_again,
         coalesce(o.n, 0) >= 2 AND b.member_id IS NOT NULL AS charge_coupon
  FROM ids i LEFT JOIN ev USING (member_id) LEFT JOIN o USING (member_id) LEFT JOIN b USING (member_id))
SELECT m.member_channel AS channel,
       count(*) FILTER (WHERE present) AS present, count(*) FILTER (WHERE click) AS click,
       count(*) FILTER (WHERE add_cart) AS add_cart, count(*) FILTER (WHERE ordered) AS ordered,
       count(*) FILTER (WHERE order_again) AS order_again, count(*) FILTER (WHERE charge_coupon) AS charge_coupon
FROM flags f LEFT JOIN member m ON m.id = f.member_id
GROUP BY 1
HAVING count(*) FILTER (WHERE present OR click OR add_cart OR ordered OR order_again OR charge_coupon) > 0
"""

COUPON_REMINDERS_SQL = """
SELECT CASE WHEN coupon_id = 1 AND coupon_channel = 2 THEN 'free' ELSE 'other' END AS kind,
       CAST(create_time AS DATE) AS day, count(*) AS claims
FROM coupon_claim
WHERE create_time >= TIMESTAMP '2026-11-22 00:00:00' AND create_time < TIMESTAMP '2026-12-01 00:00:00'
  AND ((coupon_id = 1 AND coupon_channel = 2) OR (coupon_id IS NOT NULL AND coupon_id <> 1))
GROUP BY 1, 2
"""

COUPON_EXPIRY_BUCKETS_SQL = """
WITH grid AS (
  SELECT 'free' AS kind, a AS age_days, 8 - a AS days_left FROM range(1, 8) t(a)
  UNION ALL SELECT 'other', 8 - d, d FROM (VALUES (1), (3), (5), (7)) v(d)),
c AS (
  SELECT CASE WHEN coupon_id = 1 AND coupon_channel = 2 THEN 'free'
              WHEN coupon_id IS NOT NULL AND coupon_id <> 1 THEN 'other' END AS kind,
         date_diff('day', CAST(create_time AS DATE), DATE '2026-11-30') AS age_days
  FROM coupon_claim)
SELECT g.kind, CAST(g.age_days AS INTEGER) AS age_days, CAST(g.days_left AS INTEGER) AS days_left,
       CAST((SELECT count(*) FROM c WHERE c.kind = g.kind AND c.age_days = g.age_days) AS BIGINT) AS claims
FROM grid g
"""

CLAIM_TO_ORDER_RATE_SQL = """
WITH cl AS (SELECT * FROM coupon_claim WHERE coupon_id IS NOT NULL AND member_id IS NOT NULL),
conv AS (
  SELECT cl.id FROM cl WHERE EXISTS (
    SELECT 1 FROM sales_order o WHERE o.member_id = cl.member_id AND o.order_status = 2
      AND o.create_time > cl.create_time AND o.create_time <= cl.create_time + INTERVAL 8 DAY))
SELECT coupon_id, count(*) AS claims, count(*) FILTER (WHERE id IN (SELECT id FROM conv)) AS converted,
       (count(*) FILTER (WHERE id IN (SELECT id FROM conv)))::DOUBLE / count(*) AS rate
FROM cl GROUP BY 1
"""
