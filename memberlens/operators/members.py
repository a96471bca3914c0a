"""Member mix and heat: the member dashboard report, its chart shares and its JSON form.

The report is one row assembled from scalar subqueries over small aggregates,
so every part is computed with partial aggregation and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.operators.profile import null_text


def sex_mix(member: DataFrame) -> DataFrame:
    return member.groupBy("sex").agg(F.count(F.lit(1)).alias("sex_count"))


def channel_mix(member: DataFrame) -> DataFrame:
    return member.groupBy(F.col("member_channel").alias("channel")).agg(F.count(F.lit(1)).alias("channel_count"))


def subscription_counts(member: DataFrame) -> DataFrame:
    """Members following the official account (open id present, '' included) and the rest."""
    follows = null_text("mp_open_id").isNotNull()
    return member.agg(F.count_if(follows).alias("sub_count"), F.count_if(~follows).alias("unsub_count"))


def heat_counts(member: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame) -> DataFrame:
    """reg: members without a phone; complete: with one; order_once / order_again: members
    with exactly one / two or more orders of any status; coupon: distinct claiming members."""
    has_phone = null_text("phone").isNotNull()
    phones = member.agg(F.count_if(~has_phone).alias("reg"), F.count_if(has_phone).alias("complete"))
    per_member = sales_order.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"))
    orders = per_member.agg(F.count_if(F.col("n") == 1).alias("order_once"),
                            F.count_if(F.col("n") >= 2).alias("order_again"))
    coupon = coupon_claim.agg(F.count_distinct("member_id").alias("coupon"))
    return phones.select(
        "reg", "complete",
        orders.select("order_once").scalar().alias("order_once"),
        orders.select("order_again").scalar().alias("order_again"),
        coupon.select("coupon").scalar().alias("coupon"))


def member_report(member: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame) -> DataFrame:
    """One nested row: sex mix, channel mix, following counts and member heat."""
    sex = sex_mix(member).agg(F.sort_array(F.collect_list(F.struct("sex", "sex_count"))).alias("v"))
    channel = channel_mix(member).agg(
        F.sort_array(F.collect_list(F.struct("channel", "channel_count"))).alias("v"))
    sub = subscription_counts(member).select(F.struct("sub_count", "unsub_count").alias("v"))
    heat = heat_counts(member, sales_order, coupon_claim).select(
        F.struct("reg", "complete", "order_once", "order_again", "coupon").alias("v"))
    return sub.select(
        sex.select("v").scalar().alias("sex"),
        channel.select("v").scalar().alias("channel"),
        F.col("v").alias("subscription"),
        heat.select("v").scalar().alias("heat"),
    )


def with_share(counts: DataFrame, value: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``share_pct``: each row's percentage of ``value`` summed within its ``within`` group.

    Meant for aggregated rows (categories of a chart), where a window per group is cheap.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return counts.withColumn("share_pct", F.try_divide(F.col(value) * 100.0, total).cast("double"))


def member_mix_share(report: DataFrame) -> DataFrame:
    """Each chart category's member count and its percentage of the chart's total."""
    sex = report.select(F.explode("sex").alias("e")).select(
        F.lit("sex").alias("chart"), F.coalesce(F.col("e.sex"), F.lit("unknown")).alias("category"),
        F.col("e.sex_count").alias("members"))
    channel = report.select(F.explode("channel").alias("e")).select(
        F.lit("channel").alias("chart"),
        F.coalesce(F.col("e.channel").cast("string"), F.lit("unknown")).alias("category"),
        F.col("e.channel_count").alias("members"))
    sub = report.select(F.expr(
        "stack(2, 'subscription', 'sub', subscription.sub_count, 'subscription', 'unsub', subscription.unsub_count)"
        " AS (chart, category, members)"))
    heat = report.select(F.expr(
        "stack(5, 'heat', 'reg', heat.reg, 'heat', 'complete', heat.complete, 'heat', 'order_once', heat.order_once,"
        " 'heat', 'order_again', heat.order_again, 'heat', 'coupon', heat.coupon) AS (chart, category, members)"))
    rows = sex.unionByName(channel).unionByName(sub).unionByName(heat)
    rows = rows.groupBy("chart", "category").agg(F.sum("members").cast("bigint").alias("members"))
    return with_share(rows, "members", ("chart",))


def to_json_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON object under ``json``; NULL fields are left out at any depth."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("json"))


def report_as_json(report: DataFrame) -> DataFrame:
    """The report row as one JSON object."""
    return to_json_rows(report)


MEMBER_MIX_SHARE_SQL = """
WITH rows AS (
  SELECT 'sex' AS chart, coalesce(sex, 'unknown') AS category, count(*) AS members FROM member GROUP BY 2
  UNION ALL
  SELECT 'channel', coalesce(CAST(member_channel AS VARCHAR), 'unknown'), count(*) FROM member GROUP BY 2
  UNION ALL
  SELECT 'subscription', 'sub', count(*) FILTER (WHERE mp_open_id IS NOT NULL AND mp_open_id <> 'null') FROM member
  UNION ALL
  SELECT 'subscription', 'unsub', count(*) FILTER (WHERE mp_open_id IS NULL OR mp_open_id = 'null') FROM member
  UNION ALL
  SELECT 'heat', 'reg', count(*) FILTER (WHERE phone IS NULL OR phone = 'null') FROM member
  UNION ALL
  SELECT 'heat', 'complete', count(*) FILTER (WHERE phone IS NOT NULL AND phone <> 'null') FROM member
  UNION ALL
  SELECT 'heat', 'order_once', count(*) FILTER (WHERE n = 1)
  FROM (SELECT member_id, count(*) n FROM sales_order WHERE member_id IS NOT NULL GROUP BY 1)
  UNION ALL
  SELECT 'heat', 'order_again', count(*) FILTER (WHERE n >= 2)
  FROM (SELECT member_id, count(*) n FROM sales_order WHERE member_id IS NOT NULL GROUP BY 1)
  UNION ALL
  SELECT 'heat', 'coupon', count(DISTINCT member_id) FROM coupon_claim),
g AS (SELECT chart, category, CAST(sum(members) AS BIGINT) AS members FROM rows GROUP BY 1, 2)
SELECT chart, category, members,
       CASE WHEN sum(members) OVER (PARTITION BY chart) = 0 THEN NULL
            ELSE 100.0 * members / sum(members) OVER (PARTITION BY chart) END AS share_pct
FROM g
"""
