"""The history of each member: every dated fact about them in one order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.operators.events import dedupe_behavior_events

TIMELINE_COLUMNS = ["member_id", "position", "at", "kind", "ref_id", "previous_at"]


def member_facts(member: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame, coupon_order: DataFrame,
                 delivery: DataFrame, behavior: DataFrame) -> DataFrame:
    """(member_id, at, kind, ref_id) of registrations, orders, claims, redemptions, rides and tracking events."""
    def facts(table: DataFrame, kind, ref: str, at: str, owner: str = "member_id") -> DataFrame:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        rows = table.select(F.col(owner).alias("member_id"), F.col(at).alias("at"), kind.alias("kind"), F.col(ref).alias("ref_id"))
        return rows.where(F.col("member_id").isNotNull() & F.col("at").isNotNull())

    stage = F.lower(F.trim("stage"))
    seen = dedupe_behavior_events(behavior).where(stage.isin("present", "click", "add_cart"))
    return reduce(DataFrame.unionByName, [
        facts(member, "registered", "id", "create_time", "id"), facts(sales_order, "order", "order_id", "create_time"),
        facts(coupon_claim, "claim", "id", "create_time"), facts(coupon_order, "redemption", "id", "create_time"),
        facts(delivery, "pick_up", "id", "pick_time"), facts(delivery, "arrival", "id", "arrive_time"),
        facts(seen, stage, "event_id", "event_time")])


def member_timeline(facts: DataFrame) -> DataFrame:
    """``facts`` with each member's positions from 1, by time, kind and id, and the time of the fact before.

    A member's days are numbered side by side. Each day then adds the number of facts of the days before it, so the facts
    of a shared account are never sorted in one task.
    """
    in_day = Window.partitionBy("member_id", "day").orderBy("at", "kind", "ref_id")
    numbered = facts.withColumn("day", F.to_date("at")).withColumn("n", F.row_number().over(in_day)).withColumn(
        "previous", F.lag("at").over(in_day))
    of_member = Window.partitionBy("member_id").orderBy("day")
    days = numbered.groupBy("member_id", "day").agg(F.count(F.lit(1)).alias("facts"), F.max("at").alias("last"))
    carried = days.select("member_id", "day", F.lag("last").over(of_member).alias("last_before"), F.coalesce(
        F.sum("facts").over(of_member.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return numbered.join(carried, ["member_id", "day"]).select(
        "member_id", (F.col("earlier") + F.col("n")).alias("position"), "at", "kind", "ref_id",
        F.coalesce("previous", "last_before").alias("previous_at"))


MEMBER_TIMELINE_SQL = """
WITH e AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_time NULLS FIRST,
         stage NULLS FIRST, member_id NULLS FIRST, client_time NULLS FIRST) AS rn FROM behavior) WHERE rn = 1),
f AS (
  SELECT id AS member_id, create_time AS "at", 'registered' AS kind, id AS ref_id FROM member
  UNION ALL SELECT member_id, create_time, 'order', order_id FROM sales_order
  UNION ALL SELECT member_id, create_time, 'claim', id FROM coupon_claim
  UNION ALL SELECT member_id, create_time, 'redemption', id FROM coupon_order
  UNION ALL SELECT member_id, pick_time, 'pick_up', id FROM delivery
  UNION ALL SELECT member_id, arrive_time, 'arrival', id FROM delivery
  UNION ALL SELECT member_id, event_time, lower(trim(stage)), event_id FROM e
            WHERE lower(trim(stage)) IN ('present', 'click', 'add_cart'))
SELECT member_id, row_number() OVER w AS position, "at", kind, ref_id, lag("at") OVER w AS previous_at
FROM f WHERE member_id IS NOT NULL AND "at" IS NOT NULL WINDOW w AS (PARTITION BY member_id ORDER BY "at", kind, ref_id)
"""
