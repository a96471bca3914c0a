"""Time series for the dashboard: growth, week-over-week counts and registration cohorts.

Each series is aggregated by day first; windows then run over the few
aggregated rows (days or weeks), never over raw facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.functions.dates import in_period, moment
from memberlens.schemas import COMPLETED

DEFAULT_AS_OF = dt.date(2026, 11, 30)


def calendar(spark, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def growth_series(member: DataFrame, sales_order: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  days: int = 8) -> DataFrame:
    """Per day of the last ``days + 1``: new members, and running totals of members, orders and GMV.

    Rows before the period are folded into one opening bucket (the day before
    the period) by the same aggregation, so every total includes all history.
    """
    spark = member.sparkSession
    start = as_of - dt.timedelta(days=days)
    opening = start - dt.timedelta(days=1)
    end = moment(as_of + dt.timedelta(days=1))

    def bucket(ts: F.Column) -> F.Column:
        return F.greatest(F.to_date(ts), F.lit(opening))

    regs = (member.where(F.col("create_time") < end)
            .groupBy(bucket(F.col("create_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("reg")))
    orders = (sales_order.where(F.col("create_time") < end)
              .groupBy(bucket(F.col("create_time")).alias("day"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("origin_price").alias("gmv")))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (calendar(spark, opening, as_of).join(regs, "day", "left").join(orders, "day", "left")
              .select("day", F.coalesce("reg", F.lit(0)).alias("reg"),
                      F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)").alias("gmv")))
    return series.select(
        "day",
        F.col("reg").cast("bigint").alias("reg_count"),
        F.sum("reg").over(w).cast("bigint").alias("member_count"),
        F.sum("orders").over(w).cast("bigint").alias("order_count"),
        F.sum("gmv").over(w).cast("decimal(20,2)").alias("gmv"),
    ).where(F.col("day") >= F.lit(start))


def daily_counts(member: DataFrame, sales_order: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 days: int = 14) -> DataFrame:
    """Registrations and orders (any status) per day over ``[as_of - days, as_of)``; days with neither are absent."""
    start = as_of - dt.timedelta(days=days)

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.where(in_period("create_time", start, as_of)).groupBy(F.to_date("create_time").alias("day")).agg(
            F.count(F.lit(1)).alias(name))

    both = per_day(member, "reg_count").join(per_day(sales_order, "order_count"), "day", "full")
    return both.fillna(0, ["reg_count", "order_count"])


def week_over_week(daily: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For k = 1..7: day ``as_of - k`` against the same weekday a week earlier, per metric; 0 for a day without rows."""
    days_ago = F.datediff(F.lit(as_of), F.col("day"))
    long = daily.select(days_ago.alias("ago"), F.expr(
        "stack(2, 'registrations', reg_count, 'orders', order_count) AS (metric, value)"))
    grid = daily.sparkSession.range(1, 8).select(
        F.col("id").cast("int").alias("days_ago"), F.explode(F.array(F.lit("registrations"), F.lit("orders"))).alias("metric"))
    week = lambda shift, name: long.select("metric", (F.col("ago") - shift).alias("days_ago"), F.col("value").alias(name))
    return (grid.join(week(0, "this_week"), ["metric", "days_ago"], "left").join(week(7, "last_week"), ["metric", "days_ago"], "left")
            .fillna(0, ["this_week", "last_week"]))


def registration_cohort_orders(member: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Share of each weekly registration cohort with a completed order in each later week.

    Orders are first reduced to distinct (member, order week) pairs, so a busy
    member contributes one row per week to the join with its cohort.
    """
    def monday(c: str) -> F.Column:
        return F.to_date(F.date_trunc("week", F.col(c)))

    cohorts = member.where(F.col("create_time").isNotNull()).select(
        F.col("id").alias("member_id"), monday("create_time").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_weeks = (sales_order.where((F.col("order_status") == COMPLETED) & F.col("member_id").isNotNull()
                                      & F.col("create_time").isNotNull())
                    .select("member_id", monday("create_time").alias("order_week")).distinct())
    counted = active_weeks.join(cohorts, "member_id")
    last_week = counted.agg(F.max("order_week")).scalar()
    active = (counted.where(F.col("order_week") >= F.col("cohort_week"))
              .groupBy("cohort_week", (F.datediff("order_week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_members")))
    grid = sizes.where(F.col("cohort_week") <= last_week).select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))).alias("weeks_since")) \
        .where(F.col("weeks_since") >= 0)
    return grid.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", F.col("weeks_since").cast("int").alias("weeks_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
        (F.coalesce("active_members", F.lit(0)) / F.col("cohort_size")).cast("double").alias("rate"))


GROWTH_SERIES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-11-22', DATE '2026-12-01', INTERVAL 1 DAY) t(d))
SELECT day,
  (SELECT count(*) FROM member WHERE CAST(create_time AS DATE) = day) AS reg_count,
  (SELECT count(*) FROM member WHERE create_time < day + INTERVAL 1 DAY) AS member_count,
  (SELECT count(*) FROM sales_order WHERE create_time < day + INTERVAL 1 DAY) AS order_count,
  (SELECT CAST(coalesce(sum(origin_price), 0) AS DECIMAL(20,2)) FROM sales_order
    WHERE create_time < day + INTERVAL 1 DAY) AS gmv
FROM days
"""

DAILY_COUNTS_SQL = """
WITH rows AS (SELECT create_time, 1 AS reg, 0 AS ord FROM member UNION ALL SELECT create_time, 0, 1 FROM sales_order)
SELECT CAST(create_time AS DATE) AS day, CAST(sum(reg) AS BIGINT) AS reg_count, CAST(sum(ord) AS BIGINT) AS order_count
FROM rows WHERE create_time >= DATE '2026-11-16' AND create_time < DATE '2026-11-30' GROUP BY 1
"""

REGISTRATION_COHORT_ORDERS_SQL = """
WITH c AS (SELECT id, CAST(date_trunc('week', create_time) AS DATE) AS cw FROM member WHERE create_time IS NOT NULL),
o AS (SELECT DISTINCT so.member_id, CAST(date_trunc('week', so.create_time) AS DATE) AS ow
      FROM sales_order so JOIN c ON c.id = so.member_id
      WHERE so.order_status = 2 AND so.create_time IS NOT NULL),
lw AS (SELECT max(ow) AS lw FROM o),
sizes AS (SELECT cw, count(*) AS n FROM c GROUP BY 1),
grid AS (SELECT cw, n, unnest(range(0, CAST(date_diff('day', cw, (SELECT lw FROM lw)) / 7 AS INTEGER) + 1)) AS k
         FROM sizes)
SELECT g.cw AS cohort_week, CAST(g.k AS INTEGER) AS weeks_since, g.n AS cohort_size,
  (SELECT count(*) FROM o JOIN c ON c.id = o.member_id WHERE c.cw = g.cw AND o.ow = g.cw + CAST(7 * g.k AS INTEGER)) AS active_members,
  (SELECT count(*) FROM o JOIN c ON c.id = o.member_id WHERE c.cw = g.cw AND o.ow = g.cw + CAST(7 * g.k AS INTEGER))::DOUBLE / g.n AS rate
FROM grid g
"""

WEEK_OVER_WEEK_SQL = """
WITH rows AS (SELECT 'registrations' AS metric, create_time FROM member UNION ALL SELECT 'orders', create_time FROM sales_order)
SELECT metric, CAST(k AS INTEGER) AS days_ago,
  (SELECT count(*) FROM rows r WHERE r.metric = m.metric AND CAST(create_time AS DATE) = DATE '2026-11-30' - CAST(k AS INTEGER)) AS this_week,
  (SELECT count(*) FROM rows r WHERE r.metric = m.metric AND CAST(create_time AS DATE) = DATE '2026-11-23' - CAST(k AS INTEGER)) AS last_week
FROM (VALUES ('registrations'), ('orders')) m(metric), range(1, 8) t(k)
"""
