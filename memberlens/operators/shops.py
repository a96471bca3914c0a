"""Shops: where orders lose time, and how many orders to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.functions.dates import in_period, moment

GAPS = ("wait", "prepare", "pickup", "ride")


def order_moments(sales_order: DataFrame, shop_order: DataFrame, delivery: DataFrame) -> DataFrame:
    """shop_id and the five moments of every order: placed, preparation started and done, picked up, arrived."""
    made = shop_order.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("start_time").alias("started"), F.min("done_time").alias("done"))
    brought = delivery.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("pick_time").alias("picked"), F.min("arrive_time").alias("arrived"))
    orders = sales_order.select("order_id", "shop_id", F.col("create_time").alias("placed"))
    return orders.join(made, "order_id", "left").join(brought, "order_id", "left")


def fulfilment_times(sales_order: DataFrame, shop: DataFrame, shop_order: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per shop: orders, those measured, the mean seconds of each step and the time within which 90 % arrive.

    An order is measured if its five moments are known and in order. The orders are counted per shop and total
    second first, so the exact percentile comes from running sums over these counts, not from sorted orders.
    """
    moments = ["placed", "started", "done", "picked", "arrived"]
    seconds = lambda a, b: F.timestamp_diff("SECOND", F.col(a), F.col(b))
    is_measured = F.coalesce(F.expr(" AND ".join(f"{a} <= {b}" for a, b in zip(moments, moments[1:]))), F.lit(False))
    gaps = [F.when(is_measured, seconds(a, b)).alias(g) for g, a, b in zip(GAPS, moments, moments[1:])]
    per_second = (order_moments(sales_order, shop_order, delivery)
                  .select("shop_id", F.when(is_measured, seconds("placed", "arrived")).alias("total"), *gaps)
                  .groupBy("shop_id", "total").agg(F.count(F.lit(1)).alias("orders"), *[F.sum(g).alias(g) for g in GAPS]))
    of_shop = Window.partitionBy("shop_id", F.col("total").isNull())
    measured = F.sum("orders").over(of_shop)
    up_to = F.sum("orders").over(of_shop.orderBy("total"))
    reached = per_second.withColumn("p90", F.when(F.col("total").isNotNull() & (10 * up_to >= 9 * measured), F.col("total")))
    n = F.sum(F.when(F.col("total").isNotNull(), F.col("orders")))
    per_shop = reached.groupBy("shop_id").agg(
        F.sum("orders").alias("orders"), F.coalesce(n, F.lit(0)).alias("measured"),
        *[(F.sum(g) / n).cast("double").alias(f"avg_{g}") for g in GAPS], F.min("p90").alias("p90_total"))
    places = shop.select(F.col("id").alias("shop_id"), "city_name", "area_name")
    return per_shop.join(places, "shop_id", "left").select(
        "shop_id", "city_name", "area_name", "orders", "measured", *[f"avg_{g}" for g in GAPS], "p90_total")


def shop_days(sales_order: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(shop_id, day, orders) of the days in [start, end) on which a shop has orders."""
    return sales_order.where(F.col("shop_id").isNotNull() & in_period("create_time", start, end)).groupBy(
        "shop_id", F.to_date("create_time").alias("day")).agg(F.count(F.lit(1)).alias("orders"))


#: Forecasts to choose from: days of history a shop's level is taken from, and how much of the general growth is carried on.
CANDIDATES = [(days, growth) for days in (7, 14, 28) for growth in (0.0, 0.5, 1.0)]
WEEKS = 4


def _forecasts(days: DataFrame, shops: DataFrame, cutoff: dt.date) -> DataFrame:
    """(shop_id, day, candidate, orders) for the week from ``cutoff``, from the four weeks of ``days`` before it.

    A shop's level is its mean orders a day. It is multiplied by the weekday's share of all shops' orders, and by the growth of all
    shops' orders from one week to the next. The median of a count with that mean is the forecast, as it has the least error.
    """
    spark = days.sparkSession
    age = F.datediff(F.lit(cutoff), F.col("day"))
    recent = days.where((age >= 1) & (age <= 7 * WEEKS)).withColumn("age", age)
    totals = recent.groupBy("age").agg(F.sum("orders").alias("orders")).withColumn("week", F.floor((F.col("age") - 1) / 7))
    week = lambda low, high: F.sum(F.when(F.col("week").between(low, high), F.col("orders")))
    weekly = totals.agg(F.coalesce(F.pow(F.try_divide(week(0, 1), week(2, 3)), F.lit(0.5)), F.lit(1.0)).alias("growth"))
    weekdays = totals.groupBy(((7 * WEEKS - F.col("age")) % 7).cast("int").alias("ahead")).agg(F.sum("orders").alias("orders"))
    shares = weekdays.select("ahead", (7 * F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"))
    levels = recent.groupBy("shop_id").agg(*[
        (F.sum(F.when(F.col("age") <= n, F.col("orders"))) / n).alias(f"level{n}") for n in sorted({n for n, _ in CANDIDATES})])
    week_ahead = spark.range(7).select(F.col("id").cast("int").alias("ahead"), F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("day"))
    grid = (shops.crossJoin(F.broadcast(week_ahead)).join(levels, "shop_id", "left").join(F.broadcast(shares), "ahead", "left")
            .crossJoin(F.broadcast(weekly)))

    def expected(n: int, carried: float):
        middle = 1 + ((n - 1) / 2 + 4) / 7  # weeks from the middle of the history to that of the forecast, roughly
        mean = F.coalesce(F.col(f"level{n}"), F.lit(0.0)) * F.coalesce("share", F.lit(1.0)) * F.pow("growth", F.lit(carried * middle / 2))
        return F.greatest(F.lit(0.0), F.floor(mean + 1 / 3 - 0.02 / F.greatest(mean, F.lit(0.02)))).cast("double")

    choices = F.array(*[F.struct(F.lit(i).alias("candidate"), expected(*c).alias("orders")) for i, c in enumerate(CANDIDATES)])
    return grid.select("shop_id", "day", F.explode(choices).alias("f")).select("shop_id", "day", "f.*")


def shop_demand_forecast(sales_order: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected orders per shop for each of the seven days from ``cutoff``, from orders before it.

    Each candidate first forecasts the last three weeks from what was known before them. The one with the smallest sum of absolute
    errors makes the forecast.
    """
    history = sales_order.where(F.col("create_time") < moment(cutoff))
    shops = history.where(F.col("shop_id").isNotNull()).select("shop_id").distinct()
    days = shop_days(history, cutoff - dt.timedelta(days=7 * (WEEKS + 3)), cutoff)
    errors = None
    for back in (1, 2, 3):
        start = cutoff - dt.timedelta(days=7 * back)
        truth = days.withColumnRenamed("orders", "truth")
        tested = _forecasts(days, shops, start).join(truth, ["shop_id", "day"], "left").select(
            "candidate", F.abs(F.col("orders") - F.coalesce("truth", F.lit(0))).alias("error"))
        errors = tested if errors is None else errors.unionByName(tested)
    best = errors.groupBy("candidate").agg(F.sum("error").alias("error")).agg(F.min(F.struct("error", "candidate")).alias("best"))
    chosen = best.select(F.col("best.candidate").alias("candidate"))
    return _forecasts(days, shops, cutoff).join(F.broadcast(chosen), "candidate").select("shop_id", "day", "orders")


FULFILMENT_TIMES_SQL = """
WITH m AS (SELECT order_id, min(start_time) AS started, min(done_time) AS done FROM shop_order GROUP BY 1),
d AS (SELECT order_id, min(pick_time) AS picked, min(arrive_time) AS arrived FROM delivery GROUP BY 1),
o AS (SELECT o.shop_id, o.create_time AS placed, m.started, m.done, d.picked, d.arrived,
             coalesce(o.create_time <= started AND started <= done AND done <= picked AND picked <= arrived, false) AS ok
      FROM sales_order o LEFT JOIN m ON m.order_id = o.order_id LEFT JOIN d ON d.order_id = o.order_id),
s AS (SELECT *, datesub('second', placed, arrived) AS total FROM o),
p AS (SELECT shop_id, list_sort(list(total) FILTER (WHERE ok)) AS totals, count(*) AS orders,
             count(*) FILTER (WHERE ok) AS measured,
             avg(datesub('second', placed, started)) FILTER (WHERE ok) AS avg_wait,
             avg(datesub('second', started, done)) FILTER (WHERE ok) AS avg_prepare,
             avg(datesub('second', done, picked)) FILTER (WHERE ok) AS avg_pickup,
             avg(datesub('second', picked, arrived)) FILTER (WHERE ok) AS avg_ride
      FROM s GROUP BY 1)
SELECT p.shop_id, shop.city_name, shop.area_name, orders, measured, avg_wait, avg_prepare, avg_pickup, avg_ride,
       totals[(9 * measured + 9) // 10] AS p90_total
FROM p LEFT JOIN shop ON shop.id = p.shop_id
"""
