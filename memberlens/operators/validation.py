"""Source validation: each row checked against the codes and links of the shop database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unless(holds: Column) -> Column:
    """Whether a condition fails; one that a NULL leaves open fails too."""
    return ~F.coalesce(holds, F.lit(False))


def _broken(table: str, df: DataFrame, key: str, **rules: Column) -> DataFrame:
    """One row per row of ``df`` and rule it breaks."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
                     F.explode(names).alias("rule"))


def _linked(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with ``found``: whether ``column`` names a row of ``keys``, NULL if not."""
    known = keys.select(F.col(key).alias(column)).distinct().withColumn("found", F.lit(True))
    return df.join(known, column, "left")


def quarantine(src) -> DataFrame:
    """table_name, row_id and rule of every source row that breaks a code or link rule, once per rule."""
    is_in = lambda column, *codes: F.col(column).isin(*codes)
    items = _linked(src.order_item, "order_id", src.sales_order, "order_id").withColumnRenamed("found", "order_found")
    items = _linked(items, "commodity_id", src.commodity, "id")
    return reduce(DataFrame.unionByName, [
        _broken("member", src.member, "id", bad_sex=_unless(is_in("sex", "1", "2", "-1")),
                bad_channel=_unless(is_in("member_channel", 1, 2, 3, 4, 5))),
        _broken("sales_order", src.sales_order, "order_id", bad_status=_unless(is_in("order_status", 1, 2, 3)),
                bad_pay=_unless(F.col("pay_price") >= 0), no_member=F.col("member_id").isNull()),
        _broken("order_item", items, "id", no_order=F.col("order_found").isNull(), bad_goods=F.col("found").isNull()),
        _broken("coupon_claim", _linked(src.coupon_claim, "coupon_id", src.coupon, "id"), "id",
                bad_coupon=F.col("found").isNull(), bad_channel=_unless(is_in("coupon_channel", 1, 2))),
        _broken("delivery", src.delivery, "id", time_order=F.col("arrive_time") < F.col("pick_time")),
        _broken("feedback", src.feedback, "id", bad_type=_unless(is_in("feedback_type", 1, 2, 3, 4))),
    ])


BROKEN_RULES_SQL = """
SELECT 'member' AS table_name, id AS row_id, 'bad_sex' AS rule FROM member WHERE sex IS NULL OR sex NOT IN ('1', '2', '-1')
UNION ALL SELECT 'member', id, 'bad_channel' FROM member WHERE member_channel IS NULL OR member_channel NOT BETWEEN 1 AND 5
UNION ALL SELECT 'sales_order', order_id, 'bad_status' FROM sales_order WHERE order_status IS NULL OR order_status NOT IN (1, 2, 3)
UNION ALL SELECT 'sales_order', order_id, 'bad_pay' FROM sales_order WHERE pay_price IS NULL OR pay_price < 0
UNION ALL SELECT 'sales_order', order_id, 'no_member' FROM sales_order WHERE member_id IS NULL
UNION ALL SELECT 'order_item', id, 'no_order' FROM order_item i
  WHERE NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_item', id, 'bad_goods' FROM order_item i
  WHERE NOT EXISTS (SELECT 1 FROM commodity c WHERE c.id = i.commodity_id)
UNION ALL SELECT 'coupon_claim', id, 'bad_coupon' FROM coupon_claim i
  WHERE NOT EXISTS (SELECT 1 FROM coupon c WHERE c.id = i.coupon_id)
UNION ALL SELECT 'coupon_claim', id, 'bad_channel' FROM coupon_claim WHERE coupon_channel IS NULL OR coupon_channel NOT IN (1, 2)
UNION ALL SELECT 'delivery', id, 'time_order' FROM delivery WHERE arrive_time < pick_time
UNION ALL SELECT 'feedback', id, 'bad_type' FROM feedback WHERE feedback_type IS NULL OR feedback_type NOT BETWEEN 1 AND 4
"""
