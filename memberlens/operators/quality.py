"""Checks on built tables: how filled and how varied each profile column is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_quality_report(profile: DataFrame, key: str = "member_id") -> DataFrame:
    """Per column: rows, filled rows (an empty array is not filled), fill percentage and
    distinct non-NULL values (arrays compared whole, empty ones included).

    The profile is unpivoted to (column, value-as-text) once and reduced in a
    single aggregation with one distinct count per column.
    """
    cols = [f for f in profile.schema.fields if f.name != key]
    entries = []
    for f in cols:
        c = F.col(f.name)
        filled = F.size(c) > 0 if isinstance(f.dataType, T.ArrayType) else c.isNotNull()
        text = F.to_json(c) if isinstance(f.dataType, T.ArrayType) else c.cast("string")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("v"),
                                F.coalesce(filled, F.lit(False)).alias("filled")))
    long = profile.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("filled").alias("filled"),
        F.count_distinct("v").alias("distinct_values"))
    names = profile.sparkSession.createDataFrame([(f.name,) for f in cols], "column_name string")
    out = names.join(out, "column_name", "left").fillna(0, ["members", "filled", "distinct_values"])
    return out.select("column_name", "members", "filled",
                      F.try_divide(F.col("filled") * 100.0, F.col("members")).cast("double").alias("fill_pct"),
                      "distinct_values")


def _quality_sql() -> str:
    from memberlens.operators.profile import MEMBER_PROFILE_SQL
    scalars = ["phone", "sex", "channel", "sub_open_id", "address", "reg_time", "order_count", "order_time",
               "order_money", "free_coupon_time", "charge_money", "over_time", "feedback"]
    parts = [f"SELECT '{c}' AS column_name, count(*) AS members, count({c}) AS filled, "
             f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count({c}) / count(*) END AS fill_pct, "
             f"count(DISTINCT {c}) AS distinct_values FROM p" for c in scalars]
    parts += [f"SELECT '{c}', count(*), count(*) FILTER (WHERE len({c}) > 0), "
              f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE len({c}) > 0) / count(*) END, "
              f"count(DISTINCT {c}) FROM p" for c in ("fav_goods", "coupon_times")]
    return f"WITH p AS ({MEMBER_PROFILE_SQL}) " + "\nUNION ALL\n".join(parts)


# Fill and variety of every profile column, stated in SQL (used to test the job).
PROFILE_QUALITY_SQL = _quality_sql()
