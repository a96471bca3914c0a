"""Streaming jobs give the batch result whatever the batching, and across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.operators.profile import build_member_profile
from memberlens.sources.tables import Sources, read_source
from memberlens.streaming.profile import stream_profile_refresh
from tests.oracle import normalized

PIECES = 4


def arrival_order(name, df):
    if name == "search_log":
        return ["log_day"]
    if name == "behavior":
        return ["received_at", "event_id"]
    if name == "sales_order":
        return [F.col("update_time").asc_nulls_first(), "order_id"]
    return [df.columns[0]]


def split_source(spark, source_dir, names, target, pieces=PIECES, first=None, start=1):
    """Write each table as ``pieces`` files in arrival order, pieces ``start`` to ``first`` only."""
    for name in names:
        df = read_source(spark, source_dir, name)
        numbered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*arrival_order(name, df))))
        for k in range(start, (first or pieces) + 1):
            numbered.where(F.col("_piece") == k).drop("_piece").coalesce(1).write.mode("overwrite").parquet(
                f"{target}/{name}.parquet/piece={k:03d}")
    return target


@pytest.fixture()
def fresh_dir():
    return tempfile.mkdtemp(prefix="stream-src-")


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def emit_brute_force(rows):
    """Per event in arrival order: emit unless the last emitted copy is at most 24 hours older."""
    import datetime as dt
    last, out = {}, []
    for r in sorted(rows, key=lambda r: (r.received_at, r.event_id)):
        prev = last.get(r.event_id)
        if prev is None or r.received_at > prev + dt.timedelta(hours=24):
            out.append(r)
            last[r.event_id] = r.received_at
    return out


def test_profile_refresh_with_facts_before_their_members(spark, odd, fresh_dir):
    names = ["member", "sales_order", "order_item", "coupon_claim", "delivery", "feedback"]
    # Arrival order reversed for members and orders, so facts arrive first.
    for name in names:
        df = read_source(spark, odd, name)
        key = df.columns[0]
        w = Window.orderBy(
            F.col(key).desc() if name in ("member", "sales_order") else F.col(key))
        numbered = df.withColumn("_piece", F.ntile(3).over(w))
        for k in (1, 2, 3):
            numbered.where(F.col("_piece") == k).drop("_piece").write.mode("overwrite").parquet(
                f"{fresh_dir}/{name}.parquet/piece={k}")
    read_source(spark, odd, "coupon").write.parquet(f"{fresh_dir}/coupon.parquet")
    got = stream_profile_refresh(spark, fresh_dir, max_files_per_trigger=1)
    same(got, build_member_profile(**Sources(spark, odd).profile_inputs()))


def test_profile_refresh_survives_a_restart(spark, odd, fresh_dir):
    names = ["member", "sales_order", "order_item", "coupon_claim", "delivery", "feedback"]
    read_source(spark, odd, "coupon").write.parquet(f"{fresh_dir}/coupon.parquet")
    split_source(spark, odd, names, fresh_dir, pieces=3, first=1)
    stream_profile_refresh(spark, fresh_dir, max_files_per_trigger=1)
    split_source(spark, odd, names, fresh_dir, pieces=3, start=2)
    got = stream_profile_refresh(spark, fresh_dir, max_files_per_trigger=1)
    same(got, build_member_profile(**Sources(spark, odd).profile_inputs()))
