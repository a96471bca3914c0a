"""The member profile kept current while member and fact rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from memberlens.operators.profile import build_member_profile
from memberlens.plans.storage import stored_once
from memberlens.schemas import PROFILE, SOURCE_TABLES
from memberlens.sources.tables import read_source
from memberlens.streaming.common import BucketedTable, StreamJob, read_stream, run_available

STREAMED = ("member", "sales_order", "order_item", "coupon_claim", "delivery", "feedback")
ORDER_INDEX = StructType([StructField("order_id", LongType()), StructField("member_id", LongType())])

# How each landed table is keyed and bucketed: facts by their member, lines by their order,
# so the rows of a set of members (or orders) are found by reading their buckets only.
LANDING = {
    "member": (["id"], ["id"]),
    "sales_order": (["order_id"], ["member_id"]),
    "order_item": (["id"], ["order_id"]),
    "coupon_claim": (["id"], ["member_id"]),
    "delivery": (["id"], ["member_id"]),
    "feedback": (["id"], ["member_id"]),
}


def stream_profile_refresh(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                           buckets: int = 64) -> DataFrame:
    """Keep the stored profile equal to the profile over every row that has arrived.

    The six fact streams are unioned into one stream, each row carried in the
    struct column of its table, so one micro-batch sees rows of any tables in
    any interleaving. Each batch lands its rows in tables bucketed by member
    (lines by order, plus an order-to-member index bucketed by order), finds
    the members it touches, reads only those members' buckets of the landed
    rows, rebuilds their profiles and rewrites only their buckets of the
    stored profile. Until a profile is stored, every member is new, so all landed
    rows are used and none are looked up. A line or delivery that comes before its order, or a fact
    before its member, is picked up when the missing row arrives. Landing and
    profile updates are keyed upserts, so a replayed batch changes nothing.
    """
    job = StreamJob(spark, "profile_refresh", source_dir)
    landed = {name: BucketedTable(spark, f"{job.root}/landed/{name}", keys, buckets, bucket_by)
              for name, (keys, bucket_by) in LANDING.items()}
    order_index = BucketedTable(spark, f"{job.root}/landed/order_index", ["order_id"], buckets)
    profile = BucketedTable(spark, f"{job.root}/profile", ["member_id"], buckets)
    coupon = read_source(spark, source_dir, "coupon")

    parts = []
    for name in STREAMED:
        s = read_stream(spark, source_dir, name, max_files_per_trigger)
        cols = [F.lit(name).alias("source")]
        for other in STREAMED:
            value = F.struct(*[F.col(f.name) for f in SOURCE_TABLES[other].fields]) if other == name else \
                F.lit(None).cast(SOURCE_TABLES[other])
            cols.append(value.alias(other))
        parts.append(s.select(*cols))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)

    def profiles_of_touched_members(changed: dict[str, DataFrame]) -> DataFrame:
        line_orders = changed["order_item"].select("order_id").distinct()
        touched = (changed["member"].select(F.col("id").alias("member_id"))
                   .unionByName(changed["sales_order"].select("member_id"))
                   .unionByName(changed["coupon_claim"].select("member_id"))
                   .unionByName(changed["delivery"].select("member_id"))
                   .unionByName(changed["feedback"].select("member_id"))
                   .unionByName(order_index.rows_matching(line_orders, ORDER_INDEX).select("member_id"))
                   .where(F.col("member_id").isNotNull()).distinct()).persist()

        scoped = {
            "member": landed["member"].rows_matching(touched.select(F.col("member_id").alias("id")),
                                                     SOURCE_TABLES["member"]),
            "coupon": coupon,
        }
        # Stored, the facts are found once, and apart from the joins of the profile.
        for name in ("sales_order", "coupon_claim", "delivery", "feedback"):
            scoped[name] = stored_once(landed[name].rows_matching(touched, SOURCE_TABLES[name]), f"touched-{name}")
        scoped["order_item"] = landed["order_item"].rows_matching(
            scoped["sales_order"].select("order_id"), SOURCE_TABLES["order_item"])
        profiles = stored_once(build_member_profile(**scoped), "touched-profiles")
        touched.unpersist()
        return profiles

    def profiles_of_all_members() -> DataFrame:
        arrived = {name: landed[name].rows_matching(None, SOURCE_TABLES[name]) for name in STREAMED}
        return stored_once(build_member_profile(coupon=coupon, **arrived), "first-profiles")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = {name: batch.where(F.col("source") == name).select(f"{name}.*") for name in STREAMED}
        for name in STREAMED:
            landed[name].upsert(changed[name], SOURCE_TABLES[name])
        order_index.upsert(changed["sales_order"].select("order_id", "member_id"), ORDER_INDEX)

        # Stored, the profiles are built apart from the sorts of the upsert.
        profile.upsert(profiles_of_touched_members(changed) if profile.exists() else profiles_of_all_members(), PROFILE)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(apply), job.checkpoint)
    if not profile.exists():
        return spark.createDataFrame([], PROFILE)
    return profile.read(PROFILE)
