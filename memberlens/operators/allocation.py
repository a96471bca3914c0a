"""Competing campaigns: who gets which, when each member may get one and each campaign has a size limit."""

from __future__ import annotations

from typing import Iterable, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.functions import tags as tagfn
from memberlens.operators.profile import MEMBER_PROFILE_SQL
from memberlens.session import checkpoint_dir


class Campaign(NamedTuple):
    """A campaign's tags, as for an audience, and the share of all members that it may reach."""

    name: str
    tags: list
    percent: int


DEFAULT_CAMPAIGNS = (
    Campaign("big_spender", [("order_money", "100", "rangeGte")], 10),
    Campaign("coffee", [("fav_goods", "1", "match")], 10),
    Campaign("welcome", [("reg_time", "2026-11-01", "rangeGte")], 10),
)


def checked(campaigns: Iterable, schema) -> list[Campaign]:
    """The campaigns, if their names differ, their limits are whole percentages and their tags fit ``schema``."""
    campaigns = [Campaign(*c) for c in campaigns]
    if len({c.name for c in campaigns}) < len(campaigns):
        raise ValueError("two campaigns have the same name")
    for c in campaigns:
        if not isinstance(c.percent, int) or not 0 <= c.percent <= 100:
            raise ValueError(f"campaign {c.name!r}: {c.percent!r} is not a whole percentage")
        tagfn.validate(c.tags, schema)
    return campaigns


def allocate_members(profile: DataFrame, campaigns: Iterable = DEFAULT_CAMPAIGNS) -> DataFrame:
    """One row per member taken: campaign, position in it, member_id and phone.

    Campaigns choose in the given order, each the members with the highest order_money first (NULL last, then by id).
    Members are sorted once, over many tasks. A campaign then numbers those it may take by slices of that order, each
    slice adding the number of members in slices before it, so no task sees a whole audience.
    """
    campaigns = checked(campaigns, profile.schema)
    checkpoint_dir(profile.sparkSession)
    members = profile.count()
    wanted = F.array(*[F.coalesce(tagfn.any_positive_no_excluded(c.tags, profile.schema), F.lit(False)) for c in campaigns])
    best_first = [F.desc_nulls_last("order_money"), F.asc("member_id")]
    left = profile.select("member_id", "phone", "order_money", wanted.alias("wanted")).where(
        F.exists("wanted", lambda w: w)).repartitionByRange(*best_first).sortWithinPartitions(*best_first).select(
        "member_id", "phone", "wanted", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("place"),
        F.lit(None).cast("string").alias("campaign"), F.lit(None).cast("bigint").alias("position")).checkpoint()
    so_far = Window.partitionBy("slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    for i, campaign in enumerate(campaigns):
        free = F.col("wanted")[i] & F.col("campaign").isNull()
        slices = left.groupBy("slice").agg(F.count_if(free).alias("n")).select(
            "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        number = F.col("before") + F.count_if(free).over(so_far)
        numbered = left.join(F.broadcast(slices), "slice").withColumn("number", F.when(free, number))  # a row per partition
        taken = F.col("number") <= members * campaign.percent // 100
        left = numbered.select("member_id", "phone", "wanted", "slice", "place",
                               F.when(taken, F.lit(campaign.name)).otherwise(F.col("campaign")).alias("campaign"),
                               F.when(taken, F.col("number")).otherwise(F.col("position")).alias("position")).checkpoint()
    return left.where("campaign is not null").select("campaign", "position", "member_id", "phone")


# The members taken by the default campaigns, stated in SQL.
CAMPAIGN_ALLOCATION_SQL = f"""
WITH p AS MATERIALIZED ({MEMBER_PROFILE_SQL}), l AS (SELECT count(*) // 10 AS most FROM p),
a AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY order_money DESC NULLS LAST, member_id) AS position FROM p
      WHERE order_money >= 100 QUALIFY position <= (SELECT most FROM l)),
b AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY order_money DESC NULLS LAST, member_id) AS position
      FROM p ANTI JOIN a USING (member_id) WHERE list_contains(fav_goods, 1) QUALIFY position <= (SELECT most FROM l)),
c AS (SELECT *, row_number() OVER (ORDER BY order_money DESC NULLS LAST, member_id) AS position
      FROM p ANTI JOIN a USING (member_id) ANTI JOIN b USING (member_id)
      WHERE reg_time >= DATE '2026-11-01' QUALIFY position <= (SELECT most FROM l))
SELECT 'big_spender' AS campaign, position, member_id, phone FROM a
UNION ALL SELECT 'coffee', position, member_id, phone FROM b UNION ALL SELECT 'welcome', position, member_id, phone FROM c
"""
