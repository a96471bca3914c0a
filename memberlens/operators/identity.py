"""Member accounts of one person: connected groups of accounts sharing a phone or open id.

The accounts and their identifiers form a bipartite graph (account - phone,
account - open id); no account-to-account pairs are ever built, so a number
shared by a huge number of accounts costs one row per account, not a square.
Groups are found by minimum-label propagation: each identifier takes the
smallest label of its accounts, each account the smallest label of its
identifiers, until no label changes. Labels are account ids of the same group,
so each round also lets an account take its label's own label (pointer
jumping), which shortens long chains in a logarithmic number of rounds. The
steps are aggregations with map-side combining and equi-joins on unique keys
(hot identifiers or labels are split by adaptive skew-join handling); every
round's labels are checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir


def identity_links(member: DataFrame) -> DataFrame:
    """(member_id, node): a phone by its digits (11 or more) or a usable open id."""
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    phones = member.where(F.length(digits) >= 11).select(
        F.col("id").alias("member_id"), F.concat(F.lit("p:"), digits).alias("node"))
    oid = F.col("mp_open_id")
    opens = member.where(oid.isNotNull() & (oid != "") & (oid != "null")).select(
        F.col("id").alias("member_id"), F.concat(F.lit("o:"), oid).alias("node"))
    links = phones.unionByName(opens).distinct()
    shared = links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("node")
    return links.join(shared, "node", "left_semi")


def identity_groups(member: DataFrame) -> DataFrame:
    """member_id, group_id (smallest member id of the group), group_size; groups of 2 or more."""
    checkpoint_dir(member.sparkSession)
    links = identity_links(member).checkpoint()
    labels = links.select("member_id").distinct().withColumn("label", F.col("member_id")).checkpoint()
    moved = True
    while moved:
        node_label = links.join(labels, "member_id").groupBy("node").agg(F.min("label").alias("label"))
        hop = links.join(node_label, "node").groupBy("member_id").agg(F.min("label").alias("label"))
        parent = hop.select(F.col("member_id").alias("label"), F.col("label").alias("parent_label"))
        fresh = (hop.join(parent, "label", "left")
                 .select("member_id", F.least("label", F.coalesce("parent_label", "label")).alias("label"))
                 .checkpoint())
        moved = fresh.alias("f").join(labels.alias("l"), "member_id").where(
            F.col("f.label") < F.col("l.label")).limit(1).count() > 0
        labels = fresh
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        "member_id", F.col("label").alias("group_id"), "group_size")
