"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint); the root is the group's smallest node.

    In each round a node takes the smallest label among itself, its neighbours and its label's own
    label, so labels travel along chains in jumps. Labels only fall, so an unchanged sum ends the
    rounds. Every round is an aggregation and joins over a stored table; nothing is collected.
    """
    # Both directions come from one pass, as finding the links can be the costly part.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.where("a <> b").select(ways.alias("way")).select("way.*").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")),
                    "labels")
    total = lambda df: df.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
    before, now = None, total(labels)
    while now != before:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        hop = labels.join(near, "node").select("node", F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("further"))
        labels = stored(hop.join(jump, "root", "left").select("node", F.least("root", "further").alias("root")), "labels")
        before, now = now, total(labels)
    return labels
