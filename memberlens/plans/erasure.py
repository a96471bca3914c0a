"""Erasure requests: take members' personal data out of the stored tables and keep the sales figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans.storage import VersionedTable

#: Per table: the column that names the member, and the columns to empty in rows that stay. Without any, rows are removed.
PERSONAL = {
    "member": ("id", None),
    "member_addr": ("member_id", None),
    "sales_order": ("member_id", ("member_id",)),
    "coupon_claim": ("member_id", ("member_id",)),
    "coupon_order": ("member_id", ("member_id",)),
    "delivery": ("member_id", ("member_id", "member_addr_id")),
    "feedback": ("member_id", ("member_id", "feedback_content")),
    "behavior": ("member_id", ("member_id",)),
}
COUNTS = "table_name string, rows_before bigint, rows_removed bigint, rows_masked bigint"


def request_key(requests: DataFrame) -> str:
    """A name for a set of requested ids, whatever their order and however often each is listed."""
    ids = requests.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    row = ids.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64("member_id", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]).first()
    return "-".join(str(v or 0) for v in row)


def _erase(table: VersionedTable, name: str, ids: DataFrame, key: str) -> dict:
    """Commit a version of one table without the requested members; the commit record says for which requests, and counts."""
    current = table.current()
    if current and current.get("erased") == key:
        return current
    owner, emptied = PERSONAL[name]
    rows = table.read()
    flagged = rows.join(ids, rows[owner] == ids["requested"], "left")
    hit = F.col("requested").isNotNull()
    before, hits = flagged.agg(F.count(F.lit(1)), F.count_if(hit)).first()
    if emptied is None:
        kept = rows.join(ids, rows[owner] == ids["requested"], "left_anti")
    else:
        kept = flagged.select(*[F.when(~hit, F.col(c)).alias(c) if c in emptied else F.col(c) for c in rows.columns])
    return table.commit(kept, meta={"erased": key, "rows_before": before, "rows_removed": hits if emptied is None else 0,
                                    "rows_masked": hits if emptied else 0})


def erase_members(spark: SparkSession, requests: DataFrame, warehouse: str) -> DataFrame:
    """Remove or mask the members of ``requests`` (member_id) in the eight tables stored below ``warehouse``.

    Rows of the member and address tables go; elsewhere rows stay without member, complaint text and address. Each table
    is replaced at once, and its commit record names the requests. A run that was stopped can thus be repeated: it goes on with
    the tables that are left and reports all eight. Repeating finished requests changes nothing until a table is imported anew.
    """
    ids = requests.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("requested")).distinct()
    key = request_key(requests)
    report = []
    for name in PERSONAL:
        record = _erase(VersionedTable(spark, f"{warehouse.rstrip('/')}/{name}"), name, ids, key)
        report.append((name, record["rows_before"], record["rows_removed"], record["rows_masked"]))
    if found := tables_with(spark, ids, warehouse):
        raise RuntimeError(f"requested members are still in {', '.join(found)}")
    return spark.createDataFrame(report, COUNTS)


def tables_with(spark: SparkSession, ids: DataFrame, warehouse: str) -> list[str]:
    """The tables that still name a member of ``ids`` (requested)."""
    found = []
    for name, (owner, _) in PERSONAL.items():
        rows = VersionedTable(spark, f"{warehouse.rstrip('/')}/{name}").read()
        if not rows.join(ids, rows[owner] == ids["requested"], "left_semi").isEmpty():
            found.append(name)
    return found
