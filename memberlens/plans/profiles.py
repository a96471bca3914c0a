"""Jobs around the stored member profile: build and store it, snapshot it by day,
tag it, and select audiences from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import moment
from memberlens.operators import audience, quality, tagging
from memberlens.operators.profile import build_member_profile
from memberlens.plans.storage import VersionedTable, stored_once
from memberlens.schemas import PROFILE
from memberlens.session import table_path
from memberlens.sources.tables import Sources, input_fingerprint

PROFILE_TABLE = "member_profile"
PROFILE_INPUTS = ("member", "sales_order", "order_item", "coupon", "coupon_claim", "delivery", "feedback")


def store_member_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the profile from the sources and store it, replacing the previous version."""
    table = VersionedTable(spark, table_path(spark, PROFILE_TABLE))
    profile = build_member_profile(**Sources(spark, source_dir).profile_inputs())
    table.commit(profile, meta={"inputs": input_fingerprint(spark, source_dir, PROFILE_INPUTS)})
    return table.read(PROFILE)


def stored_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored profile, rebuilt first when it was built from other input files."""
    table = VersionedTable(spark, table_path(spark, PROFILE_TABLE))
    current = table.current()
    if current is None or current.get("inputs") != input_fingerprint(spark, source_dir, PROFILE_INPUTS):
        return store_member_profile(spark, source_dir)
    return table.read(PROFILE)


def known_by(sources: Sources, end: dt.date) -> dict[str, DataFrame]:
    """The profile inputs as known before ``end`` (exclusive).

    Members, orders, order lines and claims by create_time, deliveries by
    pick_time; rows with NULL times are left out. Coupons and feedback have no
    time and are used whole.
    """
    bound = moment(end)
    inputs = sources.profile_inputs()
    for name in ("member", "sales_order", "order_item", "coupon_claim"):
        inputs[name] = inputs[name].where(F.col("create_time") < bound)
    inputs["delivery"] = inputs["delivery"].where(F.col("pick_time") < bound)
    return inputs


def profile_as_of(sources: Sources, end: dt.date) -> DataFrame:
    return build_member_profile(**known_by(sources, end))


def member_tags(spark: SparkSession, source_dir: str, as_of: dt.date = tagging.DEFAULT_AS_OF) -> DataFrame:
    """Tag every member of the stored profile and store the tags, replacing the previous table."""
    tags = tagging.apply_tags(stored_profile(spark, source_dir), as_of)
    table = VersionedTable(spark, table_path(spark, "member_tags"))
    table.commit(tags, meta={"as_of": as_of.isoformat()})
    return table.read()


def tag_audience_sizes(spark: SparkSession, source_dir: str, as_of: dt.date = tagging.DEFAULT_AS_OF) -> DataFrame:
    """Members holding each catalogue tag, for the tag picker."""
    return tagging.tag_audience_sizes(stored_profile(spark, source_dir), as_of)


def tag_overlap(spark: SparkSession, source_dir: str, as_of: dt.date = tagging.DEFAULT_AS_OF) -> DataFrame:
    """Members holding both tags of each pair of catalogue tags."""
    return tagging.tag_overlap(stored_profile(spark, source_dir), as_of)


def profile_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill and variety of each column of the stored profile."""
    return quality.profile_quality_report(stored_profile(spark, source_dir))


def daily_tag_changes(spark: SparkSession, source_dir: str, day: dt.date = tagging.DEFAULT_AS_OF) -> DataFrame:
    """Tags gained or lost on ``day``: tags as of day d come from rows known before d.

    Each day's tags are stored before they are compared, so that no task holds the joins of two profiles.
    """
    src = Sources(spark, source_dir)
    prev = day - dt.timedelta(days=1)
    after = stored_once(tagging.tag_sets(profile_as_of(src, day), day), "tags-after")
    before = stored_once(tagging.tag_sets(profile_as_of(src, prev), prev), "tags-before")
    return tagging.tag_changes(before, after)


def daily_profile_snapshot(spark: SparkSession, source_dir: str,
                           snapshot_day: dt.date = tagging.DEFAULT_AS_OF) -> DataFrame:
    """Store the profile as it stood at the end of ``snapshot_day`` in that day's partition.

    Only the day's partition is replaced (dynamic partition overwrite), so
    earlier days stay as they were and a rerun for the day gives the same rows.
    """
    profile = profile_as_of(Sources(spark, source_dir), snapshot_day + dt.timedelta(days=1))
    snap = profile.select(F.lit(snapshot_day).alias("snapshot_day"), *profile.columns)
    path = table_path(spark, "member_profile_daily")
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_day").parquet(path))
    stored = spark.read.parquet(path).where(F.col("snapshot_day") == F.lit(snapshot_day))
    return stored.select("snapshot_day", *[F.col(f.name).cast(f.dataType) for f in PROFILE.fields])


def campaign_audiences(spark: SparkSession, source_dir: str, requests: dict[str, list]) -> tuple[DataFrame, DataFrame]:
    """Store every campaign's audience in one table partitioned by campaign.

    Returns the stored audiences and a (campaign, error) frame of the requests
    that were rejected; rejected requests produce no rows and don't stop the others.
    """
    profile = stored_profile(spark, source_dir)
    rows, errors = audience.campaign_audiences(profile, requests)
    table = VersionedTable(spark, table_path(spark, "campaign_audiences"))
    table.commit(rows, partition_by=["campaign"], meta={"rejected": errors})
    stored = table.read("member_id bigint, phone string, campaign string").select("campaign", "member_id", "phone")
    rejected = spark.createDataFrame(sorted(errors.items()), "campaign string, error string")
    return stored, rejected


def export_audience(spark: SparkSession, audience_rows: DataFrame, name: str = "audience_export") -> DataFrame:
    """Write ``[member_id,phone]`` lines as one UTF-8 text output, replacing the earlier export."""
    table = VersionedTable(spark, table_path(spark, name))
    lines = audience.audience_lines(audience_rows)
    record = table.commit_text(lines)
    return spark.read.text(f"{table.path}/{record['version_dir']}").withColumnRenamed("value", "line")
