"""Web archives: resolve "not modified" revisit records to the response that holds their content.

A revisit is matched with the latest earlier full response for the same canonical URL. The match holds
if the validators agree: the entity tag if both have one, else the modification date, else the payload
digest. The response's headers are then brought up to date with those of the revisit that a "304 Not
Modified" answer may change; headers that describe the stored content stay as they were.

A URL captured very often doesn't end up in one task: its records are cut into periods, each period is
searched on its own, and only the last response of each period is carried forward to later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers a "304 Not Modified" answer may change in the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
PERIOD_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment and trailing slash; host in lower case, query sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://(www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def validators_agree() -> Column:
    """Whether a revisit's validator equals its response's; false if they share none."""
    value = lambda headers, name: F.try_element_at(F.col(headers), F.lit(name))
    tag = lambda headers: F.regexp_replace(value(headers, "etag"), "^W/", "")
    return F.coalesce(tag("headers") == tag("stored_headers"),
                      value("headers", "last-modified") == value("stored_headers", "last-modified"),
                      F.col("digest") == F.col("stored.digest"), F.lit(False))


def merged_headers() -> Column:
    """The response's headers with those that the revisit may change."""
    changes = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored_headers", lambda name, _: ~F.array_contains(F.map_keys(changes), name))
    return F.map_concat(kept, changes)


def resolve_revisits(records: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One row per revisit record: the response it refers to, its merged headers, and the outcome.

    ``records``: record_id, kind (``response`` or ``revisit``), url, captured_at (timestamp), digest and
    headers (map with lower-case names). Responses at the same moment as a revisit don't count as earlier;
    of several at one moment, the one with the greatest record_id counts. The outcome is ``resolved``,
    ``changed`` (validators differ; nothing is merged) or ``no response``; records without URL or time
    have no response. Content isn't moved: refers_to names the record that holds it.
    """
    no_headers = F.create_map().cast("map<string,string>")
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    period = F.floor(F.col("time") / (period_seconds * 1_000_000))
    response = F.struct("time", "record_id", "digest", F.map_entries("headers").alias("entries"))
    found = (records.select("record_id", "kind", "captured_at", "digest", F.coalesce("headers", no_headers).alias("headers"),
                            canonical_url(F.col("url")).alias("canonical_url"), micros.alias("time"))
             .withColumn("period", period)
             .withColumn("response", F.when((F.col("kind") == "response") & F.col("time").isNotNull(), response)))

    placeable = F.col("canonical_url").isNotNull() & F.col("time").isNotNull()
    placed, unplaced = found.where(placeable), found.where(~placeable & (F.col("kind") == "revisit"))
    place = Window.partitionBy("canonical_url")
    carried = placed.groupBy("canonical_url", "period").agg(F.max("response").alias("last")).withColumn(
        "carried", F.max("last").over(place.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    in_period = Window.partitionBy("canonical_url", "period").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    matched = (placed.withColumn("near", F.max("response").over(in_period)).where("kind = 'revisit'")
               .join(carried, ["canonical_url", "period"], "left")
               .withColumn("stored", F.coalesce("near", "carried"))
               .unionByName(unplaced, allowMissingColumns=True)
               .withColumn("stored_headers", F.map_from_entries("stored.entries")))
    outcome = F.when(F.col("stored").isNull(), "no response").when(validators_agree(), "resolved").otherwise("changed")
    return matched.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at", F.col("stored.record_id").alias("refers_to"), "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers()).alias("headers"))
