"""The tag catalogue: 77 named tags in 16 groups, evaluated over the member profile.

The catalogue is expressed as ordinary tag clauses (see ``functions.tags``), so a
catalogue tag and the same clause in an audience request always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.tags import Tag, match_column

DEFAULT_AS_OF = dt.date(2026, 11, 30)

# Money bands of the top-up and spend groups, both ends included.
MONEY_BANDS = [(10, 50), (50, 100), (100, 200), (200, 500), (500, 1000)]
# Goods of each category group, by commodity id.
GOODS_GROUPS = [("coffee", range(1, 5)), ("juice", range(5, 10)), ("snacks", range(10, 15)),
                ("merchandise", range(15, 20))]
# Slow-delivery thresholds in seconds.
SLOW_SECONDS = [900, 1800, 2700, 3600]
# Coupon validity in days; expiry tags look at claims this many days plus n back.
VALID_DAYS = 8


def catalogue(as_of: dt.date = DEFAULT_AS_OF) -> list[tuple[str, str, Tag]]:
    """(tag_group, tag, clause) for all 77 tags, with dates relative to ``as_of``."""
    def day(n: int) -> str:
        return (as_of - dt.timedelta(days=n)).isoformat()

    out: list[tuple[str, str, Tag]] = []
    out += [("sex", v, Tag("sex", v, "match")) for v in ("1", "2", "-1")]
    out += [("channel", str(v), Tag("channel", str(v), "match")) for v in range(1, 6)]
    out += [
        ("engagement", "registered", Tag("reg_time", None, "exists")),
        ("engagement", "incomplete", Tag("address", "-1", "match")),
        ("engagement", "claimed", Tag("free_coupon_time", None, "exists")),
        ("engagement", "ordered", Tag("order_count", "1", "match")),
        ("engagement", "repeat", Tag("order_count", "2", "rangeGte")),
        ("following", "follows", Tag("sub_open_id", None, "exists")),
        ("following", "not_following", Tag("sub_open_id", "null", "match")),
    ]
    out += [("reg_recent", str(n), Tag("reg_time", day(n), "rangeGte")) for n in range(1, 8)]
    out += [("order_recent", str(n), Tag("order_time", day(n), "rangeGte")) for n in range(1, 8)]
    out += [("free_expiry", str(n), Tag("free_coupon_time", day(VALID_DAYS + n), "match")) for n in range(1, 8)]
    out += [("coupon_expiry", str(n), Tag("coupon_times", day(VALID_DAYS + n), "match")) for n in (1, 3, 5, 7)]
    out += [("topup", f"{lo}-{hi}", Tag("charge_money", (lo, hi), "rangeBoth")) for lo, hi in MONEY_BANDS]
    out += [("spend", f"{lo}-{hi}", Tag("order_money", (lo, hi), "rangeBoth")) for lo, hi in MONEY_BANDS]
    for group, ids in GOODS_GROUPS:
        out += [(group, str(i), Tag("fav_goods", str(i), "match")) for i in ids]
    out += [("slow_delivery", str(s), Tag("over_time", str(s), "rangeGte")) for s in SLOW_SECONDS]
    out += [("feedback", str(v), Tag("feedback", str(v), "match")) for v in range(1, 5)]
    return out


def _held(profile: DataFrame, as_of: dt.date):
    """(group, tag, Column that is true when the member holds the tag)."""
    return [(g, t, F.coalesce(match_column(tag, profile.schema), F.lit(False)))
            for g, t, tag in catalogue(as_of)]


def apply_tags(profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per member and tag held: member_id, tag_group, tag. One pass over the profile."""
    held = [F.when(c, F.struct(F.lit(g).alias("tag_group"), F.lit(t).alias("tag"))) for g, t, c in _held(profile, as_of)]
    return profile.select(
        "member_id", F.explode(F.filter(F.array(*held), lambda x: x.isNotNull())).alias("t")
    ).select("member_id", "t.tag_group", "t.tag")


def tag_audience_sizes(profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members holding each of the 77 tags and their share of all members.

    One aggregation with a conditional count per tag, so the profile is scanned
    once and nothing but 78 counters is shuffled; the counters are then unpivoted.
    """
    held = _held(profile, as_of)
    counts = profile.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(c).alias(f"t{i}") for i, (_, _, c) in enumerate(held)])
    entries = ", ".join(f"{i}, t{i}" for i in range(len(held)))
    long = counts.select("total", F.expr(f"stack({len(held)}, {entries}) AS (idx, members)"))
    names = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(t).alias("t")) for g, t, _ in held])
    return long.select(
        F.element_at(names, F.col("idx") + 1)["g"].alias("tag_group"),
        F.element_at(names, F.col("idx") + 1)["t"].alias("tag"),
        F.col("members").cast("bigint").alias("members"),
        F.try_divide(F.col("members") * 100.0, F.col("total")).cast("double").alias("share_pct"),
    )


def tag_overlap(profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members holding both tags of each pair of catalogue tags.

    Members are first counted per distinct *set* of tags they hold; pairs are
    only expanded from those distinct sets, weighted by their counts. The number
    of distinct sets is bounded by the catalogue, not by the number of members,
    so no per-member pair rows are ever shuffled.
    """
    held = _held(profile, as_of)
    names = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(t).alias("t")) for g, t, _ in held])
    idx = F.filter(F.array(*[F.when(c, F.lit(i)) for i, (_, _, c) in enumerate(held)]), lambda x: x.isNotNull())
    combos = profile.select(idx.alias("held")).where(F.size("held") >= 2).groupBy("held").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = (
        combos.select("n", F.posexplode("held").alias("pa", "a"), "held")
        .select("n", "a", F.explode(F.slice("held", F.col("pa") + 2, F.lit(len(held)))).alias("b"))
        .select("n",
                F.element_at(names, F.col("a") + 1).alias("x"),
                F.element_at(names, F.col("b") + 1).alias("y"))
    )
    ordered = pairs.select(
        "n",
        F.when(F.struct("x.g", "x.t") <= F.struct("y.g", "y.t"), F.col("x")).otherwise(F.col("y")).alias("lo"),
        F.when(F.struct("x.g", "x.t") <= F.struct("y.g", "y.t"), F.col("y")).otherwise(F.col("x")).alias("hi"),
    )
    return ordered.groupBy(
        F.col("lo.g").alias("tag_group_a"), F.col("lo.t").alias("tag_a"),
        F.col("hi.g").alias("tag_group_b"), F.col("hi.t").alias("tag_b"),
    ).agg(F.sum("n").cast("bigint").alias("members"))


def tag_sets(profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per profile row: member_id and ``held``, the places in the catalogue of all tags the member holds."""
    held = [F.when(c, F.lit(i)) for i, (_, _, c) in enumerate(_held(profile, as_of))]
    return profile.select("member_id", F.filter(F.array(*held), lambda x: x.isNotNull()).alias("held"))


def tag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tags gained ('added') or lost ('removed') between two days, each given by its :func:`tag_sets`.

    Both sides are marked +1/-1 and summed. Members whose tags are all the same on both days cancel out as
    whole sets, so only the tags of the others become rows, to be summed per (member, tag).
    """
    both = after.select("member_id", "held", F.lit(1).alias("d")).unionByName(
        before.select("member_id", "held", F.lit(-1).alias("d")))
    changed = both.groupBy("member_id", "held").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    names = F.array(*[F.struct(F.lit(g).alias("tag_group"), F.lit(t).alias("tag")) for g, t, _ in catalogue()])
    return (
        changed.select("member_id", "d", F.explode("held").alias("at"))
        .groupBy("member_id", "at").agg(F.sum("d").alias("d"))
        .where(F.col("d") != 0)
        .select("member_id", F.get(names, F.col("at")).alias("t"), F.when(F.col("d") > 0, "added").otherwise("removed").alias("change"))
        .select("member_id", "t.tag_group", "t.tag", "change")
    )


def _over_profile(body: str) -> str:
    from memberlens.operators.profile import MEMBER_PROFILE_SQL
    return f"WITH p AS ({MEMBER_PROFILE_SQL}), {body}"


# The catalogue stated in SQL over the profile as of 2026-11-30 (used to test the jobs).
_MEMBER_TAGS_CTE = """
n7 AS (SELECT CAST(range AS INTEGER) AS n FROM range(1, 8)),
bands AS (SELECT * FROM (VALUES (10, 50), (50, 100), (100, 200), (200, 500), (500, 1000)) v(lo, hi)),
goods AS (SELECT CAST(range AS BIGINT) AS g,
                 CASE WHEN range <= 4 THEN 'coffee' WHEN range <= 9 THEN 'juice'
                      WHEN range <= 14 THEN 'snacks' ELSE 'merchandise' END AS grp FROM range(1, 20)),
t AS (
  SELECT member_id, 'sex' AS tag_group, sex AS tag FROM p WHERE sex IN ('1', '2', '-1')
  UNION ALL SELECT member_id, 'channel', CAST(channel AS VARCHAR) FROM p WHERE channel BETWEEN 1 AND 5
  UNION ALL SELECT member_id, 'engagement', 'registered' FROM p WHERE reg_time IS NOT NULL
  UNION ALL SELECT member_id, 'engagement', 'incomplete' FROM p WHERE address = -1
  UNION ALL SELECT member_id, 'engagement', 'claimed' FROM p WHERE free_coupon_time IS NOT NULL
  UNION ALL SELECT member_id, 'engagement', 'ordered' FROM p WHERE order_count = 1
  UNION ALL SELECT member_id, 'engagement', 'repeat' FROM p WHERE order_count >= 2
  UNION ALL SELECT member_id, 'following', 'follows' FROM p WHERE sub_open_id IS NOT NULL
  UNION ALL SELECT member_id, 'following', 'not_following' FROM p WHERE sub_open_id IS NULL
  UNION ALL SELECT member_id, 'reg_recent', CAST(n AS VARCHAR) FROM p, n7 WHERE reg_time >= DATE '2026-11-30' - n
  UNION ALL SELECT member_id, 'order_recent', CAST(n AS VARCHAR) FROM p, n7 WHERE order_time >= DATE '2026-11-30' - n
  UNION ALL SELECT member_id, 'free_expiry', CAST(n AS VARCHAR) FROM p, n7
            WHERE free_coupon_time = DATE '2026-11-30' - (8 + n)
  UNION ALL SELECT member_id, 'coupon_expiry', CAST(n AS VARCHAR) FROM p, n7
            WHERE n IN (1, 3, 5, 7) AND list_contains(coupon_times, DATE '2026-11-30' - (8 + n))
  UNION ALL SELECT member_id, 'topup', lo || '-' || hi FROM p, bands WHERE charge_money BETWEEN lo AND hi
  UNION ALL SELECT member_id, 'spend', lo || '-' || hi FROM p, bands WHERE order_money BETWEEN lo AND hi
  UNION ALL SELECT member_id, grp, CAST(g AS VARCHAR) FROM p, goods WHERE list_contains(fav_goods, g)
  UNION ALL SELECT member_id, 'slow_delivery', CAST(s AS VARCHAR) FROM p,
            (VALUES (900), (1800), (2700), (3600)) v(s) WHERE over_time >= s
  UNION ALL SELECT member_id, 'feedback', CAST(feedback AS VARCHAR) FROM p WHERE feedback BETWEEN 1 AND 4)
"""

MEMBER_TAGS_SQL = _over_profile(_MEMBER_TAGS_CTE + "SELECT member_id, tag_group, tag FROM t")

TAG_AUDIENCE_SIZES_SQL = _over_profile(_MEMBER_TAGS_CTE + """,
cat AS (
  SELECT 'sex' AS tag_group, unnest(['1', '2', '-1']) AS tag
  UNION ALL SELECT 'channel', unnest(['1', '2', '3', '4', '5'])
  UNION ALL SELECT 'engagement', unnest(['registered', 'incomplete', 'claimed', 'ordered', 'repeat'])
  UNION ALL SELECT 'following', unnest(['follows', 'not_following'])
  UNION ALL SELECT 'reg_recent', CAST(n AS VARCHAR) FROM n7
  UNION ALL SELECT 'order_recent', CAST(n AS VARCHAR) FROM n7
  UNION ALL SELECT 'free_expiry', CAST(n AS VARCHAR) FROM n7
  UNION ALL SELECT 'coupon_expiry', unnest(['1', '3', '5', '7'])
  UNION ALL SELECT 'topup', lo || '-' || hi FROM bands
  UNION ALL SELECT 'spend', lo || '-' || hi FROM bands
  UNION ALL SELECT grp, CAST(g AS VARCHAR) FROM goods
  UNION ALL SELECT 'slow_delivery', unnest(['900', '1800', '2700', '3600'])
  UNION ALL SELECT 'feedback', unnest(['1', '2', '3', '4']))
SELECT c.tag_group, c.tag, count(DISTINCT t.member_id) AS members,
       100.0 * count(DISTINCT t.member_id) / (SELECT count(*) FROM p) AS share_pct
FROM cat c LEFT JOIN t ON t.tag_group = c.tag_group AND t.tag = c.tag
GROUP BY 1, 2
""")

TAG_OVERLAP_SQL = _over_profile(_MEMBER_TAGS_CTE + """
SELECT x.tag_group AS tag_group_a, x.tag AS tag_a, y.tag_group AS tag_group_b, y.tag AS tag_b,
       count(*) AS members
FROM t x JOIN t y ON x.member_id = y.member_id
  AND (x.tag_group < y.tag_group OR (x.tag_group = y.tag_group AND x.tag < y.tag))
GROUP BY 1, 2, 3, 4
""")


def _tag_changes_sql() -> str:
    from memberlens.operators.profile import known_before_sql
    after = known_before_sql("2026-11-30", MEMBER_TAGS_SQL)
    before = known_before_sql("2026-11-29", MEMBER_TAGS_SQL.replace("DATE '2026-11-30'", "DATE '2026-11-29'"))
    return f"""
WITH a AS ({after}), b AS ({before})
SELECT member_id, tag_group, tag, 'added' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT member_id, tag_group, tag, 'removed' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


# Tags gained and lost on 2026-11-30, stated in SQL (used to test the job).
TAG_CHANGES_SQL = _tag_changes_sql()
