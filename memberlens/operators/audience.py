"""Audience selection over the member profile: filters built from tags, pages and exports."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions import tags as tagfn
from memberlens.functions.text import words

DEFAULT_REQUEST = [("sex", "1", "match")]
DEFAULT_ALL_TAGS_REQUEST = [("channel", "2", "match"), ("orderCount", "2", "rangeGte"),
                            ("feedback", "4", "notMatch")]


def select_audience(profile: DataFrame, tags: Iterable = DEFAULT_REQUEST,
                    columns: tuple[str, ...] = ("member_id", "phone")) -> DataFrame:
    """Members passing some positive tag (or all, with none) and no notMatch tag.

    The positive clauses stay bare so that Parquet can skip row groups on them;
    only the exclusions are wrapped against NULL.
    """
    cond = tagfn.any_positive_no_excluded(tags, profile.schema)
    return profile.where(cond).select(*columns)


def audience_all_tags(profile: DataFrame, tags: Iterable = DEFAULT_ALL_TAGS_REQUEST,
                      columns: tuple[str, ...] = ("member_id", "phone")) -> DataFrame:
    """Members for whom every tag of the request holds."""
    return profile.where(tagfn.every_tag(tags, profile.schema)).select(*columns)


def audience_page(profile: DataFrame, tags: Iterable = DEFAULT_REQUEST, offset: int = 0,
                  size: int = 1000, after: tuple[int, int] | None = None) -> DataFrame:
    """One page of the audience, most positive tags matched first, then by member id.

    ``orderBy().offset().limit()`` plans as a top-k (TakeOrderedAndProject):
    each task keeps only its best ``offset + size`` rows. For deep pages, pass
    ``after`` = (matched, member_id) of the last row of the previous page
    instead of an offset: the page is then a filter plus a top-``size``, however
    far into the audience it is.
    """
    tags = list(tags)
    scored = profile.where(tagfn.any_positive_no_excluded(tags, profile.schema)).select(
        "member_id", "phone", tagfn.matched_count(tags, profile.schema).alias("matched"))
    if after is not None:
        last_matched, last_id = after
        scored = scored.where((F.col("matched") < last_matched)
                              | ((F.col("matched") == last_matched) & (F.col("member_id") > last_id)))
    page = scored.orderBy(F.desc("matched"), F.asc("member_id"))
    if offset:
        page = page.offset(offset)
    return page.limit(size)


def audience_lines(audience: DataFrame) -> DataFrame:
    """``[member_id,phone]`` per member, a missing phone written as ``null``."""
    return audience.select(F.concat(
        F.lit("["), F.col("member_id").cast("string"), F.lit(","),
        F.coalesce(F.col("phone"), F.lit("null")), F.lit("]")).alias("line"))


def text_audience(member: DataFrame, feedback: DataFrame, match_words: Iterable[str] = ("courier", "late"),
                  excluded_words: Iterable[str] = ()) -> DataFrame:
    """Members whose feedback shares a word with ``match_words`` and none with ``excluded_words``.

    Words are maximal runs of Unicode letters and digits, compared lower-cased.
    Feedback is reduced to one flag pair per member before it meets ``member``.
    """
    wanted = sorted({w.lower() for w in match_words})
    banned = sorted({w.lower() for w in excluded_words})
    toks = words(F.col("feedback_content"))
    wanted_arr = F.array(*[F.lit(w) for w in wanted]) if wanted else F.array().cast("array<string>")
    banned_arr = F.array(*[F.lit(w) for w in banned]) if banned else F.array().cast("array<string>")
    flags = (
        feedback.where(F.col("member_id").isNotNull() & F.col("feedback_content").isNotNull())
        .select("member_id", toks.alias("w"))
        .select("member_id",
                F.arrays_overlap("w", wanted_arr).alias("hit"),
                F.arrays_overlap("w", banned_arr).alias("ban"))
        .where(F.col("hit") | F.col("ban"))
        .groupBy("member_id")
        .agg(F.bool_or("hit").alias("hit"), F.bool_or("ban").alias("ban"))
        .where(F.col("hit") & ~F.col("ban"))
    )
    base = member.select(
        F.col("id").alias("member_id"),
        F.when(F.col("phone") == "null", F.lit(None).cast("string")).otherwise(F.col("phone")).alias("phone"))
    return base.join(flags.select("member_id"), "member_id", "left_semi")


def campaign_audiences(profile: DataFrame, requests: dict[str, list]) -> tuple[DataFrame, dict[str, str]]:
    """Evaluate many requests in one scan of the profile.

    Returns (campaign, member_id, phone) rows and the invalid requests with
    their errors. Each valid request becomes one conditional array element,
    so the profile is read once whatever the number of campaigns.
    """
    conditions, errors = [], {}
    for campaign, tags in sorted(requests.items()):
        try:
            cond = tagfn.any_positive_no_excluded(tags or [], profile.schema)
        except tagfn.TagError as exc:
            errors[campaign] = str(exc)
            continue
        conditions.append(F.when(cond, F.lit(campaign)))
    if not conditions:
        empty = profile.select(F.lit(None).cast("string").alias("campaign"), "member_id", "phone").limit(0)
        return empty, errors
    hits = F.filter(F.array(*conditions), lambda c: c.isNotNull())
    rows = profile.select(F.explode(hits).alias("campaign"), "member_id", "phone")
    return rows, errors


# The default requests stated in SQL over the profile (used to test the jobs).
def _over_profile(body: str) -> str:
    from memberlens.operators.profile import MEMBER_PROFILE_SQL
    return f"WITH p AS ({MEMBER_PROFILE_SQL}) {body}"


MALE_AUDIENCE_SQL = _over_profile("SELECT member_id, phone FROM p WHERE sex = '1'")
MALE_AUDIENCE_PAGE_SQL = _over_profile(
    "SELECT member_id, phone, 1 AS matched FROM p WHERE sex = '1' ORDER BY member_id LIMIT 1000")
MALE_AUDIENCE_LINES_SQL = _over_profile(
    "SELECT '[' || member_id || ',' || coalesce(phone, 'null') || ']' AS line FROM p WHERE sex = '1'")
ANDROID_REPEAT_NO_COMPLAINT_SQL = _over_profile(
    "SELECT member_id, phone FROM p WHERE channel = 2 AND order_count >= 2 "
    "AND NOT coalesce(feedback = 4, false)")
COURIER_LATE_TEXT_SQL = """
SELECT m.id AS member_id, nullif(m.phone, 'null') AS phone FROM member m
WHERE m.id IN (
  SELECT member_id FROM feedback
  WHERE member_id IS NOT NULL AND feedback_content IS NOT NULL
    AND len(list_intersect(regexp_extract_all(lower(feedback_content), '[\\pL\\pN]+'),
                           ['courier', 'late'])) > 0)
"""
