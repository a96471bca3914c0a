"""Audience jobs: each checks its request against the profile schema, then scans the stored profile."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from memberlens.functions import tags as tagfn
from memberlens.operators import allocation, audience
from memberlens.plans import profiles
from memberlens.schemas import PROFILE
from memberlens.sources.tables import Sources

# Campaign requests the batch job runs when none are given: a few typical
# campaigns and one request naming a column the profile lacks.
DEFAULT_CAMPAIGNS = {
    "male_members": [("sex", "1", "match")],
    "repeat_buyers_no_complaints": [("orderCount", "2", "rangeGte"), ("feedback", "4", "notMatch")],
    "coffee_fans": [("favGoods", "1", "match"), ("favGoods", "2", "match"), ("favGoods", "3", "match"),
                    ("favGoods", "4", "match")],
    "big_spenders": [("orderMoney", "100-100000", "rangeBoth")],
    "everyone": [],
    "misspelled_field": [("shoeSize", "42", "match")],
}


def select_audience(spark: SparkSession, source_dir: str,
                    tags: Iterable = audience.DEFAULT_REQUEST) -> DataFrame:
    """Ids and phones of members with any positive tag and no excluded tag."""
    tags = tagfn.validate(tags, PROFILE)
    return audience.select_audience(profiles.stored_profile(spark, source_dir), tags)


def audience_all_tags(spark: SparkSession, source_dir: str,
                      tags: Iterable = audience.DEFAULT_ALL_TAGS_REQUEST) -> DataFrame:
    """Ids and phones of members for whom every tag holds."""
    tags = tagfn.validate(tags, PROFILE)
    return audience.audience_all_tags(profiles.stored_profile(spark, source_dir), tags)


def audience_page(spark: SparkSession, source_dir: str, tags: Iterable = audience.DEFAULT_REQUEST,
                  offset: int = 0, size: int = 1000) -> DataFrame:
    """One page of an audience, best matching first."""
    tags = tagfn.validate(tags, PROFILE)
    return audience.audience_page(profiles.stored_profile(spark, source_dir), tags, offset, size)


def export_audience(spark: SparkSession, source_dir: str,
                    tags: Iterable = audience.DEFAULT_REQUEST) -> DataFrame:
    """Write the audience of a request as ``[member_id,phone]`` text lines; returns the lines written."""
    return profiles.export_audience(spark, select_audience(spark, source_dir, tags))


def batch_audiences(spark: SparkSession, source_dir: str, requests: dict | None = None) -> DataFrame:
    """Store the audiences of many campaigns from one profile scan; returns the stored rows."""
    stored, _ = profiles.campaign_audiences(spark, source_dir, DEFAULT_CAMPAIGNS if requests is None else requests)
    return stored


def campaign_allocation(spark: SparkSession, source_dir: str, campaigns: Iterable = allocation.DEFAULT_CAMPAIGNS) -> DataFrame:
    """Members divided among competing campaigns in order of priority, the best customers first."""
    campaigns = allocation.checked(campaigns, PROFILE)
    return allocation.allocate_members(profiles.stored_profile(spark, source_dir), campaigns)


def audience_text_match(spark: SparkSession, source_dir: str, match_words=("courier", "late"),
                        excluded_words=()) -> DataFrame:
    """Members whose feedback text shares a word with the query and none with the excluded words."""
    src = Sources(spark, source_dir)
    return audience.text_audience(src.member, src.feedback, match_words, excluded_words)


def _default_campaigns_sql() -> str:
    from memberlens.operators.profile import MEMBER_PROFILE_SQL
    return f"""
WITH p AS ({MEMBER_PROFILE_SQL})
SELECT 'male_members' AS campaign, member_id, phone FROM p WHERE sex = '1'
UNION ALL
SELECT 'repeat_buyers_no_complaints', member_id, phone FROM p
WHERE order_count >= 2 AND NOT coalesce(feedback = 4, false)
UNION ALL
SELECT 'coffee_fans', member_id, phone FROM p WHERE list_has_any(fav_goods, [1, 2, 3, 4])
UNION ALL
SELECT 'big_spenders', member_id, phone FROM p WHERE order_money BETWEEN 100 AND 100000
UNION ALL
SELECT 'everyone', member_id, phone FROM p
"""


# The audiences of the default campaigns (the misspelled one is rejected), stated in SQL.
DEFAULT_CAMPAIGNS_SQL = _default_campaigns_sql()
