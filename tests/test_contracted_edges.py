"""Edge cases of single jobs, on rows made up for the tests."""

import datetime as dt

import pytest

from memberlens.functions.dates import normalize_dates
from memberlens.functions.tags import TagError, any_positive_no_excluded
from memberlens.operators import marketing, trends
from memberlens.operators.quality import profile_quality_report
from memberlens.plans import audiences, profiles, reports
from memberlens.schemas import PROFILE
from memberlens.sources.warehouse import import_snapshot


@pytest.mark.parametrize("job", [
    reports.coupon_reminders, reports.coupon_expiry_buckets, reports.growth_series, reports.wow_daily_counts,
    reports.week_over_week, reports.rfm_segments])
def test_periods_do_not_depend_on_the_session_time_zone(spark, sf001, job):
    rows = []
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows.append(sorted(map(str, job(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1] == rows[2]


def test_daily_counts_leave_out_empty_days_and_weeks_fill_them(spark):
    at = lambda *days: spark.createDataFrame([(dt.datetime(2026, 11, d, 12),) for d in days], "create_time timestamp_ntz")
    daily = trends.daily_counts(at(29, 29, 30), at(22), dt.date(2026, 11, 30))
    assert sorted(map(tuple, daily.collect())) == [(dt.date(2026, 11, 22), 0, 1), (dt.date(2026, 11, 29), 2, 0)]
    weeks = {(r.metric, r.days_ago): (r.this_week, r.last_week) for r in trends.week_over_week(daily).collect()}
    assert len(weeks) == 14 and weeks["registrations", 1] == (2, 0) and weeks["orders", 1] == (0, 1)
    assert weeks["orders", 5] == (0, 0)


def test_a_channel_without_members_in_any_stage_has_no_row(spark):
    member = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, member_channel int")
    behavior = spark.createDataFrame([(1, "click")], "member_id bigint, stage string")
    orders = spark.createDataFrame([], "member_id bigint, order_status int")
    claims = spark.createDataFrame([(2, 1)], "member_id bigint, coupon_channel int")
    assert [r.channel for r in marketing.funnel_by_channel(member, behavior, orders, claims).collect()] == [1]


def test_second_sixty_is_no_time(spark):
    found = normalize_dates(spark.createDataFrame([("10:20:60",), ("10:20:59",)], "t string"), "t")
    assert {r.t: r.is_date for r in found.collect()} == {"10:20:60": False, "10:20:59": True}


def test_quality_report_of_an_empty_profile_names_every_column(spark):
    report = profile_quality_report(spark.createDataFrame([], PROFILE)).collect()
    assert len(report) == len(PROFILE.fields) - 1 and {r.members for r in report} == {0}


def test_a_missing_source_does_not_stop_the_import(spark, scratch):
    missing = lambda: spark.read.parquet(f"{scratch}/no-such-table")
    found = import_snapshot(spark, {"a": missing, "b": spark.range(3)}, f"{scratch}/imported")
    assert {r.table_name: r.rows_copied for r in found.collect()} == {"a": None, "b": 3}


def test_odd_campaigns_are_named_as_given_or_rejected(spark, sf001):
    requests = {"001": [("sex", "1", "match")], "too wide": [("memberChannel", "99999999999", "match")],
                "two parts": [("sex", "1")], "nobody": [("sex", "no such code", "match")]}
    stored, rejected = profiles.campaign_audiences(spark, sf001, requests)
    assert {r.campaign for r in stored.select("campaign").distinct().collect()} == {"001"}
    assert {r.campaign for r in rejected.collect()} == {"too wide", "two parts"}
    assert audiences.batch_audiences(spark, sf001, {}).count() == 0
    assert audiences.batch_audiences(spark, sf001, {"nobody": requests["nobody"]}).count() == 0


def test_a_tag_needs_three_parts():
    with pytest.raises(TagError):
        any_positive_no_excluded([("sex", "1")], PROFILE)
