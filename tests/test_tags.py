"""Tag clauses on made-up profile rows, including NULLs, arrays and bad requests."""

import datetime as dt
from decimal import Decimal

import pytest

from memberlens.functions import tags as tag_clauses
from memberlens.functions.tags import TagError, validate
from memberlens.operators import audience
from memberlens.schemas import PROFILE


@pytest.fixture(scope="module")
def profile(spark):
    # Made-up profile rows for the test (phones are not real numbers).
    rows = [
        # member_id, phone, sex, channel, sub_open_id, address, reg_time, order_count, order_time,
        # order_money, fav_goods, free_coupon_time, coupon_times, charge_money, over_time, feedback
        (1, "55500000001", "1", 1, "oA", 10, dt.date(2026, 11, 1), 3, dt.date(2026, 11, 29), Decimal("120.00"),
         [1, 5], dt.date(2026, 11, 20), [dt.date(2026, 11, 21), dt.date(2026, 11, 21)], Decimal("25.000000"), 1900, 4),
        (2, None, "2", 2, None, -1, None, None, None, None, None, None, None, None, None, None),
        (3, "", "null", None, "", 7, dt.date(2026, 10, 1), 1, dt.date(2026, 10, 2), Decimal("50.00"), [], None,
         [dt.date(2026, 11, 15)], Decimal("50.000000"), -5, 1),
        (4, "555", None, 5, None, 8, dt.date(2026, 9, 1), 2, dt.date(2026, 9, 2), Decimal("9.99"), [7], None, None,
         None, 3600, None),
    ]
    return spark.createDataFrame(rows, PROFILE)


def ids(df):
    return sorted(r.member_id for r in df.collect())


def test_match_on_text_and_numbers(profile):
    assert ids(audience.select_audience(profile, [("sex", "1", "match")])) == [1]
    assert ids(audience.select_audience(profile, [("channel", "2", "match")])) == [2]
    assert ids(audience.select_audience(profile, [("orderCount", "2", "rangeGte")])) == [1, 4]


def test_match_null_text_includes_missing_values(profile):
    assert ids(audience.select_audience(profile, [("sex", "null", "match")])) == [3, 4]
    assert ids(audience.select_audience(profile, [("phone", "null", "match")])) == [2]


def test_positive_tags_are_a_union(profile):
    a = set(ids(audience.select_audience(profile, [("sex", "1", "match")])))
    b = set(ids(audience.select_audience(profile, [("channel", "5", "match")])))
    both = set(ids(audience.select_audience(profile, [("sex", "1", "match"), ("channel", "5", "match")])))
    assert both == a | b == {1, 4}


def test_match_and_not_match_split_all_members(profile):
    for tag in [("feedback", "4", "match"), ("sex", "2", "match"), ("sex", "null", "match"),
                ("favGoods", "5", "match"), ("couponTimes", "2026-11-21", "match")]:
        yes = set(ids(audience.select_audience(profile, [tag])))
        no = set(ids(audience.select_audience(profile, [(tag[0], tag[1], "notMatch")])))
        assert yes.isdisjoint(no) and yes | no == {1, 2, 3, 4}, tag


def test_not_match_keeps_members_without_the_field(profile):
    assert ids(audience.select_audience(profile, [("feedback", "4", "notMatch")])) == [2, 3, 4]


def test_arrays_and_ranges(profile):
    assert ids(audience.select_audience(profile, [("fav_goods", "5", "match")])) == [1]
    assert ids(audience.select_audience(profile, [("favGoods", None, "exists")])) == [1, 4]
    assert ids(audience.select_audience(profile, [("coupon_times", "2026-11-10-2026-11-16", "rangeBoth")])) == [3]
    assert ids(audience.select_audience(profile, [("charge_money", "10-50", "rangeBoth")])) == [1, 3]
    assert ids(audience.select_audience(profile, [("order_money", (Decimal("9.99"), 50), "rangeBoth")])) == [3, 4]
    assert ids(audience.select_audience(profile, [("over_time", "0", "rangeLte")])) == [3]
    assert ids(audience.select_audience(profile, [("reg_time", "2026-10-01", "rangeGte")])) == [1, 3]


def test_no_tags_selects_everyone_and_every_tag_is_an_intersection(profile):
    assert ids(audience.select_audience(profile, [])) == [1, 2, 3, 4]
    tags = [("orderCount", "1", "rangeGte"), ("feedback", "4", "notMatch")]
    assert ids(audience.audience_all_tags(profile, tags)) == [3, 4]
    assert ids(audience.audience_all_tags(profile, list(reversed(tags)))) == [3, 4]


def test_pages_cover_the_audience_once(profile):
    tags = [("sex", "1", "match"), ("orderCount", "1", "rangeGte"), ("channel", "5", "match")]
    whole = ids(audience.select_audience(profile, tags))
    pages = []
    for offset in range(0, 6, 2):
        pages += [(r.member_id, r.matched) for r in audience.audience_page(profile, tags, offset, 2).collect()]
    assert sorted(p[0] for p in pages) == whole
    assert pages[0] == (1, 2) and pages[1] == (4, 2)


@pytest.mark.parametrize("tag", [("shoeSize", "1", "match"), ("sex", "1", "equals"), ("channel", "x", "match"),
                                 ("reg_time", "2026/11/01", "rangeGte"), ("order_money", "5-", "rangeBoth"),
                                 ("Sex", "1", "match"), ("phone", "1", "rangeGte")])
def test_bad_tags_are_rejected_before_any_scan(spark, tag):
    with pytest.raises(TagError):
        validate([tag], PROFILE)


def test_lines_write_null_for_missing_phones(profile):
    lines = sorted(r.line for r in audience.audience_lines(profile.select("member_id", "phone")).collect())
    assert lines == ["[1,55500000001]", "[2,null]", "[3,]", "[4,555]"]


def test_campaigns_match_single_requests(profile):
    requests = {"a": [("sex", "1", "match")], "b": [("feedback", "4", "notMatch")], "bad": [("x", "1", "match")],
                "all": []}
    rows, errors = audience.campaign_audiences(profile, requests)
    assert set(errors) == {"bad"}
    got = {}
    for r in rows.collect():
        got.setdefault(r.campaign, []).append(r.member_id)
    for name in ("a", "b", "all"):
        assert sorted(got.get(name, [])) == ids(audience.select_audience(profile, requests[name]))


def test_cursor_pages_equal_offset_pages(spark, sf001):
    from memberlens.operators.profile import build_member_profile
    from memberlens.sources.tables import Sources
    p = build_member_profile(**Sources(spark, sf001).profile_inputs()).cache()
    tags = [("sex", "1", "match"), ("orderCount", "2", "rangeGte"), ("channel", "3", "match")]
    by_offset, by_cursor, after = [], [], None
    for k in range(4):
        by_offset += [tuple(r) for r in audience.audience_page(p, tags, offset=k * 250, size=250).collect()]
        page = [tuple(r) for r in audience.audience_page(p, tags, size=250, after=after).collect()]
        by_cursor += page
        after = (page[-1][2], page[-1][0]) if page else after
    assert by_cursor == by_offset and len(by_offset) == 1000


def test_amounts_are_compared_with_bounds_as_given(spark):
    p = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("10.01"))], "member_id bigint, order_money decimal(20,2)")
    hits = lambda value, kind: [r.member_id for r in p.where(tag_clauses.match_column(
        tag_clauses.Tag("order_money", value, kind), p.schema)).orderBy("member_id").collect()]
    assert hits("10.004", "rangeGte") == [2] and hits("10.004", "rangeLte") == [1]
    assert hits("10.004-10.009", "rangeBoth") == [] and hits("10.004", "match") == [] and hits("10", "match") == [1]


def test_ranges_over_text_are_rejected():
    for value, kind in (("1", "rangeGte"), ("1", "rangeLte"), ("1-2", "rangeBoth")):
        with pytest.raises(TagError):
            validate([("phone", value, kind)], PROFILE)
