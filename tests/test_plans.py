"""Physical plans: filters reach the scan, scans read only needed columns, top-k without a
full sort, no Python evaluation where built-in expressions suffice."""

import tempfile

from memberlens.operators import audience, profile
from memberlens.plans import profiles, reports
from memberlens.plans.storage import VersionedTable
from memberlens.schemas import PROFILE
from memberlens.sources.tables import Sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stored_profile(spark, sf001):
    table = VersionedTable(spark, f"{tempfile.mkdtemp(prefix='plans-')}/profile")
    table.commit(profile.build_member_profile(**Sources(spark, sf001).profile_inputs()))
    return table.read(PROFILE)


def test_tag_filters_reach_the_parquet_scan(spark, sf001):
    p = stored_profile(spark, sf001)
    plan = plan_of(audience.select_audience(p, [("sex", "1", "match"), ("orderCount", "2", "rangeGte")]))
    assert "PushedFilters: [Or(EqualTo(sex,1),GreaterThanOrEqual(order_count,2))]" in plan, plan
    assert "ReadSchema: struct<member_id:bigint,phone:string,sex:string,order_count:bigint>" in plan, plan


def test_tags_of_two_days_are_compared_apart_from_the_profile_joins(spark, sf001):
    assert "Join" not in plan_of(profiles.daily_tag_changes(spark, sf001))


def test_uplift_gives_members_no_row_per_day(spark, sf001):
    assert "sequence(" not in plan_of(reports.coupon_uplift(spark, sf001))
