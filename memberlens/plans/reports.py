"""Report jobs: each reads the source tables it needs from ``source_dir`` and returns
the report as a DataFrame (nothing is collected)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberlens.functions import dates
from memberlens.operators import attribution, events, identity, marketing, members, sales, search, shops, timeline, trends
from memberlens.plans.storage import VersionedTable
from memberlens.session import table_path
from memberlens.sources.search_log import parse_lines
from memberlens.sources.tables import Sources

AS_OF = dt.date(2026, 11, 30)


def member_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return members.member_report(s.member, s.sales_order, s.coupon_claim)


def member_mix_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return members.member_mix_share(member_report(spark, source_dir))


def report_as_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return members.report_as_json(member_report(spark, source_dir))


def funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marketing.funnel(s.behavior, s.sales_order, s.coupon_claim)


def funnel_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.funnel_rates(funnel(spark, source_dir))


def funnel_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marketing.funnel_by_channel(s.member, s.behavior, s.sales_order, s.coupon_claim)


def coupon_reminders(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, valid_days: int = 8) -> DataFrame:
    return marketing.coupon_reminders(Sources(spark, source_dir).coupon_claim, as_of, valid_days)


def coupon_expiry_buckets(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                          valid_days: int = 8) -> DataFrame:
    return marketing.coupon_expiry_buckets(Sources(spark, source_dir).coupon_claim, as_of, valid_days)


def claim_to_order_rate(spark: SparkSession, source_dir: str, valid_days: int = 8) -> DataFrame:
    s = Sources(spark, source_dir)
    return marketing.claim_to_order_rate(s.coupon_claim, s.sales_order, valid_days)


def growth_series(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Sources(spark, source_dir)
    return trends.growth_series(s.member, s.sales_order, as_of)


def wow_daily_counts(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Sources(spark, source_dir)
    return trends.daily_counts(s.member, s.sales_order, as_of)


def week_over_week(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.week_over_week(wow_daily_counts(spark, source_dir, as_of), as_of)


def registration_cohort_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return trends.registration_cohort_orders(s.member, s.sales_order)


def daily_gmv_by_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_gmv_by_shop(Sources(spark, source_dir).sales_order)


def commodity_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return sales.commodity_sales(s.order_item, s.commodity)


def courier_delivery_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.courier_delivery_stats(Sources(spark, source_dir).delivery)


def feedback_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.feedback_mix(Sources(spark, source_dir).feedback)


def goods_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.goods_pairs(Sources(spark, source_dir).order_item)


def rfm_segments(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sales.rfm_segments(Sources(spark, source_dir).sales_order, as_of)


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_daily_buyers(Sources(spark, source_dir).sales_order)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_order_value_quantiles(Sources(spark, source_dir).sales_order)


def add_calendar_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = Sources(spark, source_dir).sales_order.select("order_id", "create_time")
    return dates.add_calendar_columns(orders, "create_time").drop("create_time")


def add_deadline(spark: SparkSession, source_dir: str, amount: int = 8, unit: str = "day",
                 as_of: dt.date = AS_OF) -> DataFrame:
    claims = Sources(spark, source_dir).coupon_claim.select("id", "create_time")
    return dates.add_deadline(claims, "create_time", amount, unit, as_of)


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = Sources(spark, source_dir).behavior.select("event_id", "client_time")
    return dates.normalize_dates(ev, "client_time").select(
        "event_id", "client_time", "style", "ts", "is_date", "formatted")


def dedupe_behavior_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the deduplicated events as a table (replacing the previous one) and return it."""
    clean = events.dedupe_behavior_events(Sources(spark, source_dir).behavior)
    table = VersionedTable(spark, table_path(spark, "behavior_clean"))
    table.commit(clean)
    return table.read().select(*events.EVENT_COLUMNS)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.late_event_report(Sources(spark, source_dir).behavior)


def parsed_search_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_lines(Sources(spark, source_dir).search_log)


def query_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.query_counts(parsed_search_log(spark, source_dir))


def top_queries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return search.top_queries(query_counts(spark, source_dir), k)


def top_queries_per_day(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return search.top_queries_per_day(parsed_search_log(spark, source_dir), k)


def query_normalized_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.query_normalized_counts(parsed_search_log(spark, source_dir))


def click_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.click_hit_rate(parsed_search_log(spark, source_dir))


def hit_rate_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.hit_rate_by_rank(parsed_search_log(spark, source_dir))


def search_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.search_sessions(parsed_search_log(spark, source_dir))


def approx_top_queries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return search.approx_top_queries(parsed_search_log(spark, source_dir), k)


def approx_distinct_searchers(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.approx_distinct_searchers(parsed_search_log(spark, source_dir))


def trending_queries(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, min_lines: int = 20,
                     k: int = 20) -> DataFrame:
    return search.trending_queries(parsed_search_log(spark, source_dir), as_of, min_lines, k)


def member_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.identity_groups(Sources(spark, source_dir).member)


def member_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every member's dated facts in order as a table (replacing the previous one) and return it."""
    s = Sources(spark, source_dir)
    facts = timeline.member_facts(s.member, s.sales_order, s.coupon_claim, s.coupon_order, s.delivery, s.behavior)
    table = VersionedTable(spark, table_path(spark, "member_timeline"))
    table.commit(timeline.member_timeline(facts))
    return table.read().select(*timeline.TIMELINE_COLUMNS)


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return shops.fulfilment_times(s.sales_order, s.shop, s.shop_order, s.delivery)


def shop_demand_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2026, 11, 24)) -> DataFrame:
    return shops.shop_demand_forecast(Sources(spark, source_dir).sales_order, cutoff)


def abandoned_carts(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Sources(spark, source_dir)
    return marketing.abandoned_carts(s.member, s.behavior, s.sales_order, as_of)


def order_attribution(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Completed orders and revenue by the app contacts and coupons that came before them."""
    s = Sources(spark, source_dir)
    return attribution.order_attribution(s.sales_order, s.behavior, s.coupon_claim, days)


def coupon_uplift(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, valid_days: int = 8) -> DataFrame:
    """Extra buyers of each gift coupon, against similar members without one."""
    s = Sources(spark, source_dir)
    return attribution.coupon_uplift(s.member, s.sales_order, s.coupon_claim, as_of, valid_days)


def search_suggestions(spark: SparkSession, source_dir: str, k: int = 10, longest: int = 20,
                       min_searchers: int = 2) -> DataFrame:
    """Store the completions to show for each beginning of a query, replacing the previous table."""
    table = VersionedTable(spark, table_path(spark, "search_suggestions"))
    table.commit(search.search_suggestions(query_normalized_counts(spark, source_dir), k, longest, min_searchers))
    return table.read()
