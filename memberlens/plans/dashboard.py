"""The nightly refresh of the marketing dashboard: all charts in one table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators import marketing, members, trends
from memberlens.plans.storage import VersionedTable
from memberlens.session import table_path
from memberlens.sources.tables import read_source

INPUTS = ("member", "sales_order", "coupon_claim", "behavior")
CHARTS = "chart string, series string, category string, value decimal(20,2)"


def _points(df: DataFrame, chart: Column | str, category: Column | str, values: dict[str, str] | str,
            series: str | None = None) -> DataFrame:
    """Chart rows: one per row of ``df`` and series, from ``values`` (series name: column) or one column and a series column."""
    named = [(F.lit(name), F.col(column)) for name, column in values.items()] if isinstance(values, dict) else [
        (F.col(series), F.col(values))]
    point = [F.struct(n.cast("string").alias("series"), v.cast("decimal(20,2)").alias("value")) for n, v in named]
    chart = F.lit(chart) if isinstance(chart, str) else chart
    rows = df.select(chart.alias("chart"), F.col(category).cast("string").alias("category") if isinstance(category, str) else
                     category.alias("category"), F.explode(F.array(*point)).alias("p"))
    return rows.select("chart", "p.series", "category", "p.value")


def dashboard_charts(member: DataFrame, sales_order: DataFrame, coupon_claim: DataFrame, behavior: DataFrame,
                     as_of: dt.date = marketing.DEFAULT_AS_OF) -> DataFrame:
    """The member mix, week comparison, growth, coupon expiry and funnel charts as (chart, series, category, value)."""
    mix = members.member_mix_share(members.member_report(member, sales_order, coupon_claim))
    weeks = trends.week_over_week(trends.daily_counts(member, sales_order, as_of), as_of)
    growth = trends.growth_series(member, sales_order, as_of)
    expiry = marketing.coupon_expiry_buckets(coupon_claim, as_of)
    funnel = marketing.funnel_rates(marketing.funnel(behavior, sales_order, coupon_claim))
    return reduce(DataFrame.unionByName, [
        _points(mix, F.col("chart"), "category", {"members": "members"}),
        _points(weeks, F.col("metric"), "days_ago", {"this_week": "this_week", "last_week": "last_week"}),
        _points(growth, "growth", "day", {c: c for c in ("reg_count", "member_count", "order_count", "gmv")}),
        _points(expiry, "coupon_expiry", "age_days", "claims", series="kind"),
        _points(funnel, "funnel", "stage", {"members": "members"})])


def refresh_dashboard(spark: SparkSession, source: str, as_of: dt.date = marketing.DEFAULT_AS_OF) -> DataFrame:
    """Compute all charts from one source (such as ``catalog:shop``) and store them, replacing the previous chart table.

    Each input is resolved once, which fixes its files, so all charts show the same state; if a file vanishes meanwhile, the run
    fails. A run that fails leaves the previous charts.
    """
    inputs = {name: read_source(spark, source, name) for name in INPUTS}
    table = VersionedTable(spark, table_path(spark, "dashboard"))
    table.commit(dashboard_charts(**inputs, as_of=as_of).repartition(1), meta={"as_of": as_of.isoformat(), "source": source})
    return table.read(CHARTS)
