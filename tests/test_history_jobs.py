"""Tag changes and daily snapshots equal the SQL statements run over the rows known by then."""

import datetime as dt

import duckdb

from memberlens.operators.profile import MEMBER_PROFILE_SQL
from memberlens.operators.tagging import MEMBER_TAGS_SQL
from memberlens.plans import profiles
from tests.oracle import normalized


def known_by(source_dir, end: dt.date):
    con = duckdb.connect()
    bound = f"TIMESTAMP '{end.isoformat()} 00:00:00'"
    for t, col in [("member", "create_time"), ("sales_order", "create_time"), ("order_item", "create_time"),
                   ("coupon_claim", "create_time"), ("delivery", "pick_time"), ("coupon", None), ("feedback", None)]:
        where = f" WHERE {col} < {bound}" if col else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet'){where}")
    return con


def tags_as_of(source_dir, day: dt.date):
    sql = MEMBER_TAGS_SQL.replace("DATE '2026-11-30'", f"DATE '{day.isoformat()}'")
    return set(known_by(source_dir, day).execute(sql).fetchall())


def test_tag_changes_match_sql(spark, sf001):
    day = dt.date(2026, 11, 30)
    after, before = tags_as_of(sf001, day), tags_as_of(sf001, day - dt.timedelta(days=1))
    want = {(*t, "added") for t in after - before} | {(*t, "removed") for t in before - after}
    got = {tuple(r) for r in profiles.daily_tag_changes(spark, sf001, day).collect()}
    assert got == want and got


def test_daily_snapshot_matches_sql_and_keeps_other_days(spark, odd):
    day = dt.date(2026, 11, 20)
    first = profiles.daily_profile_snapshot(spark, odd, day).collect()
    expected = known_by(odd, day + dt.timedelta(days=1)).execute(MEMBER_PROFILE_SQL).fetchall()
    assert normalized([tuple(r)[1:] for r in first]) == normalized(expected)
    profiles.daily_profile_snapshot(spark, odd, dt.date(2026, 11, 21))
    again = profiles.daily_profile_snapshot(spark, odd, day)
    assert normalized(again.collect()) == normalized(first)
