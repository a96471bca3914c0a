"""Brute-force checks and laws of the reports, on made-up rows and the given tables."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from memberlens.operators import marketing
from memberlens.sources.tables import read_source

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def test_claim_conversion_edges(spark):
    # Made-up claims and orders around the edges of the validity window.
    claims = spark.createDataFrame([
        (1, 2, 15, 1, T0),                      # order at the same moment: not after
        (2, 2, 10, 1, T0 - dt.timedelta(seconds=1)),  # order one second later: converts
        (3, 3, 11, 1, T0),                      # order exactly 8 days later: converts
        (4, 3, 12, 1, T0),                      # order 8 days and 1 second later: no
        (5, 4, 13, 1, T0),                      # only a cancelled order: no
        (6, None, 10, 1, T0),                   # no coupon: not counted
        (7, 2, None, 1, T0),                    # no member: not counted
        (8, 2, 14, 1, None),                    # no time: counted, never converts
        (9, 3, 10, 1, T0 + dt.timedelta(hours=11, minutes=59)),  # later order on the next day
    ], "id bigint, coupon_id bigint, member_id bigint, coupon_channel int, create_time timestamp_ntz")
    orders = spark.createDataFrame([
        (1, 10, 2, T0), (2, 11, 2, T0 + dt.timedelta(days=8)), (3, 12, 2, T0 + dt.timedelta(days=8, seconds=1)),
        (4, 13, 3, T0 + dt.timedelta(hours=1)), (5, 10, 2, T0 + dt.timedelta(hours=12)), (6, 15, 2, T0),
    ], "order_id bigint, member_id bigint, order_status int, create_time timestamp_ntz")
    got = {r.coupon_id: (r.claims, r.converted) for r in marketing.claim_to_order_rate(claims, orders).collect()}
    assert got == {2: (3, 1), 3: (3, 2), 4: (1, 0)}


def test_claim_conversion_matches_brute_force(spark, sf001):
    claims = read_source(spark, sf001, "coupon_claim")
    orders = read_source(spark, sf001, "sales_order")
    got = {r.coupon_id: (r.claims, r.converted) for r in marketing.claim_to_order_rate(claims, orders).collect()}
    by_member = defaultdict(list)
    for o in orders.where("order_status = 2").collect():
        if o.member_id is not None and o.create_time is not None:
            by_member[o.member_id].append(o.create_time)
    want = defaultdict(lambda: [0, 0])
    for c in claims.collect():
        if c.coupon_id is None or c.member_id is None:
            continue
        want[c.coupon_id][0] += 1
        if c.create_time is not None and any(
                c.create_time < t <= c.create_time + dt.timedelta(days=8) for t in by_member[c.member_id]):
            want[c.coupon_id][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def quintiles(values, descending):
    """ntile(5) positions with ties sharing the first position's score."""
    n = len(values)
    order = sorted(values, reverse=descending)
    q, r = divmod(n, 5)
    score_at = []
    for k in range(5):
        score_at += [k + 1] * (q + (1 if k < r else 0))
    first = {}
    for pos, v in enumerate(order):
        first.setdefault(v, score_at[pos])
    return first


def test_cohorts_after_the_last_order_week_have_no_rows(spark):
    from memberlens.operators.trends import registration_cohort_orders
    # Made-up members: one registered before the only completed order, one after it.
    members = spark.createDataFrame([(1, dt.datetime(2026, 11, 2, 9)), (2, dt.datetime(2026, 11, 30, 9))],
                                    "id bigint, create_time timestamp_ntz")
    orders = spark.createDataFrame([(10, 1, 2, dt.datetime(2026, 11, 10, 9))],
                                   "order_id bigint, member_id bigint, order_status int, create_time timestamp_ntz")
    rows = sorted((str(r.cohort_week), r.weeks_since, r.active_members)
                  for r in registration_cohort_orders(members, orders).collect())
    assert rows == [("2026-11-02", 0, 0), ("2026-11-02", 1, 1)]
