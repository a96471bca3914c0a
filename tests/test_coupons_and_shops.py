"""The coupon ledger against a plain queue, and the reports on top of it; timelines, forecasts and catalog tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from memberlens.operators import coupons, shops, timeline
from memberlens.operators.attribution import coupon_uplift
from memberlens.plans import reports
from memberlens.schemas import COUPON, COUPON_CLAIM, COUPON_ORDER, MEMBER, SALES_ORDER
from memberlens.sources.tables import Sources, register_source_folder

DAY = dt.datetime(2026, 11, 1)


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def made_up_coupons(seed=5, n=900):
    """Claims and redemptions with equal times and gaps; half belong to one account."""
    rng = random.Random(seed)
    def row(i):
        at = DAY + dt.timedelta(hours=rng.randrange(200)) if rng.random() > .03 else None
        return {"id": i, "member_id": rng.choice([1, 1, 1, 1, 2, 3, 4, None]), "coupon_id": rng.choice([1, 1, 2, None]),
                "coupon_channel": rng.choice([1, 2, None]), "create_time": at, "order_id": rng.choice([i // 3, None])}
    ids = list(range(n))
    rng.shuffle(ids)
    return [row(i) for i in ids[:n // 2]], [row(i) for i in ids[n // 2:]]


def queue(claims, redemptions):
    """claim id: redemption, by a first-in-first-out queue per member and coupon."""
    events = defaultdict(list)
    for redeemed, rows in enumerate((claims, redemptions)):
        for r in rows:
            if None not in (r["member_id"], r["coupon_id"], r["create_time"]):
                events[r["member_id"], r["coupon_id"]].append((r["create_time"], redeemed, r["id"]))
    used = {}
    for rows in events.values():
        waiting = []
        for _, redeemed, i in sorted(rows):
            if not redeemed:
                waiting.append(i)
            elif waiting:
                used[waiting.pop(0)] = i
    return used


def test_ledger_equals_a_queue(spark):
    claims, redemptions = made_up_coupons()
    orders = frame(spark, redemptions, COUPON_ORDER)
    ledger = coupons.coupon_ledger(frame(spark, claims, COUPON_CLAIM), orders, dt.date(2026, 11, 12), 8)
    expected = queue(claims, redemptions)
    rows = {r.claim_id: r for r in ledger.collect()}
    assert len(rows) == len(claims) and {i: r.redemption_id for i, r in rows.items() if r.redemption_id is not None} == expected
    for c in claims:
        at = c["create_time"]
        status = "used" if c["id"] in expected else None if at is None else "open" if at >= DAY + dt.timedelta(days=3) else "expired"
        assert rows[c["id"]].status == status
    alone = {r.id for r in coupons.redemptions_without_claim(orders, ledger).collect()}
    assert alone == {r["id"] for r in redemptions} - set(expected.values())


def test_reports_on_the_ledger(spark):
    claims, redemptions = made_up_coupons(6)
    used, by_id = queue(claims, redemptions), {r["id"]: r for r in redemptions}
    ledger = coupons.coupon_ledger(frame(spark, claims, COUPON_CLAIM), frame(spark, redemptions, COUPON_ORDER), dt.date(2026, 11, 9), 8)
    members = [{"id": i, "phone": p} for i, p in ((1, "111"), (2, "222"), (3, "null"), (4, "444"), (5, "555"))]
    groups = spark.createDataFrame([(2, 2), (4, 2)], "member_id bigint, group_id bigint")
    person = {1: 1, 2: 2, 3: 3, 4: 2, 5: 5}
    free = Counter(person[c["member_id"]] for c in claims if c["coupon_id"] == 1 and c["member_id"])
    free_used = Counter(person[c["member_id"]] for c in claims if c["coupon_id"] == 1 and c["member_id"] and c["id"] in used)
    found = coupons.repeat_free_coupons(frame(spark, members, MEMBER), groups, ledger).collect()
    assert {(r.person_id, r.accounts, r.free_claims, r.used) for r in found} == {
        (p, 2 if p == 2 else 1, n, free_used[p]) for p, n in free.items() if n > 1}

    names = frame(spark, [{"id": 1, "coupon_name": "b"}, {"id": 2, "coupon_name": None}], COUPON)
    messages = {r.member_id: r for r in coupons.reminder_messages(
        frame(spark, members, MEMBER), names, ledger, dt.date(2026, 11, 9), 8).collect()}
    due = [c for c in claims if c["id"] not in used and c["create_time"] and c["create_time"].date() <= dt.date(2026, 11, 9)
           and (c["coupon_id"] == 2 or c["coupon_id"] == 1 and c["coupon_channel"] == 2)]
    assert {i: r.claims for i, r in messages.items()} == {
        i: n for i, n in Counter(c["member_id"] for c in due).items() if i in (1, 2, 4)}
    assert all(r.expires == min(c["create_time"] for c in due if c["member_id"] == i).date() + dt.timedelta(days=8)
               for i, r in messages.items())
    assert {tuple(r.coupon_names) for r in messages.values()} <= {("b",), ()}

    sold = [{"order_id": i, "order_status": 2 if i % 3 else 3, "pay_price": i if i % 4 else None} for i in range(400)]
    got = {(r.coupon_id, r.coupon_channel): tuple(r)[2:] for r in coupons.campaign_return(ledger, frame(
        spark, sold, SALES_ORDER.fromDDL("order_id bigint, order_status int, pay_price int"))).collect()}
    for key in {(c["coupon_id"], c["coupon_channel"]) for c in claims}:
        mine = [c for c in claims if (c["coupon_id"], c["coupon_channel"]) == key]
        orders = {by_id[used[c["id"]]]["order_id"] for c in mine if c["id"] in used} - {None}
        done = [o for o in orders if o % 3]
        n_used = sum(c["id"] in used for c in mine)
        assert got[key] == (len(mine), n_used, n_used / len(mine), len(done), sum(o for o in done if o % 4))


def test_timeline_of_a_busy_account_equals_a_sort(spark):
    rng = random.Random(8)
    facts = [(rng.choice([1, 1, 1, 2]), DAY + dt.timedelta(hours=rng.randrange(300)), rng.choice("ab"), i) for i in range(800)]
    df = spark.createDataFrame(facts, "member_id bigint, at timestamp_ntz, kind string, ref_id bigint")
    expected, last = [], {}
    for member, at, kind, ref in sorted(facts):
        position, before = last.get(member, (0, None))
        last[member] = (position + 1, at)
        expected.append((member, position + 1, at, kind, ref, before))
    assert sorted(map(tuple, timeline.member_timeline(df).collect())) == expected


def test_forecast_beats_last_week_and_ignores_later_orders(spark, sf001):
    orders, cutoff = Sources(spark, sf001).sales_order, dt.date(2026, 11, 24)
    found = {(r.shop_id, r.day): r.orders for r in shops.shop_demand_forecast(orders, cutoff).collect()}
    known = orders.where(F.col("create_time") < F.lit("2026-11-24").cast("timestamp_ntz"))
    assert found == {(r.shop_id, r.day): r.orders for r in shops.shop_demand_forecast(known, cutoff).collect()}
    count = {(r.shop_id, r.day): r.orders for r in shops.shop_days(orders, dt.date(2026, 11, 17), dt.date(2026, 12, 1)).collect()}
    week = dt.timedelta(days=7)
    error = sum(abs(n - count.get(k, 0)) for k, n in found.items())
    assert len(found) % 7 == 0 and error <= sum(abs(count.get((s, d - week), 0) - count.get((s, d), 0)) for s, d in found)


def test_jobs_read_catalog_tables(spark, sf001):
    source = register_source_folder(spark, sf001, "shop_tables", ("member", "sales_order", "coupon_claim"))
    assert source == "catalog:shop_tables"
    assert reports.growth_series(spark, source).collect() == reports.growth_series(spark, sf001).collect()


def test_uplift_at_the_ends_of_its_periods(spark):
    day = dt.datetime(2026, 11, 1, 12)
    members = spark.createDataFrame([(i, 1, day - dt.timedelta(100)) for i in (1, 2, 3, 4, 5, 5)] + [(6, 1, day), (None, 1, day)],
                                    "id bigint, member_channel int, create_time timestamp_ntz")
    # Member 1 gets the coupon. 2 orders too late, 3 has an earlier order, 5 has two rows and 6 registers on the day.
    orders = spark.createDataFrame([(m, 2, dt.timedelta(n) + day, 1.0) for m, n in ((1, 8), (2, 9), (3, -28), (4, 1), (4, -29))]
                                   + [(1, 2, None, 1.0), (None, 2, day, 1.0)],
                                   "member_id bigint, order_status int, create_time timestamp_ntz, pay_price double")
    claims = spark.createDataFrame([(1, 7, 2, day), (1, 7, 2, day), (1, 7, 2, None), (None, 7, 2, day)],
                                   "member_id bigint, coupon_id bigint, coupon_channel int, create_time timestamp_ntz")
    got = coupon_uplift(members, orders, claims, dt.date(2026, 11, 30)).collect()
    assert [tuple(r) for r in got] == [(7, 1, 1, 0.25, 0.75)]
