"""Identity groups equal the components a plain union-find finds."""

import re

from memberlens.operators.identity import identity_groups
from memberlens.sources.tables import read_source


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for mid, phone, oid in rows:
        keys = []
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 11:
                keys.append("p" + digits)
        if oid not in (None, "", "null"):
            keys.append("o" + oid)
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(mid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = mid
                find(mid)
    groups = {}
    for m in list(parent):
        groups.setdefault(find(m), []).append(m)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_groups_match_union_find(spark, sf001):
    member = read_source(spark, sf001, "member")
    rows = [tuple(r) for r in member.select("id", "phone", "mp_open_id").collect()]
    expected = union_find_groups(rows)
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(member).collect()}
    assert got == expected
    assert len(got) > 0


def test_chains_link_transitively(spark):
    # Made-up accounts: 1-2 share a phone, 2-3 share an open id, 3-4 share a spaced phone.
    rows = [(1, "55500000001", None), (2, "555-0000-0001", "oA"), (3, "55512345678", "oA"),
            (4, "555 1234 5678", None), (6, "null", "null"), (7, "", ""), (8, "123", None)]
    df = spark.createDataFrame(rows, "id bigint, phone string, mp_open_id string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_long_chains_settle_in_few_rounds(spark):
    # Made-up accounts: account i shares a phone with i+1 (even i) or an open id (odd i).
    n = 64
    rows = []
    for i in range(n):
        phone = f"555{(i - i % 2):08d}" if i % 2 == 0 else f"555{(i - 1):08d}"
        oid = f"o{(i + 1) // 2}" if i > 0 else None
        rows.append((i + 1, phone, oid))
    df = spark.createDataFrame(rows, "id bigint, phone string, mp_open_id string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(df).collect()}
    assert got == {i + 1: (1, n) for i in range(n)}
