"""Revisit records and the responses they refer to."""

import datetime as dt

from pyspark.sql import functions as F

from memberlens.llm.revisits import canonical_url, resolve_revisits


def test_revisits_equal_a_plain_search(spark):
    # Made-up captures over several hours, some without URL or time, several at one moment.
    start = dt.datetime(2026, 11, 1)
    at = lambda i: None if i % 13 == 0 else start + dt.timedelta(minutes=37 * (i * 7 % 40))
    url = lambda i: None if i % 5 == 0 else f"http://www.example.com/{'abc'[i % 3]}/"
    rows = [(i, "revisit" if i % 4 == 1 else "response", url(i), at(i), f"d{i % 2}", {"etag": f"e{i % 2}", "date": str(i)})
            for i in range(1, 400)]
    records = spark.createDataFrame(
        rows, "record_id bigint, kind string, url string, captured_at timestamp, digest string, headers map<string,string>")
    expected = {}
    for i, kind, page, time, digest, headers in rows:
        if kind == "revisit":
            earlier = [(r[3], r[0], r[5]) for r in rows if None not in (page, time, r[3]) and r[1] == "response"
                       and r[2] == page and r[3] < time]
            last = max(earlier, default=None, key=lambda r: r[:2])
            same = last and last[2]["etag"] == headers["etag"]
            expected[i] = (last and last[1], "no response" if not last else "resolved" if same else "changed")
    got = resolve_revisits(records).collect()
    assert {r.record_id: (r.refers_to, r.outcome) for r in got} == expected and len(got) == len(expected)
    assert {"resolved", "changed", "no response"} == {r.outcome for r in got}


def test_urls_of_one_page_are_alike(spark):
    urls = ["https://www.Example.com:443/a/?b=2&a=1#x", "http://example.com/a?a=1&b=2"]
    forms = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url")).alias("u")).collect()
    assert {r.u for r in forms} == {"example.com/a?a=1&b=2"}
