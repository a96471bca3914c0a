"""Near duplicates, repeated lines, benchmark leaks, URL rules and revisits against brute force or hand-written answers."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from memberlens.llm import decontaminate, line_dedup, simhash, url_rules
from memberlens.llm.components import connected_components
from memberlens.llm.revisits import resolve_revisits

DOCS = "doc_id bigint, text string, _row string, places string"


def texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=60)) + "." for _ in range(n)]


def test_near_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (12, 30, 3), np.uint64), axis=2)
    values = np.unique((centres[:, None] ^ flips).ravel())
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")

    def groups(links):
        root = {int(v): int(v) for v in values}
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in links:
            root[find(a)] = find(b)
        found = {}
        for v in root:
            found.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, found.values()))

    near = [(int(a), int(b)) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 4]
    expected = groups(near)
    for part_rows in (2048, 7):  # also with buckets cut into many cells
        links = simhash.near_links(prints, 4, part_rows).collect()
        mask = (1 << 64) - 1
        assert all((r.a & mask ^ r.b & mask).bit_count() <= 4 for r in links)
        assert groups([(r.a & mask, r.b & mask) for r in links]) == expected


def test_one_document_of_each_group_stays(spark):
    a, b = texts(2)
    rows = [(5, a, "x", None), (2, a, "y", None), (2, a, "y", None), (None, a, None, None), (7, b, None, None),
            (8, None, None, None), (9, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8] and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_first_occurrence_of_equal_and_nearly_equal_lines_stays(spark):
    a, b, c = texts(3, seed=9)
    near = a.replace(a.split()[30], a.split()[30] + "x", 1)
    docs = spark.createDataFrame([(1, f"{a}\n{b}", "x", None), (2, f"{b.upper()}\n{c}\nAmen.", "y", None), (3, c, None, None),
                                  (4, "Amen.", None, None), (None, None, None, None)], DOCS)
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: f"{a}\n{b}", 2: f"{c}\nAmen.", 4: "Amen."}
    pair = spark.createDataFrame([(1, a), (2, near)], "doc_id bigint, text string")
    assert line_dedup.repeated_places(pair).count() == 1


def test_links_are_found_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(2, 1), (2, 3), (5, 4), (6, 6)], "a bigint, b bigint").mapInArrow(counted, "a bigint, b bigint")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert seen.value == 4


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_lines_are_those_of_high_edit_similarity(spark):
    rng = random.Random(8)
    common, lines = "the of and to in".split(), []
    per_edit = line_dedup.WORDS_PER_EDIT
    for n in [5, 6, 19, 20, 21, 38, 39, 40, 59, 60, 85, 120] * 3:
        line = [rng.choice(common) if rng.random() < 0.4 else "w" + chr(97 + rng.randrange(26)) + chr(97 + rng.randrange(26)) for _ in range(n)]
        lines.append(line)
        for edits in {1, n // per_edit, n // per_edit + 1, (n + 1) // per_edit}:
            changed = list(line)
            for k in range(edits):  # spread evenly, which leaves the shortest runs of equal words
                at = min(len(changed) - 1, (2 * k + 1) * n // (2 * edits))
                changed[at:at + 1] = rng.choice([[], ["x" + chr(97 + rng.randrange(26))], [changed[at], "of"]])
            lines.append(changed)
    lines = [list(x) for x in dict.fromkeys(map(tuple, lines)) if len(x) >= line_dedup.MIN_WORDS]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if word_edits(a, b) <= max(len(a), len(b)) // per_edit and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    repeated = [i for i, g in enumerate(group) if g != i]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    assert len(repeated) > 40 and sorted(r.doc_id for r in line_dedup.repeated_places(docs).collect()) == repeated


def test_lines_meet_for_a_shared_run_not_for_shared_pairs(spark):
    blocks = [[f"b{b}w{i}" for i in range(7)] for b in range(8)]
    line, backwards = sum(blocks, []), sum(blocks[::-1], [])
    edited = [*line[:20], "other", *line[21:40], *line[41:]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate((line, backwards, edited))], "doc_id bigint, text string")
    keys = {r.doc_id: set(r.k) for r in line_dedup.long_lines(docs).withColumn("k", line_dedup.window_keys(F.col("print"))).collect()}
    assert keys[0] & keys[2] and not keys[0] & keys[1]


def test_lines_that_say_something_else_stay(spark):
    line = "Doctors who have tested it for many years on people of every age agree that the new drug is {} for small children and their {} pets."
    lines = [line.format(*x) for x in (("safe", "old"), ("unsafe", "old"), ("safe", "dear"), ("safe", "2"), ("safe", "3"), ("not", "old"))]
    docs = spark.createDataFrame([*enumerate(lines), (8, "The drug is safe for children."), (9, "The drug is unsafe for children.")],
                                 "doc_id bigint, text string")
    assert [r.doc_id for r in line_dedup.repeated_places(docs).collect()] == [2]


def test_repeated_rows_count_their_lines_once(spark):
    rows = [(1, "One two three.\nFour words stand here.\nThis line has six words, no more")] * 2
    lines = line_dedup.long_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    once = line_dedup.long_lines(spark.createDataFrame([(2, "this line has six words no more")], "doc_id bigint, text string")).first()
    assert {(r.place, r.line, tuple(r.print)) for r in lines} == {(2, once.line, tuple(once.print))}
    assert line_dedup.repeated_places(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0


def test_leaks_are_found_with_other_names_and_numbers(spark):
    question = ("The gardener counted 12 pears while Tom carried 7 kg of sand, and later Tom sold the pears to a "
                "neighbour for a very small sum of money")
    changed = question.replace("Tom", "Ann").replace("12", "35").replace("7 kg", "9 kg")
    inconsistent = changed.replace("later Ann", "later Bob")
    long = texts(4, seed=4)
    docs = spark.createDataFrame([(1, f"{long[0]} {question}. {long[1]}", None, None), (2, changed, None, None),
                                  (3, inconsistent, None, None), (4, long[2], None, None), (5, None, None, None)], DOCS)
    items = spark.createDataFrame([(10, question), (10, question), (11, "Too short."), (12, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, items).collect()}
    assert {(1, 10), (2, 10)} <= set(found) and found[2, 10].n_values == found[2, 10].n_consistent
    assert (3, 10) not in found or found[3, 10].n_consistent < found[3, 10].n_values
    assert sorted(r.doc_id for r in decontaminate.drop_leaked_documents(docs, items).collect())[-2:] == [4, 5]


def test_items_of_numbers_and_short_items_are_found(spark):
    items = ["What is the next number: 2, 4, 8, 16, 32, 64?", "Find the mean of 12, 15, 18, 21, 24, 27 and 30.",
             "Calculate 12 + 35 - 7 * 4 / 2.", "Factorise 91 fully."]
    filler = texts(len(items) + 1, seed=6)
    docs = [(i, f"{filler[i]} {item} {filler[i]}") for i, item in enumerate(items)]
    docs += [(8, f"{filler[4]} Calculate 13 + 36 - 8 * 5 / 3. Factorise 93 fully."), (9, items[3])]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(i, i, 1.0) for i in range(4)] + [(9, 3, 1.0)]


def test_short_and_templated_items_multiply_nothing(spark):
    a, b = texts(2, seed=12)
    docs = spark.createDataFrame([(1, f"{a} yes {b}"), (2, f"{a}\nYes\n{b}"), (3, f"{a} Yes. {b}"), (4, f"{a} What is 31 plus 4 in the old system? {b}")],
                                 "doc_id bigint, text string")
    items = [(0, "Yes")] + [(i, f"What is {i} plus {i + 1} in the old system?") for i in range(1, 400)]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 0), (3, 0), (4, 1)]


def test_url_rules(spark, scratch):
    urls = {"https://Www.Example.NET/en/1?x=1": ("example.net/en/", "allow"), "http://a.net/de": ("net/", "block"),
            "http://net": (None, "allow"), "x.net/": (None, "allow"), "ftp://b.example.com/de/#a": ("example.com/de/", "block"),
            "http://anet/": (None, "allow"), "http://www.spam-farm.example.org/en/": (None, "block"), None: (None, "allow"), "": (None, "allow")}
    rows = list(enumerate(urls))
    spark.createDataFrame(rows, "page_id bigint, url string").write.parquet(f"{scratch}/urls/pages.parquet")
    for r in url_rules.page_verdicts(spark, f"{scratch}/urls").collect():
        assert (r.rule, r.verdict) == urls[rows[r.page_id][1]], rows[r.page_id]


def test_revisits_refer_to_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    page, other = "https://www.example.com/a/?b=2&a=1#x", "http://example.com/a?a=1&b=2"
    rows = [(1, "response", page, at(0), None, {"etag": "old", "content-type": "text/html"}),
            (2, "response", other, at(5), None, {"etag": "new", "content-type": "text/html", "age": "1"}),
            (3, "revisit", page, at(4), None, {"etag": "W/old", "content-type": "none", "expires": "soon"}),
            (4, "revisit", page, at(5.2), None, {"etag": "new"}), (5, "revisit", page, at(9), None, {"etag": "newer"}),
            (6, "revisit", page, at(0), None, {"etag": "old"}), (7, "revisit", None, None, None, None)]
    records = spark.createDataFrame(rows, "record_id bigint, kind string, url string, captured_at timestamp, digest string, "
                                          "headers map<string,string>")
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in found.items()} == {
        3: (1, "resolved"), 4: (2, "resolved"), 5: (2, "changed"), 6: (None, "no response"), 7: (None, "no response")}
    assert found[3].headers == {"etag": "W/old", "content-type": "text/html", "expires": "soon"}
