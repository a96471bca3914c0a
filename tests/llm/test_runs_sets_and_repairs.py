"""Runs, MinHash groups and conversation repairs against brute-force versions, on texts made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from memberlens.llm import conversations, minhash_forest, periodic_runs

DOCS = "doc_id bigint, text string, runs string, node string, region string"
TURNS = "conv_id bigint, turn bigint, role string, text string, seen string, content string"


def all_runs(words, min_exponent, min_length):
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if len(run) >= max(min_length, min_exponent * p) and not any(
                    run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.choice([1, 2, 2, 3, 4])
        make = lambda n: [rng.randrange(letters) for _ in range(n)]
        words = make(rng.randint(0, 25)) + make(rng.randint(1, 12)) * rng.randint(3, 7) + make(rng.randint(0, 25))
        for limits in ((4, 1), (4, 6), (5, 4)):
            expected = all_runs(words, *limits)
            assert periodic_runs.find_runs(words, *limits) == expected
            finder = periodic_runs.RunFinder(*limits)
            for word in words:
                finder.append(word)
            assert finder.finish() == expected


def test_runs_of_rows(spark):
    rows = [(1, "so " + "a b " * 4 + "end", "x", None, None), (2, None, None, None, None), (2, "", None, None, None),
            (None, "ha " * 70_000, None, None, None)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, DOCS))
    found = found.withColumn("best", periodic_runs.strongest_run(found["runs"])).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [(1, 8, 2)], "so a b end"), (2, [], ""), (2, [], ""), (None, [(0, 70_000, 1)], "ha")]
    assert [r.best and r.best.period for r in found] == [2, None, None, 1]
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_strongest_run_compares_exact_exponents(spark):
    rows = [([(5, 9, 2), (0, 18, 4), (1, 9, 2)],), ([],)]
    df = spark.createDataFrame(rows, f"runs {periodic_runs.RUNS}")
    assert [r[0] and tuple(r[0]) for r in df.select(periodic_runs.strongest_run(df["runs"])).collect()] == [(0, 18, 4), None]


def shingles(text):
    words = (text or "").lower().split()
    n = min(4, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


@pytest.mark.parametrize("region_rows,changes", [(512, 5), (6, 1)])  # the second cuts crowded regions
def test_minhash_groups_equal_brute_force(spark, region_rows, changes):
    rng = random.Random(4)
    rows = [(900, None), (901, ""), (902, " "), (903, "two words"), (904, "Two  words"), (905, "two")]
    for i in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(120)]
        for j in range(12):
            near = list(text)
            for _ in range(rng.randint(0, changes)):
                near[rng.randrange(len(near))] = f"n{rng.randrange(500)}"
            rows.append((i * 20 + j, " ".join(near)))
    rows += rows[6:9]
    docs = spark.createDataFrame([(*r, None, "x", None) for r in rows], DOCS)
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = minhash_forest.near_duplicates(docs, region_rows=region_rows).collect()
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)
               for r in found)


def test_minhash_links_survive_crowded_regions(spark):
    # 150 texts with most words in common, and for each a copy that is just near enough.
    common = " ".join(f"c{i}" for i in range(103))
    texts = [f"{common} " + " ".join(f"t{t}w{i}" for i in range(30)) for t in range(150)]
    rows = [(t, x) for t, x in enumerate(texts)] + [(1000 + t, x + " " + " ".join(f"t{t}v{i}" for i in range(31))) for t, x in enumerate(texts)]
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), region_rows=8).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}


def test_signatures_of_unlike_sets_differ():
    hashes = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 80_000, np.uint64))
    own, other = (np.frombuffer(minhash_forest.signature(part), np.uint16) for part in (hashes[::2], hashes[1::2]))
    assert (own == other).sum() <= 2


def test_regions_with_the_same_sets_become_one(spark):
    size = 2 * minhash_forest.TREES * minhash_forest.DEPTH
    signatures = {1: b"a" * size, 2: b"a" * size, 3: b"b" * size, 4: b"a" * size}
    rows = [(node, region, signatures[node], node) for region, nodes in enumerate([(1, 2), (2, 3, 1), (1, 2, 4)]) for node in nodes]
    placed = spark.createDataFrame(rows, "node bigint, region bigint, signature binary, root bigint")
    regions = {}
    for node, region in minhash_forest.promising(placed).collect():
        regions.setdefault(region, []).append(node)
    assert sorted(map(sorted, regions.values())) == [[1, 2], [1, 2, 4]]


def test_minhash_groups_of_odd_tables(spark):
    assert minhash_forest.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "one two three four five", None, None, None)] * 2 + [(3, None, None, None, None)]
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [("3", "3", True)] + [("None", "None", True)] * 2


def cheapest(turns):
    """Cost, edits and lines of the best repair, by trying all edits with up to two insertions at every place."""
    best = None
    options = {"K": 0, "Ru": 1, "Ra": 1, "D": 2}
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip()[-1:]
        faults.append("go" if not end or (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    inserts = ["", "u", "a", "ua", "au"]
    for edits in itertools.product(options, repeat=len(turns)):
        if any(f == "go" and e != "D" for f, e in zip(faults, edits)):
            continue
        base = sum(options[e] + 5 * (f == "cut" and e != "D") for f, e in zip(faults, edits))
        for extra in itertools.product(inserts, repeat=len(turns) + 1):
            cost = base + 5 * sum(map(len, extra))
            if best and cost > best[0]:
                continue
            audit, lines = "I" * len(extra[0]), [({"u": "user", "a": "assistant"}[x], "") for x in extra[0]]
            for (role, text), edit, more in zip(turns, edits, extra[1:]):
                audit += edit[0] + "I" * len(more)
                if edit != "D":
                    lines.append(({"Ru": "user", "Ra": "assistant"}.get(edit, role), text))
                lines += [({"u": "user", "a": "assistant"}[x], "") for x in more]
            roles = "".join(r[:1] for r, _ in lines)
            pairs = roles[1:] if roles[:1] == "s" else roles
            if (not roles or pairs) and pairs == "ua" * (len(pairs) // 2):
                best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def test_repairs_equal_brute_force(monkeypatch):
    monkeypatch.setattr(conversations, "SETTLE_EVERY", 2)
    rng = random.Random(2)
    for _ in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "cut", "Why?", " "]))
                 for _ in range(rng.randint(0, 4))]
        lines = []
        repair = conversations.Repair(lambda role, text: lines.append((role, text)))
        for i, turn in enumerate(turns):
            repair.append(i, *turn, turn in turns[:i])
        report = repair.finish()
        assert (report["cost"], report["audit"], lines) == cheapest(turns), turns


def test_long_conversation_settles_on_the_way():
    written = []
    repair = conversations.Repair(lambda role, text: written.append(role))
    for i in range(5000):
        repair.append(i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", f"{i}.", False)
        assert len(repair.waiting) < 200
    repair.finish()
    assert written == ["user", "assistant"] * (len(written) // 2)


def test_report_and_turns_of_conversations(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "Bye."),
            (2, None, None, None), (None, 3, "user", "Is anyone there?"), (None, 5, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, "x", None) for r in rows], TURNS)
    report = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 1, 4, "KKDD")
    assert (report[2].blank, report[2].audit, report[None].gaps, report[None].audit) == (1, "D", 1, "KK")
    kept = conversations.repaired_turns(turns).collect()
    assert sorted((str(r.conv_id), r.position, r.role, r.text) for r in kept) == [
        ("1", 0, "user", "Hello."), ("1", 1, "assistant", "Hi."), ("None", 0, "user", "Is anyone there?"), ("None", 1, "assistant", "Yes.")]
    assert conversations.repair_report(turns.limit(0)).count() == 0
