"""Quality rules, licence scan and secret scan against plain Python, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberlens.llm import licences, quality, secret_scan

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
PROSE = ". ".join(" ".join(random.Random(i).sample(WORDS, 20)).capitalize() for i in range(5)) + "."
# The keys and passwords are invented.
TEXTS = [
    None, "", " \n\t ", "a b c a b c", "one\ntwo\none\n\none", PROSE, PROSE + "\nHome | News | Shop | About",
    "É\x0bß # $ é x\n" * 3, "x " * 5000, "word " * 3 + "\U0001f600 end",
    "Released under the MIT License. GNU General Public License, CC-BY 4.0", "mit\nlicense mit license",
    "password: token:abcdefgh", 'API_KEY = "abc123" token=secret=zzzzzz', "AKIA" + "Q7" * 8 + " AKIAQ7",
    "\U0001f600 " + "0a1b" * 6 + " token='" + "0a1b" * 6 + "'", "key qX7pL2vK9sT4wZ8rB3nM6yH1 and a-b-c-d-e-f-g-h-i-j-k-l",
    "placeholder " + "example0" * 4,
]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, PROSE, None), (3, TEXTS[3], "extra")]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_words string").write.parquet(f"{scratch}/scans/documents.parquet")
    return f"{scratch}/scans"


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS) + 2
    return {r.doc_id: r for r in rows if r.doc_id is not None}


def test_quality_counts(spark, folder):
    found = by_id(quality.document_quality(spark, folder))
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed), text[:50]
    assert found[TEXTS.index(PROSE)].kept


def test_bad_lines_go_and_good_documents_stay(spark):
    docs = spark.createDataFrame([(1, PROSE + "\nHome | News | Shop | About", 0), (2, "| a " * 80, 0), (3, None, 0)],
                                 "doc_id bigint, text string, n_chars bigint")
    kept = quality.keep_good_documents(docs)
    assert [tuple(r) for r in kept.collect()] == [(1, PROSE, len(PROSE))]
    assert kept.columns == docs.columns


def test_licence_places(spark, folder):
    found = by_id(licences.document_licences(spark, folder))
    phrases = {t.key_phrase: t.label for t in licences.FAMILIES}
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_of_common_licences(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    notices = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated": {"mit-text"},
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": {"isc"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl", "mpl-2.0"},
        gnu.format("General", "3"): {"gpl", "gpl-3.0"}, gnu.format("Lesser General", "2.1"): {"lgpl", "lgpl-2.1"},
        "GNU Lesser General Public License version 3": {"lgpl", "lgpl-3.0"},
        "GNU Affero General Public License, version 3": {"agpl", "agpl-3.0"},
        "GNU General Public License version 2": {"gpl", "gpl-2.0"},
        "a Creative Commons Attribution licence": {"creative-commons"},
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": {"creative-commons", "cc-by-nc-sa-4.0"},
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    found = {r.doc_id: {p.label for p in r.places} for r in licences.scan_licences(docs).collect()}
    assert found == dict(enumerate(notices.values()))


def test_secret_spans(spark, folder):
    found = by_id(secret_scan.document_secrets(spark, folder))
    assignment = re.compile(secret_scan.ASSIGNMENT, re.ASCII)
    for i, text in enumerate(t or "" for t in TEXTS):
        spans = [(m.start(), 0, m.end()) for m in assignment.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text[:50]
    by_entropy = [i for i, r in found.items() if "entropy" in r.spans]
    assert by_entropy == [next(i for i, t in enumerate(TEXTS) if t and "qX7pL2" in t)]


def test_random_tokens_of_every_alphabet_are_found(spark):
    rng = random.Random(2)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"upper": upper + digits, "lower": lower + digits, "base32": upper + "234567", "mixed": upper + lower + digits}
    # The tokens are invented. Those without a digit can't be told from words.
    tokens = [(name, n, "".join(rng.choices(chars, k=n))) for name, chars in alphabets.items() for n in (16, 18, 20, 24, 32)
              for _ in range(200)]
    tokens = [t for t in tokens if set(t[2]) & set(digits)]
    found = spark.createDataFrame(tokens, "name string, n int, token string").groupBy("name", "n").agg(
        F.avg(secret_scan.looks_random(F.col("token")).cast("int")).alias("share")).collect()
    assert len(found) == 20 and min(r.share for r in found) >= 0.9, sorted(found)
    words = ["internationalisation2", "AAAAAAAAAAAAAAAA1111", "section-12/chapter-3/page-4", "2026-01-01_2026-12-31"]
    judged = spark.createDataFrame([(w,) for w in words], "w string").select(secret_scan.looks_random(F.col("w")).alias("r"))
    assert not any(r.r for r in judged.collect())


def test_spans_of_long_texts_equal_a_plain_search(spark):
    # Invented hashes, tokens and assignments whose values cover several tokens, thousands in one text.
    rng = random.Random(5)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    token = lambda: "".join(rng.choices(chars, k=24)) + "7q"
    makers = [lambda: "%032x" % rng.getrandbits(128), token, lambda: f"secret={token()}.{token()}.{token()}", lambda: "plain words"]
    texts = [" ".join(rng.choice(makers)() for _ in range(n)) for n in (0, 1, 2, 3, 255, 256, 257, 9_000)]
    pattern, found = re.compile(secret_scan.CANDIDATE), {}
    candidates = [(i, m.start(), m.end(), m[0]) for i, t in enumerate(texts) for m in pattern.finditer(t)]
    judged = spark.createDataFrame(candidates, "doc int, start int, end int, token string").where(
        secret_scan.looks_random(F.col("token"))).collect()
    for i, text in enumerate(texts):
        known = [(m.start(), m.end()) for p in (secret_scan.ASSIGNMENT, secret_scan.HEX_STRING) for m in re.finditer(p, text)]
        covered = {at for start, end in known for at in range(start, end)}
        found[i] = sorted(known + [(r.start, r.end) for r in judged if r.doc == i and covered.isdisjoint(range(r.start, r.end))])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc int, text string").select(
        "doc", secret_scan.secret_spans(F.col("text")).alias("spans")).collect()
    assert {r.doc: sorted((s.start, s.end) for s in r.spans) for r in rows} == found
