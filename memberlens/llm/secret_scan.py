"""Secret scan: credentials written into texts, found by their form or by their randomness.

Three patterns catch assignments to password-like names, cloud access keys and long hexadecimal
strings. Other strings are judged by the Shannon entropy of a window that slides over them: the
counts of the characters in the window are kept up to date as one character enters and one leaves,
and a string is reported if its most random window reaches the threshold of its character class.
Random strings of few different characters have less entropy, so each class has thresholds of its own.
Strings on the allow list (placeholders, plain numbers, identifiers known to be public) are not.
Spans are in characters, end exclusive. Everything is a column expression over one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import let, read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
MIN_SECRET_CHARS = 6
#: Shorter strings are judged as a whole, down to SHORTEST characters.
WINDOW = 20
SHORTEST = 16
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
#: Arrays are added up in slices of this many numbers.
SLICE = 256


@dataclass(frozen=True)
class CharacterClass:
    """What strings of a class look like, and the bits per character from which they count as random.

    There is a threshold for each window from SHORTEST to WINDOW characters. More than nine in ten random
    strings of the class reach it.
    """

    pattern: str
    min_bits: tuple[float, ...]


#: Strings of one letter case; the first class that fits counts.
ONE_CASE_CLASSES = (
    CharacterClass("^([0-9a-f]+|[0-9A-F]+)$", (2.85, 2.89, 2.95, 3.0, 3.0)),
    CharacterClass("^([A-Z2-7]+|[a-z2-7]+)$", (3.07, 3.14, 3.23, 3.28, 3.34)),
    CharacterClass("^([A-Z0-9]+|[a-z0-9]+)$", (3.12, 3.21, 3.28, 3.32, 3.4)),
)
HEX_CLASS = CharacterClass("^[0-9a-fA-F]+$", ONE_CASE_CLASSES[0].min_bits)
TEXT_CLASS = CharacterClass("^[A-Za-z0-9+/_=-]+$", (3.5, 3.57, 3.68, 3.72, 3.8))
ONE_CASE_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
TEXT_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + ONE_CASE_ALPHABET + "+/_=-"
#: Harmless strings: placeholders, numbers and dates, UUIDs, and paths or names made of short words.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|your[_-]|x{6,}|^[0-9_/=+-]+$|"
           r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^([a-z]+|[0-9]{1,4})([/_-]([a-z]+|[0-9]{1,4}))+$")


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each number and all before it, as an array; its neutral element must be 0.

    Each step of a fold copies the array so far. The numbers are therefore folded in slices, then the slices' last values,
    which keeps long arrays cheap.
    """
    def fold(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, v: F.concat(
            done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), v))))

    def joined(slices: Column) -> Column:
        ends = fold(F.transform(slices, lambda s: F.element_at(s, -1)))
        return let(ends, lambda ends: F.flatten(F.transform(slices, lambda s, i: F.when(i == 0, s).otherwise(
            F.transform(s, lambda v: combine(F.get(ends, i - 1), v))))))

    cut = lambda ns: F.transform(F.sequence(F.lit(1), F.size(ns), F.lit(SLICE)), lambda at: fold(F.slice(ns, at, F.lit(SLICE))))
    return let(numbers, lambda ns: F.when(F.size(ns) == 0, ns).when(F.size(ns) <= SLICE, fold(ns)).otherwise(let(cut(ns), joined)))


def _located(text: Column, pattern: str) -> Column:
    """array<struct<start, end, found>>: the leftmost non-overlapping matches of ``pattern``."""
    def of_matches(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(gaps, found, lambda g, m: F.length(g) + F.length(m)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.array().cast("array<struct<start: int, end: int, found: string>>")).otherwise(of_matches(found)))


def max_window_bits(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Shorter strings are one window, and those under SHORTEST characters have 0 bits.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def of_codes(codes: Column) -> Column:
        size = F.least(F.size(codes), F.lit(window))

        def moved(counts: Column, total: Column, code: Column, by: int) -> Column:
            count = F.get(counts, code)
            return F.struct(
                F.transform(counts, lambda n, i: F.when(i == code, n + by).otherwise(n)).alias("counts"),
                (total + F.get(terms, count + by) - F.get(terms, count)).alias("total"))

        def step(state: Column, i: Column) -> Column:
            entered = moved(state["counts"], state["total"], F.get(codes, i), 1)
            left = lambda s: F.when(i < window, s).otherwise(moved(s["counts"], s["total"], F.get(codes, i - window), -1))
            bits = lambda s: F.when(i < size - 1, state["best"]).otherwise(
                F.greatest(state["best"], F.log2(size) - s["total"] / size))
            return let(let(entered, left), lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"), bits(s).alias("best")))

        begin = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, step, lambda state: state["best"])

    codes = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(alphabet)) - 1)
    return let(F.filter(codes, lambda c: c >= 0), lambda c: F.when(F.size(c) < SHORTEST, 0.0).otherwise(of_codes(c)))


def looks_random(string: Column) -> Column:
    """Whether a string mixes letters and digits, isn't on the allow list, and has a random window.

    Parts between signs are also judged by themselves, as tokens may have a prefix.
    """
    mixed = lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]")

    def reaches(s: Column, alphabet: str, classes: tuple[CharacterClass, ...]) -> Column:
        place = F.least(F.length(s), F.lit(WINDOW)) - SHORTEST
        least = F.coalesce(*[F.when(s.rlike(c.pattern), F.get(F.array(*map(F.lit, c.min_bits)), place)) for c in classes])
        return max_window_bits(s, alphabet) >= least

    one_case = lambda s: (F.length(s) >= SHORTEST) & mixed(s) & s.rlike(ONE_CASE_CLASSES[-1].pattern) & reaches(
        F.lower(s), ONE_CASE_ALPHABET, ONE_CASE_CLASSES)
    whole = F.when(string.rlike(HEX_CLASS.pattern), reaches(F.lower(string), ONE_CASE_ALPHABET, (HEX_CLASS,))).otherwise(
        reaches(string, TEXT_ALPHABET, (TEXT_CLASS,)))
    return mixed(string) & ~string.rlike(ALLOWED) & (whole | F.exists(F.split(string, "[+/_=-]+"), one_case))


def secret_spans(text: Column) -> Column:
    """array<struct<start, rank, end, kind>>, by start and then by kind; empty for a missing text.

    Random strings are reported only where no pattern has matched already.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(kind: str, pattern: str, keep=None) -> Column:
        found = _located(text, pattern)
        return F.transform(F.filter(found, keep) if keep else found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind")))

    long_enough = lambda m: F.length(F.regexp_extract(m["found"], "^" + ASSIGNMENT, 2)) >= MIN_SECRET_CHARS
    known = F.concat(spans("assign", ASSIGNMENT, long_enough), spans("access", ACCESS_KEY), spans("hex", HEX_STRING))

    random = spans("entropy", CANDIDATE, lambda m: looks_random(m["found"]))

    def apart(found: Column) -> Column:
        """The sorted spans without random ones that overlap a known span: one that began earlier, or the very next."""
        known_end = running(F.transform(found, lambda s: F.when(s["kind"] == "entropy", 0).otherwise(s["end"])), F.greatest)
        return let(known_end, lambda reach: F.filter(found, lambda s, i: (s["kind"] != "entropy") | (
            (F.get(reach, i) <= s["start"]) & (F.coalesce(F.get(found, i + 1)["start"], s["end"]) >= s["end"]))))

    return let(random, lambda random: F.when(F.size(random) == 0, F.array_sort(known)).otherwise(
        let(F.array_sort(F.concat(known, random)), apart)))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    docs = read_table(spark, source_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
