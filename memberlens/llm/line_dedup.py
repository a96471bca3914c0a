"""Line deduplication across a collection: of lines that are equal or nearly so, one occurrence stays.

Lines are compared in normal form: lower-case words without punctuation. Equal lines are found by hash.
Nearly equal ones are those whose edit similarity, counted in words, is high enough. So few edits leave a long run
of words whole, and two such lines have a window of eight words or more in common. Lines meet in a bucket for each
of a few windows, chosen so that none of these pairs is missed (see :func:`windows`). Buckets are cut
into cells of bounded size in which every two parts meet, and a cell yields connected groups, not pairs; groups of
all cells are then connected with each other. Lines of a group that differ in a number or a negation say different
things and are told apart again. The first occurrence by document stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.components import connected_components
from memberlens.llm.tables import broadcast_if_small, free_name, let, read_table, row_key, stored

#: Shorter lines are left alone: headings and formulas repeat without being copies.
MIN_WORDS = 5
#: One line may be turned into the other by edits of one word in so many.
WORDS_PER_EDIT = 20
PART_ROWS = 200
#: Words are told apart by numbers below this, which also fit the range of characters from FIRST_CHARACTER.
CODES = 20_000
FIRST_CHARACTER = 0x4E00
#: Positions whose differences take every value up to the index.
RULERS = [(0,), (0, 1), (0, 1, 3), (0, 1, 3), (0, 1, 4, 6)]
#: Lines of this many words, and the shorter partners they can have, are found by runs of 18 words.
LONG = WORDS_PER_EDIT * (2 * len(RULERS) - 1)
#: What separates words besides spaces and line feeds. Single characters are looked up faster than ranges.
MARKS = "[" + "".join(f"\\x{i:02X}" for i in range(256) if i not in (10, 32) and (
    i < 128 and not chr(i).isalnum() or i in (0xA0, 0xAB, 0xBB))) + "]"
#: What must be the same in repeats: numbers, negations, and which words have a prefix that can negate them.
DECISIVE = r"[0-9]|^(no|not|nor|never|none|without|cannot|t|non|ne|pas|sans|jamais|aucune?|ni|nicht|nie|ohne|weder|kein.*)$|[不没無无非未]"
NEGATING = r"^(un|in|im|il|ir|dis|non|mis|anti)\p{L}{3}"
MEMBERS = "array<struct<line: bigint, n: int, words: string>>"


def without_marks(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), MARKS, " ")


def words_of(plain_line: Column) -> Column:
    return F.array_remove(F.split(plain_line, " ", -1), "")


def long_lines(docs: DataFrame) -> DataFrame:
    """doc_id, row, place, ``line`` (hash of the normal form) and ``print`` of lines that are long enough.

    The print has one UTF-16 character of two bytes per word, so that edits can be counted in words.
    """
    character = lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(CODES)) + FIRST_CHARACTER)
    of_line = lambda l, i: let(words_of(l), lambda words: F.struct(
        i.alias("place"), F.xxhash64(words).alias("line"), F.unhex(F.array_join(F.transform(words, character), "")).alias("print")))
    lines = docs.select("doc_id", row_key().alias("row"), F.explode(
        F.transform(F.split(without_marks(F.col("text")), "\n", -1), of_line)).alias("l"))
    return lines.where(F.length("l.print") >= 2 * MIN_WORDS).select("doc_id", "row", "l.*")


def windows(n: int) -> list[tuple[int, int, int]]:
    """(start, size, kind): windows of a line of ``n`` words; two near lines have one of the same kind and words.

    Let k be the edits that the longer line of a pair is allowed, and cut k + 1 spans from its words. Then for some j, span j
    is whole with j edits before it and k - j after it. Counted from the nearer end of the line, its words stand min(j, k - j)
    places apart at most in the two lines, and windows that start at the marks of a ruler meet at such a distance.
    Spans depend on the length of the longer line in steps of five words, so a line may take part in several steps.
    """
    found = []
    for longest in range(WORDS_PER_EDIT, LONG, 5):
        k = longest // WORDS_PER_EDIT
        if longest - k <= n < longest + 5:
            span = longest // (k + 1)
            for j in range(k + 1):
                ruler = RULERS[min(j, k - j)]
                start = j * span if 2 * j <= k else n - (k + 1 - j) * span
                found += [(start + mark, span - ruler[-1], longest * 100 + j) for mark in ruler]
    return found


def window_keys(words: Column) -> Column:
    """Hashes of a few windows of a line's print, of which any two near lines share one at least.

    Two near lines of which one is very long share a run of 18 words, and so the smallest hash of its nine windows of ten words.
    """
    n = (F.length(words) / 2).cast("int")
    window = lambda start, size: F.substring(words, 2 * start + 1, 2 * size)
    table = F.from_json(F.lit(json.dumps([windows(i) for i in range(LONG)])), "array<array<array<int>>>")
    few = F.transform(F.get(table, n), lambda w: F.xxhash64(w[2], window(w[0], w[1])))
    hashes = F.transform(F.sequence(F.lit(0), n - 10), lambda i: F.xxhash64(window(i, F.lit(10))))
    smallest = let(hashes, lambda hs: F.transform(F.sequence(F.lit(1), n - 17), lambda i: F.array_min(F.slice(hs, i, 9))))
    return F.array_distinct(F.when(n < LONG - LONG // WORDS_PER_EDIT, few).when(n >= LONG, smallest).otherwise(
        F.concat(few, smallest)))


def groups_in(members: Column) -> Column:
    """The connected groups among a cell's members, as an array of arrays."""
    def near(a: Column, b: Column) -> Column:
        most = F.floor(F.greatest(a["n"], b["n"]) / WORDS_PER_EDIT).cast("int")
        # Lengths differ by the number of edits at most. Beyond the given number, the count is given up and is -1.
        return (F.abs(a["n"] - b["n"]) <= most) & (F.call_function("levenshtein", a["words"], b["words"], most) >= 0)

    def placed(groups: Column, new: Column) -> Column:
        judged = F.transform(groups, lambda g: F.struct(F.exists(g, lambda m: near(m, new)).alias("hit"), g.alias("g")))
        return let(judged, lambda js: F.concat(
            F.transform(F.filter(js, lambda j: ~j["hit"]), lambda j: j["g"]),
            F.array(F.concat(F.array(new), F.flatten(F.transform(F.filter(js, lambda j: j["hit"]), lambda j: j["g"]))))))

    return F.aggregate(members, F.array().cast(f"array<{MEMBERS}>"), placed)


def near_line_groups(prints: DataFrame) -> DataFrame:
    """(node, root): of the distinct lines in ``prints``, those that have a near partner, and the smallest hash of their group."""
    prints = prints.where(F.length("print") >= 2 * (WORDS_PER_EDIT - 1))  # shorter ones allow no edit
    keyed = prints.select("line", F.explode(window_keys(F.col("print"))).alias("bucket"))
    # Most windows occur once. Counted in place, they are moved once and never stored.
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("n > 1")
    split = shared.withColumn(
        "parts", F.ceil(F.col("n") / PART_ROWS).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("line", F.lit("part")), F.col("parts")).cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    cells = split.withColumn("other", F.explode(others)).select("line", F.xxhash64(
        "bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    # Near lines share many buckets; cells with the same lines are compared once.
    lines = cells.groupBy("cell").agg(F.array_sort(F.collect_set("line")).alias("lines")).where(F.size("lines") > 1)
    placed = stored(lines.select("lines").distinct().select(
        F.xxhash64("lines").alias("cell"), F.explode("lines").alias("line")), "line-cells")
    member = F.struct("line", (F.length("print") / 2).cast("int").alias("n"), F.decode("print", "UTF-16BE").alias("words"))
    members = placed.join(prints, "line").groupBy("cell").agg(F.collect_list(member).alias("members"))
    groups = members.select(F.explode(groups_in(F.col("members"))).alias("g")).where(F.size("g") > 1)
    return connected_components(groups.select(F.explode("g.line").alias("a"), F.array_min("g.line").alias("b")))


def decisive_words(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """line, decisive: a hash of the words of each line that its repeats must share. ``lines`` has line, row and place."""
    texts = docs.select(row_key().alias("row"), "text").join(broadcast_if_small(lines), "row")
    words = words_of(without_marks(F.get(F.split("text", "\n", -1), F.col("place"))))
    decisive = F.xxhash64(F.array_compact(F.transform(words, lambda w: F.when(w.rlike(DECISIVE), w).when(
        w.rlike(NEGATING), F.substring(w, 1, 2)))))
    return texts.select("line", decisive.alias("decisive")).dropDuplicates(["line"])


def repeated_places(docs: DataFrame) -> DataFrame:
    """doc_id, row and ``places`` (line numbers from 0) of the lines that repeat an earlier occurrence."""
    lines = stored(long_lines(docs), "lines")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "place")).alias("first")
    counted = stored(lines.groupBy("line", "print").agg(first, F.count(F.lit(1)).alias("n")), "distinct-lines")
    near = stored(near_line_groups(counted.select("line", "print")).withColumnRenamed("node", "line").join(
        counted.select("line", "first.row", "first.place"), "line"), "near-lines")
    groups = near.join(decisive_words(docs, near.drop("root")), "line").select("line", F.xxhash64("root", "decisive").alias("root"))
    rooted = stored(counted.join(groups, "line", "left").where("n > 1 or root is not null").select(
        "line", "first", F.coalesce("root", "line").alias("root")), "repeated-lines")
    keepers = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    keeper_of = rooted.select("line", "root").join(keepers, "root").select("line", "keeper.row", "keeper.place")
    keeper_of = keeper_of.withColumnsRenamed({"row": "kept_row", "place": "kept_place"})
    again = lines.join(keeper_of, "line").where("row <> kept_row or place <> kept_place")
    return again.groupBy("doc_id", "row").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document left without any word goes, others keep their columns.

    Missing and empty texts go as well. Rows equal in id and text are one document and keep the same lines.
    """
    row, places, lines = free_name(docs, "repeated_row"), free_name(docs, "places"), F.split("text", "\n", -1)
    repeated = stored(repeated_places(docs).select(F.col("row").alias(row), F.col("places").alias(places)), "repeated-places")
    marked = docs.join(repeated, row_key() == F.col(row), "left")
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(F.col(places), i)), "\n"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return marked.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns]).where(
        F.col("text").rlike(r"[^\x00-\x20]"))


def document_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with lines that occur earlier, or nearly so, and the numbers of those lines."""
    found = repeated_places(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.array_sort("places").alias("repeated_lines"), F.size("places").alias("n_repeated"))
