"""Benchmark decontamination: find texts that contain benchmark items, also with other names and numbers.

Texts and items are brought to a template form: lower-case words in which numbers, names and units are
typed placeholders. Hashes of five-word windows of the templates are joined, and a text is a candidate
for an item if the windows they share cover most of the item's words. Windows that are little more than
placeholders must agree in their values too. Items too short for a window must be a whole line or sentence of the
text, values included. Items that differ only in their values are searched as one. For candidates, the values behind the placeholders are compared: each value of the item must correspond to one and the same value wherever
it stands in the text. So "Tom has 3 pens, Tom ..." matches "Ann has 7 pens, Ann ...", but not a text that
merely has names and numbers in the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import broadcast_if_small, free_name, let, read_table, row_key, stored

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
MIN_CONSISTENT = 0.8
#: Windows with fewer ordinary words say too little without their values.
MIN_PLAIN_WORDS = 2
UNITS = "km|cm|mm|m|miles?|kg|g|mg|lbs?|l|ml|hours?|h|minutes?|min|seconds?|s|days?|weeks?|years?|dollars?|euros?|cents?|percent"
UNIT, NUMBER, NAME = "\u0001", "\u0002", "\u0003"
#: Words below this start with a marker.
PLAIN = "\u0004"
#: Everything but letters, digits, signs of currency and the markers parts words.
BREAKS = r"[\x00\x04-\x23\x26-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\u00A0\u2000-\u2027]+"


def template_words(text: Column, keep_values: bool = False) -> Column:
    """The words of a template; with ``keep_values``, a placeholder is followed by the value it stands for.

    A name is a capitalised word within a sentence. A unit follows a number, a sign of currency also
    precedes one.
    """
    value = (lambda group: group) if keep_values else (lambda group: "")
    numbers = F.regexp_replace(text, rf"([0-9]) ?({UNITS}|[%€£$])(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}{value('$2')} ")
    numbers = F.regexp_replace(numbers, "([%€£$])(?=[0-9])", f" {UNIT}{value('$1')} ")
    numbers = F.regexp_replace(numbers, "([0-9]+)", f" {NUMBER}{value('$1')} ")
    text = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    text = F.regexp_replace(text, r" (?<=[\p{Ll},;] )(\p{Lu}\p{L}*)", f" {NAME}{value('$1')} ")
    return F.array_remove(F.split(F.lower(text), BREAKS), "")


def window_hashes(valued: Column) -> Column:
    """The hash of every window of five words, by its place; none for shorter texts. ``valued`` has the words with values."""
    def hashes(words: Column) -> Column:
        def of_window(i: Column) -> Column:
            value = [F.get(valued, i + k) < PLAIN for k in range(WINDOW_WORDS)]
            n_values = sum((v.cast("int") for v in value[1:]), value[0].cast("int"))
            # The first two conditions follow from the third, and are quickly false for ordinary text.
            bare = (value[0] | value[1]) & (value[2] | value[3]) & (n_values > WINDOW_WORDS - MIN_PLAIN_WORDS)
            of = lambda source: F.xxhash64(*[F.get(source, i + k) for k in range(WINDOW_WORDS)])
            return F.when(bare, of(valued)).otherwise(of(words))

        return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), of_window)

    plain = F.transform(valued, lambda w: F.when(w < PLAIN, F.substring(w, 1, 1)).otherwise(w))
    return F.when(F.size(valued) >= WINDOW_WORDS, let(plain, hashes)).otherwise(F.array().cast("array<bigint>"))


def sentence_hashes(text: Column) -> Column:
    """The hashes, with values, of the lines and sentences that are too short for a window."""
    parts = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"(?<=[.!?\x{3002}\x{FF01}\x{FF1F}])\s*|\n")))
    hashes = F.transform(parts, lambda part: let(template_words(part, True), lambda words: F.when(
        F.size(words).between(1, WINDOW_WORDS - 1), F.xxhash64(words))))
    return F.filter(hashes, lambda h: h.isNotNull())


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, item (see :func:`row_key`), n_words, place and hash of each window; a short item is one window.

    Of items that are equal but for their values, and repeat them at the same places, only that with the smallest id is listed.
    """
    words = items.select("item_id", row_key("item_id").alias("item"),
                         template_words(F.coalesce("text", F.lit("")), True).alias("words"))
    hashes = F.when(F.size("words").between(1, WINDOW_WORDS - 1), F.array(F.xxhash64("words"))).otherwise(window_hashes(F.col("words")))
    repeats = let(F.col("words"), lambda ws: F.transform(ws, lambda w: F.when(w < PLAIN, F.array_position(ws, w)).otherwise(F.lit(0))))
    described = words.select("item_id", "item", F.size("words").alias("n_words"), hashes.alias("hashes"), repeats.alias("repeats"))
    first = F.min(F.struct(F.col("item_id").isNull(), "item_id", "item")).alias("first")
    distinct = described.groupBy("n_words", "hashes", "repeats").agg(first)
    return distinct.select("first.item_id", "first.item", "n_words", F.posexplode("hashes").alias("place", "hash"))


def covering_texts(docs: DataFrame, windows: DataFrame, min_coverage: float) -> DataFrame:
    """doc_id, row, item_id, item and coverage of the pairs that share enough windows."""
    text = F.coalesce("text", F.lit(""))
    hashes = let(template_words(text, True), window_hashes)
    if not windows.where(F.col("n_words") < WINDOW_WORDS).isEmpty():
        hashes = F.concat(hashes, sentence_hashes(text))
    keyed = docs.select("doc_id", row_key().alias("row"), "text")
    found = keyed.select("doc_id", "row", F.explode(hashes).alias("hash")).join(windows, "hash")
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set("place"), lambda p: F.sequence(p, p + WINDOW_WORDS - 1))))
    return found.groupBy("doc_id", "row", "item_id", "item").agg(
        F.least(F.size(covered) / F.first("n_words"), F.lit(1.0)).alias("coverage")).where(F.col("coverage") >= min_coverage)


def slot_values(pairs: DataFrame, texts: DataFrame, key: str, number: str) -> DataFrame:
    """Windows with placeholders of the texts in ``pairs``: key, hash, place, and the values they hold."""
    wanted = broadcast_if_small(pairs.select(number).distinct())
    words = texts.select(row_key(key).alias(number), "text").join(wanted, number, "left_semi").distinct().select(
        number, template_words(F.col("text"), True).alias("valued"))
    windows = words.select(number, "valued", F.posexplode(window_hashes(F.col("valued"))).alias("place", "hash"))
    values = F.transform(F.slice("valued", F.col("place") + 1, WINDOW_WORDS),
                         lambda w: F.when(w < PLAIN, w))
    return windows.select(number, "hash", "place", values.alias("values")).where(F.exists("values", lambda v: v.isNotNull()))


def find_leaks(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE,
               min_consistent: float = MIN_CONSISTENT) -> DataFrame:
    """One row per text and benchmark item in it: doc_id, row, item_id, coverage, n_values and n_consistent.

    Texts or items that are missing or have no words match nothing. An item of fewer than five words is found only as a
    whole line or sentence. Repeated rows of a text count once, and items that differ only in values as the first of them.
    """
    windows = stored(item_windows(items), "item-windows")
    pairs = stored(covering_texts(docs, broadcast_if_small(windows), min_coverage), "leak-candidates")
    of_texts = slot_values(pairs, docs, "doc_id", "row").select("row", "hash", F.col("values").alias("theirs"))
    of_items = slot_values(pairs, items, "item_id", "item").select("item", "hash", "place", "values")
    both = pairs.select("row", "item").join(of_items, "item").join(of_texts, ["row", "hash"])
    aligned = stored(both.select("row", "item", "place", F.posexplode(F.arrays_zip("values", "theirs")).alias("k", "v")).where(
        "v.values is not null").select("row", "item", (F.col("place") + F.col("k")).alias("at"), "v.values", "v.theirs"), "leak-values")
    places = aligned.groupBy("row", "item", "values", "theirs").agg(F.count_distinct("at").alias("n"))
    everywhere = aligned.groupBy("row", "item", "values").agg(F.count_distinct("at").alias("n_places"))
    agreed = places.groupBy("row", "item", "values").agg(F.max("n").alias("n")).join(everywhere, ["row", "item", "values"])
    slots = agreed.groupBy("row", "item").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("n") == F.col("n_places")).alias("n_consistent"))
    checked = pairs.join(slots, ["row", "item"], "left").fillna(0, ["n_values", "n_consistent"])
    return checked.where(F.col("n_consistent") >= F.col("n_values") * min_consistent).drop("item")


def drop_leaked_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    row = free_name(docs, "leaked_row")
    leaked = stored(find_leaks(docs, items).select(F.col("row").alias(row)).distinct(), "leaks")
    return docs.join(broadcast_if_small(leaked), row_key() == F.col(row), "left_anti")


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and how much of it they cover."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).drop("row")
