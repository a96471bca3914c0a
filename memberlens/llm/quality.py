"""Quality rules: drop bad lines first, then reject documents that lost too much of their text.

A line fails if it is a menu (entries divided by bars or arrows), if its punctuation isn't that of
prose (runs of marks or symbols every few words, or a long line without any mark), or if it is a
short boilerplate notice. A document is rejected if its failing lines hold more than a given share
of its characters, or if it fails one of two checks on the whole text: too few words, or mostly
repeated passages. Everything is a column expression over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import free_name, let, read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MENU_MARKS = r"[|»·]"
MARK_RUNS = r"[!?]{2,}|[#*$%&<>=~^_]{2,}"
OTHER_THAN_MARKS = r"[^|»·!?#*$%&<>=~^_]+"
SENTENCE_MARKS = r"[.,;:!?…。、！？，]"
#: Notices that pages repeat around their text.
BOILERPLATE = (r"(?i)all rights reserved|licensed under|released under|terms of (use|service)|privacy policy|"
               r"accept (all )?cookies|click here|subscribe to|enable javascript|copyright (\(c\)|©|\d)")

#: Defaults of :func:`quality_measures`.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5
LONG_LINE_WORDS = 30
NOTICE_WORDS = 20


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more in the same text."""
    def covered(windows: Column) -> Column:
        # The low bits of each hash give way to the window's place, so that plain numbers can be sorted;
        # whether neighbours in that order are equal is then seen from their full hashes.
        room = F.pow(F.lit(2), F.ceil(F.log2(F.size(windows) + 1))).cast("long")
        ordered = lambda room: F.transform(
            F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long")))),
            lambda x: x.bitwiseAND(room - 1).cast("int"))

        def of_places(places: Column) -> Column:
            same = lambda i, k: F.coalesce(F.get(windows, i) == F.get(windows, F.get(places, k)), F.lit(False))
            twice = F.filter(places, lambda i, k: same(i, k - 1) | same(i, k + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(room, ordered), of_places))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, lacks the punctuation of prose, or is a short boilerplate notice."""
    def of_parts(parts: Column) -> Column:
        n_words, marks = parts["n_words"], parts["marks"]
        menu = F.regexp_count(marks, F.lit(MENU_MARKS)) * 4 >= n_words
        odd_marks = F.regexp_count(marks, F.lit(MARK_RUNS)) * 4 >= n_words
        no_marks = (n_words >= LONG_LINE_WORDS) & ~line.rlike(SENTENCE_MARKS)
        notice = (n_words <= NOTICE_WORDS) & line.rlike(BOILERPLATE)
        return menu | odd_marks | no_marks | notice

    n_spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return let(F.struct((n_spaces + 1).alias("n_words"),
                        F.regexp_replace(line, OTHER_THAN_MARKS, " ").alias("marks")), of_parts)


def quality_measures(text: Column, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                     max_lost_share: float = MAX_LOST_SHARE) -> Column:
    """A struct of a text's counts, its text without failing lines, and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), lost_share (double),
    clean_text (string), base_failed, kept (boolean). A missing text counts as empty and is rejected.
    """
    text = F.coalesce(text, F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        full = F.filter(lines, has_word)
        return F.struct(
            let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(lines, lambda x: ~has_word(x) | ~line_fails(x)), "\n").alias("clean_text"))

    def verdict(m: Column) -> Column:
        w, lines = m["w"], m["l"]
        failed = (w["n_words"] < min_words) | (w["n_repeat_words"] * 100 > w["n_words"] * max_repeated_percent)
        lost = 1 - F.length(lines["clean_text"]) / F.greatest(F.length(text), F.lit(1))
        n_symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            n_symbols.cast("long").alias("n_symbols"), lines["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"), lost.alias("lost_share"),
            lines["clean_text"].alias("clean_text"), failed.alias("base_failed"),
            (~failed & (lost <= max_lost_share)).alias("kept"))

    both = F.struct(let(words_of(text), of_words).alias("w"), let(F.split(text, "\n", -1), of_lines).alias("l"))
    return let(both, verdict)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents with their failing lines removed; same columns, ``n_chars`` brought up to date.

    Rows are judged one by one: repeated rows are all kept or all dropped, and rows without text go.
    """
    q = free_name(docs, "quality")
    # As a generator's output, the measures are computed once, not again for the filter and each column.
    judged = docs.select("*", F.explode(F.array(quality_measures(F.col("text")))).alias(q)).where(F.col(q)["kept"])
    changed = {"text": F.col(q)["clean_text"], "n_chars": F.length(F.col(q)["clean_text"]).cast("long")}
    return judged.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: counts, the share of text in failing lines, and whether the document is kept."""
    docs = read_table(spark, source_dir, "documents")
    q = quality_measures(F.col("text"))
    return docs.select("doc_id", q.alias("q")).select(
        "doc_id", *[F.col("q")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                     "n_repeat_words", "base_failed", "kept", "lost_share")])
