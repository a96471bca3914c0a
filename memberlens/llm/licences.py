"""Licence scan: find licence notices in texts through a positional index of their rarest words.

Each template (a notice's wording with a label) is indexed under its rarest word, by document
frequency over all texts scanned. Where a text has such a word, the template's own position of the
word says where the notice would start; the template fits there if its key phrase stands at exactly
the expected places. The score is the share of the template's words that match in place. Frequent
words of a notice ("this", "under") are thus never looked up. Only the few word frequencies reach
Spark's driver; the scan itself is a column expression over one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import let, read_table

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its wording, and the phrase in it that must be there word by word."""

    label: str
    wording: str
    key_phrase: str

    @property
    def words(self) -> list[str]:
        return self.wording.lower().split()

    @property
    def key(self) -> list[str]:
        return self.key_phrase.lower().split()

    @property
    def key_start(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.key)


#: Names of licence families; a text that has one of these phrases gets its label.
FAMILIES = tuple(Template(label, phrase, phrase) for phrase, label in (
    ("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")))


def _gnu_notices() -> list[Template]:
    """Notices of the GNU licences, with the version after the name or as in the notice the licences recommend."""
    found = []
    for label, name, versions in (("gpl", "general", ("2", "3")), ("lgpl", "lesser general", ("2.1", "3")),
                                  ("lgpl", "library general", ("2",)), ("agpl", "affero general", ("3",))):
        for version in versions:
            words = version.replace(".", " ")
            for form in (f"version {words}", f"v{words}", f"as published by the free software foundation either version {words}"):
                phrase = f"gnu {name} public license {form}"
                found.append(Template(f"{label}-{version if '.' in version else version + '.0'}",
                                      f"this work is licensed under the {phrase}", phrase))
        if label != "gpl":
            found.append(Template(label, f"licensed under the gnu {name} public license", f"gnu {name} public license"))
    return found


def _creative_commons_notices() -> list[Template]:
    """Notices with the full names of the Creative Commons licences, in the spellings of their versions."""
    nc, sa, nd = ("noncommercial", "non commercial"), ("sharealike", "share alike"), ("noderivatives", "noderivs", "no derivatives")
    names = {"cc-by": [""], "cc-by-sa": sa, "cc-by-nc": nc, "cc-by-nd": nd,
             "cc-by-nc-sa": [f"{a} {b}" for a, b in zip(nc, sa)], "cc-by-nc-nd": [f"{nc[0]} {x}" for x in nd]}
    found = [Template("creative-commons", "licensed under a creative commons attribution", "creative commons attribution")]
    for label, spellings in names.items():
        for spelling in spellings:
            for version in ("4.0", "3.0"):
                phrase = " ".join(f"creative commons attribution {spelling} {version}".replace(".", " ").split())
                found.append(Template(f"{label}-{version}", f"licensed under a {phrase}", phrase))
    return found


#: Notices that name a certain version or condition.
NOTICES = (
    *_gnu_notices(),
    *_creative_commons_notices(),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("mpl-2.0", "subject to the mozilla public license version 2 0", "mozilla public license version 2 0"),
    Template("mpl-1.1", "subject to the mozilla public license version 1 1", "mozilla public license version 1 1"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "distribute this software for any purpose with or without fee is hereby granted"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("mit-notice", "released under the mit license", "under the mit license"),
    Template("all-rights-reserved", "copyright all rights reserved", "all rights reserved"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
)


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def key_word_frequencies(texts: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """In how many texts each word of the key phrases occurs; one entry per word at most."""
    vocabulary = sorted({w for t in templates for w in t.key})
    present = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary)))
    counts = texts.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _rarest(template: Template, frequency: dict[str, int]) -> list[int]:
    """Places, in the key phrase, of its two rarest different words."""
    order = sorted(range(len(template.key)), key=lambda i: (frequency[template.key[i]], i))
    return [order[0], next(i for i in order if template.key[i] != template.key[order[0]])]


def licence_places(words: Column, templates: tuple[Template, ...], frequency: dict[str, int]) -> Column:
    """array<struct<label, start, score>>: each place in ``words`` where a template's key phrase stands.

    ``start`` is the phrase's first word, counted from 0; ``score`` is the share of the whole wording
    that matches around it.
    """
    rare = [_rarest(t, frequency) for t in templates]
    indexed = sorted({t.key[i] for t, places in zip(templates, rare) for i in places})

    def of_hits(hits: Column) -> Column:
        def places(t: Template, at: list[int]) -> Column:
            starts = [F.transform(F.filter(hits, lambda p: F.get(words, p) == t.key[i]), lambda p: p - i) for i in at]
            whole = lambda start: reduce(and_, [F.get(words, start + i) == w for i, w in enumerate(t.key)])
            share = lambda start: reduce(add, [
                F.coalesce(F.get(words, start - t.key_start + i) == w, F.lit(False)).cast("int")
                for i, w in enumerate(t.words)]) / len(t.words)
            return F.transform(F.filter(F.array_intersect(*starts), whole), lambda start: F.struct(
                F.lit(t.label).alias("label"), start.alias("start"), share(start).alias("score")))

        return F.concat(*[places(t, at) for t, at in zip(templates, rare)])

    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(indexed), i)))
    empty = F.array().cast("array<struct<label: string, start: int, score: double>>")
    return let(hits, lambda h: F.when(F.size(h) == 0, empty).otherwise(of_hits(h)))


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = FAMILIES + NOTICES) -> DataFrame:
    """doc_id, n_words and ``places`` (see :func:`licence_places`) of every row of ``docs``.

    A missing or empty text has no words and no places; repeated rows give repeated results.
    """
    frequency = key_word_frequencies(docs.select("text"), templates)
    found = let(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), licence_places(words, templates, frequency).alias("places")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.n_words", "found.places")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence families and notices named in each document, where the families stand, and how sure that is.

    The score is that of the best matching notice; a family's name alone, which may be a mere mention,
    gives 0.5.
    """
    families = [t.label for t in FAMILIES]
    is_family = lambda p: p["label"].isin(families)
    starts = F.transform("families", lambda p: p["start"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    score = F.transform("places", lambda p: F.when(is_family(p), 0.5).otherwise(p["score"]))
    return scan_licences(read_table(spark, source_dir, "documents")).withColumn(
        "families", F.filter("places", is_family)).select(
        "doc_id", "n_words", F.size("families").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("families")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(score), F.lit(0.0)).alias("score"))
