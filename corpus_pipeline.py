"""Preparation of a training corpus: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on what the stage before it kept. The first four
return documents; the last one their tokens.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from memberlens.llm import byte_bpe, decontaminate, line_dedup, quality, simhash
from memberlens.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes bad lines, and documents that are short, repetitive or mostly bad lines."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one occurrence of each line that several documents share."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain items of the benchmark table."""
    return decontaminate.drop_leaked_documents(docs, read_table(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with the number of tokens and digests that show the text can be restored."""
    return byte_bpe.token_digests(docs, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, storing the result of each."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
