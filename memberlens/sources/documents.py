"""Records stored as JSON documents: write, read back typed or as (id, field map), and search."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.functions.text import words
from memberlens.plans.storage import VersionedTable


def write_documents(df: DataFrame, table: VersionedTable, meta: dict | None = None) -> str:
    """Store every row as one JSON document (NULL columns left out); returns the folder."""
    record = table.commit_with(lambda path: df.write.mode("errorifexists").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path), meta)
    return f"{table.path}/{record['version_dir']}"


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Documents bound to a record type; absent fields read as NULL."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def read_document_fields(spark: SparkSession, path: str, id_field: str = "id") -> DataFrame:
    """Documents as (id, fields): every other field's value as text, integers in plain digits."""
    m = F.from_json(F.col("value"), "map<string,string>")
    return spark.read.text(path).select(m.alias("m")).select(
        F.col("m")[id_field].cast("bigint").alias(id_field),
        F.map_filter("m", lambda k, v: k != F.lit(id_field)).alias("fields"))


def assert_same_rows(left: DataFrame, right: DataFrame) -> None:
    """Raise unless the two DataFrames hold the same multiset of rows (checked on the cluster)."""
    if not (left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()):
        raise AssertionError("documents read back differ from the rows written")


def search_documents(docs: DataFrame, text_field: str, words_any: Iterable[str], range_field: str,
                     lo, hi, id_field: str = "id") -> DataFrame:
    """Documents sharing a word with ``words_any`` or with ``range_field`` in [lo, hi].

    Returns (id, json) with the document's non-NULL fields.
    """
    wanted = sorted({w.lower() for w in words_any})
    arr = F.array(*[F.lit(w) for w in wanted]) if wanted else F.array().cast("array<string>")
    by_text = F.coalesce(F.arrays_overlap(words(F.col(text_field)), arr), F.lit(False))
    by_range = F.coalesce(F.col(range_field).between(lo, hi), F.lit(False))
    hits = docs.where(by_text | by_range)
    return hits.select(F.col(id_field), F.to_json(F.struct(*docs.columns)).alias("json"))


DOCUMENT_FIELDS_SQL = """
SELECT id, map_from_entries(list_filter([
    {'k': 'member_id', 'v': CAST(member_id AS VARCHAR)},
    {'k': 'create_user_id', 'v': CAST(create_user_id AS VARCHAR)},
    {'k': 'feedback_content', 'v': feedback_content},
    {'k': 'feedback_type', 'v': CAST(feedback_type AS VARCHAR)}], lambda x: x.v IS NOT NULL)) AS fields
FROM feedback
"""
