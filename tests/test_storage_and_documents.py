"""Atomic table versions, keyed merges, attribute history and document/text round trips."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from memberlens.plans.storage import VersionedTable
from memberlens.session import table_path
from memberlens.schemas import FEEDBACK, MEMBER
from memberlens.sources import documents
from memberlens.sources.tables import read_source
from memberlens.sources.warehouse import TEXT_OPTIONS, read_delimited


def fresh(spark, name):
    return VersionedTable(spark, f"{tempfile.mkdtemp(prefix='tables-')}/{name}")


def test_failed_commit_keeps_previous_version(spark):
    t = fresh(spark, "t")
    t.commit(spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        t.commit(broken)
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2]
    t.commit(spark.range(2))
    assert sorted(r.id for r in t.read().collect()) == [0, 1]


def test_documents_round_trip_exactly(spark, odd):
    feedback = read_source(spark, odd, "feedback")
    path = documents.write_documents(feedback, fresh(spark, "docs"))
    typed = documents.read_documents(spark, path, FEEDBACK)
    documents.assert_same_rows(typed, feedback)
    fields = {r.id: r.fields for r in documents.read_document_fields(spark, path).collect()}
    for r in feedback.collect():
        f = fields[r.id]
        assert f.get("feedback_content") == r.feedback_content
        assert (int(f["member_id"]) if "member_id" in f else None) == r.member_id
        assert all(v is not None for v in f.values())


def test_search_is_the_union_of_word_and_range_hits(spark, odd):
    docs = read_source(spark, odd, "feedback")
    both = {r.id for r in documents.search_documents(docs, "feedback_content", ["CUP", "cup"], "feedback_type", 2, 3).collect()}
    words = {r.id for r in documents.search_documents(docs, "feedback_content", ["cup"], "feedback_type", 9, 8).collect()}
    ranged = {r.id for r in documents.search_documents(docs, "feedback_content", [], "feedback_type", 2, 3).collect()}
    assert both == words | ranged and words and ranged


def test_warehouse_text_keeps_text_exactly(spark):
    # Made-up member rows with tabs, quotes, spaces, Unicode and empty values.
    rows = [(1, "  padded ", None, "1", "", 3, 1, "a\tb", 1, dt.datetime(2026, 1, 1, 1, 2, 3, 456789), None),
            (2, 'say "hi"\nnext', "********", "null", "5550", None, None, "秋云", 0, None, None)]
    df = spark.createDataFrame(rows, MEMBER)
    path = f"{tempfile.mkdtemp(prefix='text-')}/member"
    df.write.options(**TEXT_OPTIONS).csv(path)
    back = {r.id: r for r in read_delimited(spark, path, MEMBER).collect()}
    assert back[1].name == "  padded " and back[1].phone == "" and back[1].mp_open_id == "a\tb"
    assert back[1].create_time == dt.datetime(2026, 1, 1, 1, 2, 3, 456789)
    assert back[2].name == 'say "hi"\nnext' and back[2].sex is None and back[2].mp_open_id == "秋云"


def test_concurrent_commits_both_land(spark):
    import threading
    t = fresh(spark, "race")
    errors = []

    def commit(n):
        try:
            VersionedTable(spark, t.path).commit(spark.range(n))
        except Exception as exc:
            errors.append(exc)

    threads = [threading.Thread(target=commit, args=(n,)) for n in (2, 3, 4)]
    for th in threads:
        th.start()
    for th in threads:
        th.join()
    assert not errors
    assert t.current()["version"] == 3 and t.read().count() in (2, 3, 4)


def test_failed_table_copy_keeps_its_previous_copy(spark):
    from memberlens.sources.warehouse import import_snapshot
    root = tempfile.mkdtemp(prefix="wh-")
    good, other = spark.range(3), spark.range(5)
    first = {r.table_name: r.rows_copied for r in import_snapshot(spark, {"A": good, "b": other}, root).collect()}
    assert first == {"a": 3, "b": 5}
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    second = {r.table_name: r.rows_copied for r in import_snapshot(spark, {"A": spark.range(7), "b": broken}, root).collect()}
    assert second == {"a": 7, "b": None}
    assert VersionedTable(spark, f"{root}/b").read().count() == 5


def test_a_second_search_reads_the_documents_of_the_first(spark, odd, sf001):
    from memberlens.plans import warehouse
    stored = VersionedTable(spark, table_path(spark, warehouse.FEEDBACK_DOCUMENTS))
    warehouse.search_documents(spark, odd)
    version = stored.current()["version"]
    warehouse.search_documents(spark, odd, words=("late",))
    assert stored.current()["version"] == version
    warehouse.search_documents(spark, sf001)
    assert stored.current()["version"] == version + 1
