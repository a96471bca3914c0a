"""Warehouse jobs: snapshot imports, text copies, document stores and source validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import validation
from memberlens.plans.storage import VersionedTable
from memberlens.schemas import FEEDBACK
from memberlens.session import table_path
from memberlens.sources import documents
from memberlens.sources.tables import Sources, input_fingerprint, read_source
from memberlens.sources.warehouse import import_source_folder, warehouse_text_roundtrip

__all__ = ["import_snapshot", "warehouse_text_roundtrip", "document_roundtrip", "search_documents",
           "validate_sources"]


def import_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the ten source tables into the warehouse; rows copied per table."""
    return import_source_folder(spark, source_dir)


FEEDBACK_DOCUMENTS = "feedback_documents"


def store_feedback_documents(spark: SparkSession, source_dir: str) -> str:
    """Store the feedback rows as JSON documents, checking the typed read-back; returns the folder."""
    feedback = read_source(spark, source_dir, "feedback")
    path = documents.write_documents(feedback, VersionedTable(spark, table_path(spark, FEEDBACK_DOCUMENTS)),
                                     {"checked_inputs": input_fingerprint(spark, source_dir, ("feedback",))})
    documents.assert_same_rows(documents.read_documents(spark, path, FEEDBACK), feedback)
    return path


def stored_feedback_documents(spark: SparkSession, source_dir: str) -> str:
    """The folder of the stored feedback documents, written anew only if the feedback files changed."""
    table = VersionedTable(spark, table_path(spark, FEEDBACK_DOCUMENTS))
    current = table.current()
    if current and current.get("checked_inputs") == input_fingerprint(spark, source_dir, ("feedback",)):
        return table.current_path()
    return store_feedback_documents(spark, source_dir)


def document_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feedback stored as documents and read back as (id, text fields)."""
    return documents.read_document_fields(spark, store_feedback_documents(spark, source_dir))


def search_documents(spark: SparkSession, source_dir: str, words=("cup",), lo: int = 2, hi: int = 3) -> DataFrame:
    """Stored feedback documents with a word of ``words`` or a type from lo to hi, as JSON."""
    docs = documents.read_documents(spark, stored_feedback_documents(spark, source_dir), FEEDBACK)
    return documents.search_documents(docs, "feedback_content", words, "feedback_type", lo, hi)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the source rows against the codes and links; store and return the quarantined rows."""
    bad = validation.quarantine(Sources(spark, source_dir))
    table = VersionedTable(spark, table_path(spark, "quarantine"))
    table.commit(bad, partition_by=["table_name"])
    return table.read().select("table_name", "row_id", "rule")
