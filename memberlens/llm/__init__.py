"""Preparation of text collections for language models: filtering, deduplication, scans and token output.

Operators take DataFrames and return DataFrames. Documents are rows with an integer ``doc_id`` and
a ``text``; a missing text counts as an empty one, and other columns are ignored or passed through.
Every module ends with a job taking ``(spark, folder)`` that applies its operator to a whole table.
"""
