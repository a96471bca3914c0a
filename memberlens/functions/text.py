"""Words of free text, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` as an array of strings (NULL for NULL text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
