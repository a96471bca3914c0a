"""Warehouse copies of the shop database: snapshot imports and tab-delimited text tables.

An import copies whole source tables into same-named warehouse tables. Each
table is committed on its own (see ``plans.storage``), so a failed copy leaves
that table's previous version in place and a rerun replaces, never appends.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from memberlens.plans.storage import VersionedTable
from memberlens.schemas import SNAPSHOT_TABLES, SOURCE_TABLES
from memberlens.session import table_path
from memberlens.sources.tables import read_source

# Options of the warehouse's text format: tab-separated, `null` for a missing
# value, text kept exactly as stored (no trimming), timestamps with microseconds.
TEXT_OPTIONS = {
    "sep": "\t",
    "nullValue": "null",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as warehouse text to a new folder ``path`` (an existing one is an error).

    To replace a table, write a new version with ``plans.storage.VersionedTable``.
    """
    df.write.mode("errorifexists").options(**TEXT_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read warehouse text bound to ``schema``; ``null`` reads as NULL."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 1) -> DataFrame:
    """Read one database table over JDBC, split into ``partitions`` ranges of a numeric key.

    Credentials come from the caller's ``properties``.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def import_snapshot(spark: SparkSession, sources: dict[str, DataFrame | Callable[[], DataFrame]],
                    warehouse: str | None = None) -> DataFrame:
    """Copy every source table to the warehouse table of the same name.

    A source may be a function that opens it. Returns (table_name, rows_copied); a
    table that can't be opened or copied keeps its previous version and reports NULL rows.
    """
    results = []
    for name, source in sorted(sources.items()):
        target = VersionedTable(spark, f"{warehouse.rstrip('/')}/{name}" if warehouse else table_path(spark, name))
        try:
            target.commit(source() if callable(source) else source)
            results.append((name.lower(), target.read().count()))
        except Exception:
            logging.getLogger(__name__).exception("copy of %s failed; its previous version stays", name)
            results.append((name.lower(), None))
    return spark.createDataFrame(results, "table_name string, rows_copied bigint")


def import_source_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import every table of the shop database found in ``source_dir``, with declared schemas."""
    sources = {name: partial(read_source, spark, source_dir, name) for name in SNAPSHOT_TABLES}
    return import_snapshot(spark, sources, table_path(spark, "warehouse"))


def warehouse_text_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the member table as warehouse text and read it back with its declared schema.

    The text 'null' and a missing value are the same in this format, so both
    read back as NULL.
    """
    member = read_source(spark, source_dir, "member")
    table = VersionedTable(spark, table_path(spark, "warehouse_text/member"))
    record = table.commit_with(lambda path: write_delimited(member, path))
    return read_delimited(spark, f"{table.path}/{record['version_dir']}", SOURCE_TABLES["member"])


WAREHOUSE_TEXT_MEMBER_SQL = """
SELECT id, nullif(name, 'null') AS name, nullif(password, 'null') AS password, nullif(sex, 'null') AS sex,
       nullif(phone, 'null') AS phone, address_default_id, member_channel, nullif(mp_open_id, 'null') AS mp_open_id,
       status, create_time, update_time
FROM member
"""


# Rows an import of the ten source tables copies, stated in SQL (used to test the job).
IMPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_copied FROM {name}" for name in SNAPSHOT_TABLES)
