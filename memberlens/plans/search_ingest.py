"""Load plain-text search logs, as they arrive in day folders, into typed tables: each day once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans.storage import VersionedTable
from memberlens.session import table_path
from memberlens.sources.search_log import parse_lines, read_text_lines

TABLE = "search_log_text"
LINES = "log_day date, time string, cookie string, query string, rank int, click int, url string"
QUARANTINE = "log_day date, line string"


class SearchLogTables:
    """The typed lines and the quarantined ones, both partitioned by load and day.

    The commit record lists the loads and the days that belong to the tables, so a load appears in both at once or, if it was
    stopped, in neither. Loads go one at a time.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, path or table_path(spark, TABLE))

    def loaded_days(self) -> set[str]:
        return set((self.table.current() or {}).get("days", []))

    def lines(self) -> DataFrame:
        """The readable lines, typed."""
        return self._read("lines", LINES)

    def quarantine(self) -> DataFrame:
        """The unreadable lines, unchanged."""
        return self._read("quarantine", QUARANTINE)

    def load(self, folder: str) -> list[str]:
        """Load the days of ``folder`` that aren't loaded yet; returns them."""
        current = self.table.current() or {"days": [], "loads": []}
        days = sorted(day_folders(self.spark, folder) - set(current["days"]))
        if not days:
            return []
        paths = [f"{folder.rstrip('/')}/log_day={day}" for day in days]
        raw = read_text_lines(self.spark, paths, folder)
        readable = is_readable(F.col("query"), F.col("rank"), F.col("click"))
        parsed = parse_lines(raw, keep_line=True)

        load = f"{days[0]}-{uuid.uuid4().hex}"
        parts = {"lines": parsed.where(readable).drop("line"), "quarantine": parsed.where(~readable).select("log_day", "line")}

        def write(_: str) -> None:
            for part, rows in parts.items():
                rows.write.partitionBy("log_day").parquet(f"{self.table.path}/{part}/load={load}")

        self.table.commit_with(write, {"days": sorted(current["days"] + days), "loads": current["loads"] + [load]})
        return days

    def _read(self, part: str, schema: str) -> DataFrame:
        record = self.table.current()
        if record is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.table.path}/{part}")
        return rows.where(F.col("load").isin(record["loads"])).select(*[f.split()[0] for f in schema.split(", ")])


def is_readable(query: Column, rank: Column, click: Column) -> Column:
    return query.isNotNull() & rank.isNotNull() & click.isNotNull()


def day_folders(spark: SparkSession, folder: str) -> set[str]:
    """The days for which ``folder`` has a subfolder ``log_day=YYYY-MM-DD``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return {name.removeprefix("log_day=") for name in names if name.startswith("log_day=")}


def ingest_search_logs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the new days of ``folder`` and report all loaded ones: lines, those loaded and those in quarantine."""
    tables = SearchLogTables(spark, path)
    tables.load(folder)
    both = (tables.lines().select("log_day", F.lit(1).alias("loaded"))
            .unionByName(tables.quarantine().select("log_day", F.lit(0).alias("loaded"))))
    return both.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("loaded").cast("bigint").alias("loaded"),
        F.sum(1 - F.col("loaded")).cast("bigint").alias("quarantined"))
