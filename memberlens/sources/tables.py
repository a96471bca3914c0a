"""Scan the shop's source tables with declared schemas, from a folder or from the catalog.

A source is the folder that holds one ``<table>.parquet`` file or folder per table, or ``catalog:<database>``
for the catalog tables ``<database>.<table>``. Every job takes either.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.schemas import SOURCE_TABLES

CATALOG = "catalog:"


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Source table ``name`` bound to its declared schema; a value that a catalog table's type can't give is an error."""
    schema = SOURCE_TABLES[name]
    if source_dir.startswith(CATALOG):
        table = spark.table(f"{source_dir.removeprefix(CATALOG)}.{name}")
        return table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_location(source_dir, name))


def input_fingerprint(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> str:
    """Paths, sizes and modification times of the input files: changes when any input does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    paths = {n: [table_location(source_dir, n)] for n in names}
    if source_dir.startswith(CATALOG):
        paths = {n: read_source(spark, source_dir, n).inputFiles() for n in names}
    for path in (p for n in names for p in paths[n]):
        p = jvm.org.apache.hadoop.fs.Path(path)
        files = p.getFileSystem(conf).listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()


def register_source_folder(spark: SparkSession, source_dir: str, database: str,
                           names: tuple[str, ...] = tuple(SOURCE_TABLES)) -> str:
    """Make a folder's tables known to the catalog as ``<database>.<table>``, without copying; returns the source.

    Tables that the database already has stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", table_location(source_dir, name), "parquet", SOURCE_TABLES[name])
    return CATALOG + database


class Sources:
    """Lazy access to the tables of one source: ``Sources(spark, d).member``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def profile_inputs(self) -> dict[str, DataFrame]:
        """The seven tables the member profile is built from."""
        names = ("member", "sales_order", "order_item", "coupon", "coupon_claim", "delivery", "feedback")
        return {n: read_source(self.spark, self.source_dir, n) for n in names}
