"""Tables the jobs store, replaced all at once.

Each write goes to a new version folder; the version becomes the table only when
a small commit marker naming it is created afterwards. A job stopped before its
marker leaves the previous version as the table, and a reader never sees a half
written one. Old versions are kept; expiring them is left to the storage's
retention rules, since a job removes only what it made in the same run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from memberlens.session import scratch_path

_MARKER = "_commit_"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Steps that follow neither compute it again nor hold memory for it in the same tasks.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _markers(self) -> list[tuple[int, str]]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(_MARKER):
                out.append((int(name[len(_MARKER):]), st.getPath().toString()))
        return sorted(out)

    def _read_marker(self, marker: str) -> dict:
        fs, jvm = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(marker))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def current(self) -> dict | None:
        """The commit record of the current version, or None before the first commit."""
        markers = self._markers()
        return self._read_marker(markers[-1][1]) if markers else None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        record = self.current()
        if record is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path}/{record['version_dir']}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               meta: dict | None = None) -> dict:
        """Write ``df`` as the new version and make it current; returns the commit record."""
        def write(path: str) -> None:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return self._commit(write, meta)

    def commit_text(self, lines: DataFrame, meta: dict | None = None) -> dict:
        """Like ``commit`` for a one-column DataFrame written as UTF-8 text lines."""
        return self._commit(lambda path: lines.write.mode("errorifexists").text(path), meta)

    def commit_with(self, write, meta: dict | None = None) -> dict:
        """Like ``commit`` with a caller's writer: ``write(path)`` writes the new version there."""
        return self._commit(write, meta)

    def current_path(self) -> str:
        record = self.current()
        if record is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return f"{self.path}/{record['version_dir']}"

    def _commit(self, write, meta: dict | None) -> dict:
        markers = self._markers()
        number = markers[-1][0] + 1 if markers else 1
        version_dir = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
        write(f"{self.path}/{version_dir}")
        fs, jvm = self._fs()
        while True:
            record = {"version": number, "version_dir": version_dir, **(meta or {})}
            marker = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{_MARKER}{number:08d}")
            try:
                out = fs.create(marker, False)
            except Exception as exc:
                # Another writer committed this number first: take the next one.
                if "FileAlreadyExists" not in str(exc) and not fs.exists(marker):
                    raise
                markers = self._markers()
                number = max(number, markers[-1][0] if markers else 0) + 1
                continue
            try:
                out.write(bytearray(json.dumps(record).encode("utf-8")))
            finally:
                out.close()
            return record
