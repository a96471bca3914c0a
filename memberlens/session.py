"""Session helpers: where jobs keep checkpoints and tables, and a local session.

Jobs never create their own session; they take the caller's. The folders they
write to come from the session's settings so that a cluster can point them at
shared storage:

* ``spark.checkpoint.dir`` - where lineage is cut (``DataFrame.checkpoint``).
* ``memberlens.warehouse.dir`` - where the jobs store their tables; defaults to
  ``<spark.sql.warehouse.dir>/memberlens``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "memberlens.warehouse.dir"


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs store."""
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/memberlens"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a developer's local session), a folder under
    the job warehouse is registered, which is shared storage whenever the
    warehouse is.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint folder for one run's intermediate output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "memberlens", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A single-machine session for development, tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
