"""Spark session settings and the shared working folder.

Evaluations compare timestamps against UTC day boundaries, so sessions built here pin the
session time zone to UTC; the operators themselves compute boundaries from epoch
microseconds and do not depend on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows of a stream that wait for their partners are kept on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "claimbench", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the library expects.

    ``master`` is only set when given, so ``spark-submit`` keeps control on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their durable outputs and lineage cuts below it. When the setting is absent
    and Spark runs in local mode, a fresh folder is created and registered; on a cluster an
    absent setting is an error, because a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimbench-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared working folder, for output named ``name``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to the new folder ``folder`` and read back, so that several uses compute it once."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local folder Spark wrote."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
