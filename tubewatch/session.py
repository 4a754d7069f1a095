"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes, splits
# skewed shuffle partitions and coalesces small ones.  Streaming state lives in
# RocksDB, off the JVM heap, so per-channel and per-hour state can grow past
# executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tubewatch",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder: executors on
    other hosts could not see it, and a lost executor would lose its state.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except PySparkException:
        folder = None  # a Spark Connect session has no SparkContext
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs "
            "that write intermediate tables or streaming checkpoints")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tubewatch-{purpose}-{uuid.uuid4().hex[:12]}"
