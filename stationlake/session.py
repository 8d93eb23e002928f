"""Session helpers: building a session for local runs and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stationlake",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution turned on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(LOCAL_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; when that
    is unset the session's warehouse folder is used, which a cluster also keeps on
    shared storage. The answer stays the same for the whole session, so streams find their
    state again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_scoped_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex])
