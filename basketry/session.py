"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

# Settings every job relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes, splits skewed join partitions, and a fixed UTC zone keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state lives in RocksDB on local disk instead of executor memory: the
    # click-stream dedup keeps one state row per event id for good.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
}


def build_session(master: str | None = None, app_name: str = "basketry",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; locally pass e.g. "local[8]".
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so every executor can read them
    back after a restart. Raises when the setting is missing: a machine-local fallback
    would break on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/basketry/{job}/{uuid.uuid4().hex}"
