"""Session settings and shared storage for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time; times are
# UTC; the RocksDB state store keeps streaming state (counted paths, running
# counts, window counts) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tallybayes",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Checkpoints, job outputs and streaming state go below it, so every
    executor sees them and they outlive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tallybayes/{name}-{uuid.uuid4().hex}"
