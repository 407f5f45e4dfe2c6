"""Session construction and the shared work folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps, adaptive query
# execution (coalescing small shuffles, splitting skewed join partitions) and
# Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "recordyard", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume. The number
    of shuffle partitions stays as the cluster has it unless given."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Jobs that write side outputs (snapshots, reject tables) or cut lineage put
    them under this folder, so every executor can read them back after a
    failure. It is read from the session and never invented here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/recordyard/{job}-{uuid.uuid4().hex}"
