"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
# Python call-site capture is off: it costs several JVM round trips per column
# expression, which dominates building the plans of the large rule suites.
TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  app_name: str = "vigilo") -> SparkSession:
    """Build (or reuse) a local session with the library's tuning.

    ``checkpoint_dir`` is only applied when the environment does not already
    name one in ``spark.checkpoint.dir``.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", os.environ.get("VIGILO_DRIVER_MEMORY", "8g"))
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in TUNING.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder for job outputs.

    Jobs that write files (exports, staged copies, stream state) default to
    this location so every executor sees the same storage.
    """
    base = configured_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return "/".join([base.rstrip("/"), "vigilo", *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return work_dir(spark, job, uuid.uuid4().hex)
