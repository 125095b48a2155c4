"""Spark session and shared working-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "equilake", shared_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect to run.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime, session time is UTC, and the web UI stays off. ``shared_dir``
    is the folder for tables that jobs write, which all executors must share;
    without it, and without ``shuffle_partitions``, Spark's own settings hold.
    """
    builder = SparkSession.builder
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shared_dir is not None:
        builder = builder.config(CHECKPOINT_CONF, shared_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    A machine's own folder won't do on a cluster, so none is made up.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share, "
                         "for instance with build_session(shared_dir=...)")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = os.path.join(shared_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
