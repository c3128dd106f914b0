"""Session settings and scratch space shared by the jobs.

All timestamps in this library are UTC instants; date and minute derivations
use the session time zone, so every job pins it to UTC.  Intermediate tables
(layers, staged merges, per-day history states) are written under the shared
folder named by ``spark.checkpoint.dir`` so that a lost executor never loses
a materialised step; a local folder is only created when the setting is unset,
as in single-machine runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, AQE, dynamic overwrite)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/tickloom/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local helpers can use a Spark path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def builder(app: str = "tickloom", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs expect; used by CLI runs and tests."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for key, value in UTC_SETTINGS.items():
        b = b.config(key, value)
    b = b.config("spark.ui.enabled", "false")
    b = b.config("spark.sql.ansi.enabled", "true")
    if os.environ.get("TICKLOOM_SHUFFLE_PARTITIONS"):
        b = b.config("spark.sql.shuffle.partitions", os.environ["TICKLOOM_SHUFFLE_PARTITIONS"])
    return b
