"""Session construction and the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    On a cluster pass no master and let spark-submit decide; the shuffle
    partition count is left to the cluster configuration and AQE coalescing.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, merge staging and written marts live below it, so
    that they survive the loss of any executor.  The setting is read from the
    session; a job refuses to run without it rather than fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the shared root where ``job`` keeps its state for the input ``source`` from run to run."""
    return f"{shared_root(spark)}/tidewater/{job}/{hashlib.md5(source.rstrip('/').encode()).hexdigest()}"
