"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hazecast") -> SparkSession:
    """Session with the settings every job here assumes.

    The session time zone is pinned to UTC: local wall-clock hours are kept as
    ``TIMESTAMP_NTZ`` and must never shift with the machine's zone. Adaptive
    execution re-plans joins and coalesces partitions at run time, and splits
    skewed join partitions (one location can be polled far more often than the
    others).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, for lineage cuts and job state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting (tests, a laptop) gets a fresh private folder; on a cluster an unset
    folder is an error, because a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="hazecast-")
    sc.setCheckpointDir(folder)
    return folder
