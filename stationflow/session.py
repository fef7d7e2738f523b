"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "stationflow.work.dir"


def build_session(master: str = "local[*]", app_name: str = "stationflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Adaptive execution re-plans joins at runtime: a join side is broadcast only
    after its materialised size is measured under the broadcast threshold, and
    skewed shuffle partitions are split.  Times carry no zone, so the session
    zone is pinned to UTC for any conversion that still happens.  Joins may reuse
    a partitioning by some of their keys, so the station grid stays in place.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def work_dir(spark: SparkSession) -> str:
    """The folder where jobs write reports, tables, models and checkpoints.

    It is taken from ``stationflow.work.dir`` or, failing that, from the
    cluster's ``spark.checkpoint.dir``, which must be a shared folder every
    executor can reach.  Only a local-mode session without either setting gets
    a fresh private folder, which is then also used as its checkpoint folder.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        path = checkpoint.rstrip("/") + "/stationflow"
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (a shared folder) or stationflow.work.dir "
                "before running stationflow jobs on a cluster")
        path = tempfile.mkdtemp(prefix="stationflow-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's outputs below :func:`work_dir`."""
    return work_dir(spark).rstrip("/") + "/" + name


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder below :func:`work_dir` that no earlier run has used."""
    return job_dir(spark, f"{name}/{uuid.uuid4().hex[:12]}")
