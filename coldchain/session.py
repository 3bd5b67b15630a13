"""Session settings the library relies on, and where jobs keep their files.

All day, hour and month buckets are UTC, so every job pins the session time
zone to UTC before it builds a plan (Spark binds the zone when a DataFrame is
analysed, so later changes do not alter plans already built).

Jobs that write tables or checkpoints work under one shared folder: the
``spark.checkpoint.dir`` the cluster names. Only when the session has none (a
local test run) do we make one, and never on a cluster's local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that matter for correctness or scale on any cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "coldchain", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every bucket we report."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). If neither is set, a session on a single machine gets a fresh
    temporary folder; on a cluster that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="coldchain-")
    spark.sparkContext.setCheckpointDir(conf_dir)
    return (spark.sparkContext.getCheckpointDir() or conf_dir).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, unique, under the shared folder."""
    path = f"{shared_dir(spark)}/coldchain-runs/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_made_here: set[str] = set()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A folder like :func:`new_run_dir` that :func:`discard` may remove again in this run."""
    path = new_run_dir(spark, label)
    _made_here.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_dir` made in this run; any other path is refused."""
    if path not in _made_here:
        raise ValueError(f"{path} was not made by this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made_here.remove(path)
