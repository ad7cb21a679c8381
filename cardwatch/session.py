"""Session settings and the shared work folder.

All jobs interpret times in UTC, so the session time zone is pinned to UTC
before any plan is built.  Jobs that persist state (stream checkpoints, model
bundles, incremental outputs) keep it under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardwatch", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; event times in every table are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode (tests, a laptop) one fresh local folder per application is
    used; on a cluster an unset folder is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that keep state")
        folder = _LOCAL_FOLDERS.get(sc.applicationId)
        if folder is None:
            folder = tempfile.mkdtemp(prefix="cardwatch-")
            _LOCAL_FOLDERS[sc.applicationId] = folder
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store Spark reads ``path`` from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")

