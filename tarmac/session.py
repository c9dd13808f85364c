"""Session helpers: building a local session and locating shared storage.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach). Only a
local session without that setting gets a private folder, registered as its
checkpoint directory; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tarmac") -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the session's checkpoint directory."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    local = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under shared storage for one run of a job."""
    return f"{storage_root(spark)}/tarmac-runs/{job}-{uuid.uuid4().hex[:12]}"
