"""Session set-up and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as
HDFS or an object store), so a lost executor never takes data with it.
Only a local-mode session without that setting gets a fresh temporary
folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def create_session(master: str = "local[*]", app_name: str = "threadlens", shuffle_partitions: int = 8,
                   **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    Text cleaning and scoring cost CPU per byte, so adaptive execution may
    coalesce shuffle partitions only down to 256 KB; larger minimums would
    leave cores idle on text stages of modest size.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    current = current or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local") or sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for ``name`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "threadlens", f"{name}-{uuid.uuid4().hex[:12]}")
