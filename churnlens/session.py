"""Session settings and the shared working folder.

Jobs that store tables (the ETL, exports, model files, streaming state)
write under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), never a
machine-local temporary folder. Callers may pass an explicit folder instead.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "churnlens", driver_memory: str | None = None
) -> SparkSession:
    """A session with adaptive execution on, as the jobs expect.

    AQE coalesces small shuffle partitions, converts joins to broadcast
    joins when a side turns out small at run time, and splits skewed join
    partitions (a popular product, a crawler account).
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A local session, whose tasks all run on this machine, gets a temporary
    folder if none is set; on a cluster that is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder that every executor can reach, or pass a path explicitly"
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh=True`` adds a unique component for one run."""
    segs = [checkpoint_root(spark), "churnlens", *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)
