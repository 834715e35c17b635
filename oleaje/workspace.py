"""Shared working storage for jobs that write intermediate or final tables.

Jobs that must cut lineage or persist a manifest write below the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so a
table written there survives the loss of any executor. Each call to
:func:`fresh_dir` returns a new, unused sub-folder, so concurrent or repeated
runs never touch each other's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Raises ``RuntimeError`` when the session has none: a machine-local
    temporary folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new sub-folder path of the shared root (not created)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/oleaje/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a small intermediate reused by several later joins.

    The data is written to the session's shared checkpoint folder, so it
    survives executor loss. It is cached while the checkpoint is taken: an
    eager checkpoint counts the rows and then writes them in a second job,
    which would otherwise compute the plan again.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/oleaje/checkpoints")
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
