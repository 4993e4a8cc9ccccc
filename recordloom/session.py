"""Session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``; jobs that cut lineage or keep streaming
    state write below it, so that a lost executor or a restart can recover.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every node can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the session has a checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a local
    session without one gets a fresh temporary folder.
    """
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every node can reach")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordloom-ckpt-"))
