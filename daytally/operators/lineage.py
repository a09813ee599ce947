"""Cutting lineage by storing intermediate results in the cluster's shared
checkpoint folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class CheckpointDirMissing(RuntimeError):
    """``spark.checkpoint.dir`` names no shared folder."""


def checkpoint_root(df: DataFrame) -> str:
    """The shared checkpoint folder of the session, pointing the SparkContext at it
    when it has none yet.  On a cluster it must be reachable by every executor (a
    distributed file system), so what is stored there survives a lost executor."""
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once and store it with a reliable checkpoint in the shared
    checkpoint folder: later plans start from the stored rows, with exact size
    statistics, instead of recomputing them, and a lost executor cannot lose them.

    The rows are persisted while the checkpoint is written, so the write reads the
    blocks the counting job just produced instead of computing ``df`` a second time.
    """
    checkpoint_root(df)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
