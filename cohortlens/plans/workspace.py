"""Where jobs write: a fresh folder per run under the session's shared checkpoint directory.

On a cluster the checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``) must name a shared file system every executor can
reach; it is read from the session and never guessed. Only a local-mode session with no
checkpoint directory gets a temporary one, since there the machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run has used, under the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/cohortlens/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint directory, its lineage cut.

    Used for tables that several plans read, so the rows behind them are not recomputed per
    reader and a lost executor does not redo the scan. They are saved as Parquet: Spark's own
    checkpoints keep rows uncompressed, and readers of a few columns would read them all.
    """
    path = new_work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
