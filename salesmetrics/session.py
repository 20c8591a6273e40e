"""Session helpers: where jobs keep their scratch output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch output.

    This is ``spark.checkpoint.dir`` when the cluster names it (it must be a shared
    file system there), else a checkpoint folder the application set with
    ``setCheckpointDir``. Only when neither exists (a local session, as in tests) is a
    fresh local folder made and registered, so ``DataFrame.checkpoint`` and the jobs
    have somewhere to write.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmetrics-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from there.

    For a small intermediate that several branches of a plan read: the frame is
    persisted only while the reliable checkpoint is written (so it is computed once),
    then unpersisted; later reads come from the checkpoint files, which survive lost
    executors.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
