"""Shared working folders for jobs that store intermediate or result tables.

Jobs that land a lake, cut lineage or keep streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir``, which is shared by
all executors. Only when no such folder is configured and Spark runs in local
mode does a job create (and register) a private local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, creating a local one if allowed."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="taproom-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage: store the rows once in the shared checkpoint folder.

    Later actions read the stored rows, so upstream work (a fetch, a parse)
    runs once per job, and a lost executor recomputes from the stored copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
