"""Where streaming jobs keep checkpoints and tables, and how a run is driven."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs need a shared folder for state")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    Passing the same ``run`` again resumes that run from its checkpoints.
    """
    return f"{checkpoint_root(spark)}/tidemark/{job}/{run or uuid.uuid4().hex}"


def run_to_end(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination(timeout_s)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
