"""Tables that batch jobs write beside the rows they return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.streaming.runtime import job_folder


def result_table(df: DataFrame, job: str, name: str, run: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table ``name`` of a run of ``job``, and read it back.

    It lies in :func:`tidemark.streaming.runtime.job_folder`.  A run of the same name
    replaces it; without a name each run has its own folder.
    """
    path = f"{job_folder(df.sparkSession, job, run)}/{name}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
