"""Tables that streaming jobs write, batch by batch.

Every table keeps a micro-batch apart from the others, under its id.  A batch that is
replayed after a failure (same id, same rows) replaces what it wrote before, so nothing
is lost or repeated, and readers see only batches that the stream's checkpoint has
committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.streaming.runtime import job_folder, run_to_end


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path`` (replacing an earlier attempt)."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).format(fmt).save(path))


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """All batches of the table at ``path``, or None if nothing has been written."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def united(*tables: DataFrame | None) -> DataFrame | None:
    """The rows of those tables that exist."""
    found = [t for t in tables if t is not None]
    return reduce(DataFrame.unionByName, found) if found else None


class StreamJob:
    """One run of a streaming job: its checkpoint, outputs and carried state.

    ``run`` names the run; the same name resumes it from its checkpoint.
    """

    def __init__(self, spark: SparkSession, name: str, run: str | None = None):
        self.spark = spark
        self.folder = job_folder(spark, name, run)

    def writer(self, src: DataFrame, process: Callable[[DataFrame, int], None], mode: str = "append") -> DataStreamWriter:
        """A stream writer that hands each micro-batch to ``process``.

        Appended rows may be used several times at no cost, updated aggregates only once.
        """

        def cached(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                process(batch, batch_id)
            finally:
                batch.unpersist()

        writer = src.writeStream.outputMode(mode).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(cached if mode == "append" else process)

    def process_all(self, src: DataFrame, process: Callable[[DataFrame, int], None], mode: str = "append") -> None:
        """Process everything available now."""
        run_to_end(self.writer(src, process, mode))

    def last_commit(self) -> int:
        """The latest batch that the checkpoint has committed; -1 if none."""
        log = read_batches(self.spark, f"{self.folder}/checkpoint/commits", "text")
        last = None if log is None else log.agg(F.max(F.col("_metadata.file_name").try_cast("long"))).first()[0]
        return -1 if last is None else last

    def write(self, name: str, df: DataFrame, batch_id: int, fmt: str = "parquet") -> None:
        """Write a batch of the output ``name``."""
        write_batch(df, f"{self.folder}/{name}", batch_id, fmt=fmt)

    def output(self, name: str, schema: str, fmt: str = "parquet") -> DataFrame:
        """The rows of the output ``name`` from committed batches."""
        rows = read_batches(self.spark, f"{self.folder}/{name}", fmt)
        if rows is None or "batch_id" not in rows.columns:  # no batch had a row
            return self.spark.createDataFrame([], schema)
        return rows.where(F.col("batch_id") <= self.last_commit()).drop("batch_id")

    def carry(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Keep ``df`` for the next batch.  Batches use two places in turn, so state takes no more room as time goes on."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}_{batch_id % 2}")

    def note(self, name: str, batch_id: int, **values: Column) -> None:
        """Carry one row of ``values``."""
        self.carry(name, self.spark.range(0, 1, 1, 1).select(*[v.alias(k) for k, v in values.items()]), batch_id)

    def unseen(self, batch: DataFrame, batch_id: int, order: str = "seq") -> DataFrame:
        """The rows of ``batch`` that come after those of earlier batches; others are deliveries of the same rows again."""
        mark = self.carried("seen", batch_id)
        last = None if mark is None else mark.first()["last"]
        newest = max([v for v in (last, batch.agg(F.max(order)).first()[0]) if v is not None], default=None)
        self.note("seen", batch_id, last=F.lit(newest).cast("long"))
        return batch if last is None else batch.where(F.col(order) > last)

    def carried(self, name: str, batch_id: int) -> DataFrame | None:
        """What the batch before ``batch_id`` kept; None for the first."""
        return None if batch_id == 0 else self.spark.read.parquet(f"{self.folder}/{name}_{(batch_id - 1) % 2}")


class KeyedTable:
    """The latest row of each key, as a snapshot and the changes since.

    Every ``every`` batches the changes are merged into a new snapshot.  The places of
    older snapshots and changes are used again, so a lookup reads as little after
    thousands of batches as after ten.  ``version`` orders the rows of a key (default:
    by batch); a row whose ``deleted`` is true removes its key.
    """

    def __init__(self, job: StreamJob, keys: Sequence[str], version: str = "batch_id", every: int = 10,
                 partition_by: Sequence[str] = ()):
        self.job, self.keys, self.version, self.every, self.partition_by = job, list(keys), version, every, list(partition_by)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        slot = batch_id % (2 * self.every)
        self._write(df.withColumn("batch_id", F.lit(batch_id).cast("long")), f"changes_{slot}")
        if (batch_id + 1) % self.every == 0:
            self._write(self._latest(batch_id), f"snapshot_{batch_id // self.every % 2}")

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.job.folder}/{name}")

    def _latest(self, last: int) -> DataFrame:
        """The latest row of each key after batch ``last``, from the snapshot before it and the changes since."""
        snapshot = last // self.every - 1
        names = [f"changes_{i % (2 * self.every)}" for i in range((snapshot + 1) * self.every, last + 1)]
        names += [f"snapshot_{snapshot % 2}"] if snapshot >= 0 else []
        rows = united(*(self.job.spark.read.parquet(f"{self.job.folder}/{name}") for name in names))
        values = F.struct(self.version, *[c for c in rows.columns if c not in (*self.keys, self.version)])
        latest = rows.groupBy(*self.keys).agg(F.max_by(values, self.version).alias("row"))
        return latest.select(*self.keys, "row.*").select(*rows.columns)

    def rows(self) -> DataFrame | None:
        """The live rows after the last committed batch; None before the first."""
        last = self.job.last_commit()
        return None if last < 0 else self._latest(last).where("NOT deleted").drop("deleted", "batch_id")
