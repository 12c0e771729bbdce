"""Streams over sensor readings with several outputs, or with totals carried between micro-batches.

All outputs of a micro-batch are committed together (see :mod:`tidemark.streaming.sinks`).
Each function processes everything available, and returns its main result; passing
``run`` again resumes where that run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sensors as ops
from tidemark.operators.watermarks import arrival_watermark, is_late_row
from tidemark.sources.tables import stream
from tidemark.streaming.sinks import StreamJob, united
from tidemark.streaming.windows import ExactWindowStream


def freezing_alarms(spark: SparkSession, data_dir: str, run: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Pass all readings on to the output ``readings``, and alarms below 32 degrees to ``alarms``, which is returned."""
    job = StreamJob(spark, "freezing_alarms", run)

    def process(batch: DataFrame, batch_id: int) -> None:
        job.write("readings", batch, batch_id)
        job.write("alarms", ops.freezing_alarms(job.unseen(batch, batch_id)), batch_id)

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return job.output("alarms", "seq long, sensor_id string, message string")


def late_readings(spark: SparkSession, data_dir: str, run: str | None = None, files_per_trigger: int | None = None,
                  delay_ms: int = 5_000) -> DataFrame:
    """Mark readings behind the watermark that they meet.  Late ones also go, as they came, to the output ``late``."""
    job = StreamJob(spark, "late_readings", run)

    def process(batch: DataFrame, batch_id: int) -> None:
        mark = job.carried("high", batch_id)
        high = None if mark is None else mark.first()["high"]
        newest = max([v for v in (high, batch.agg(F.max("ts")).first()[0]) if v is not None], default=None)
        job.note("high", batch_id, high=F.lit(newest).cast("timestamp"))
        initial = None if high is None else F.lit(high).cast("timestamp")
        marked = arrival_watermark(job.unseen(batch, batch_id), delay_ms, initial_high=initial)
        marked = marked.select(*batch.columns, F.coalesce(is_late_row(), F.lit(False)).alias("late")).persist()
        job.write("readings", marked.select("seq", "sensor_id", "ts", "late"), batch_id)
        job.write("late", marked.where("late").drop("late"), batch_id)
        marked.unpersist()

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return job.output("readings", "seq long, sensor_id string, ts timestamp, late boolean")


def window_counts(spark: SparkSession, data_dir: str, run: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Readings per sensor and 10 s window.  Those that come after their window has closed go to the output ``late``."""

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sensor_id", "window_end").agg(F.count(F.lit(1)).alias("readings"))

    job = StreamJob(spark, "window_counts", run)
    windows = ExactWindowStream(job, 10, 5_000, ["sensor_id"], counts, late="late")
    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), windows.process)
    return windows.results("sensor_id string, window_end timestamp, readings long")


def _with_totals(job: StreamJob, rows: DataFrame, batch_id: int, key: str, count: str) -> DataFrame:
    """Add what earlier batches counted for ``key`` to the running ``count`` of this one, and carry the sums on."""
    before = job.carried(f"{key}_totals", batch_id)
    totals = united(before, rows.groupBy(key).agg(F.max(count).alias("total"))).groupBy(key).agg(F.sum("total").alias("total"))
    job.carry(f"{key}_totals", totals, batch_id)
    if before is None:
        return rows
    return rows.join(before, key, "left").withColumn(count, F.col(count) + F.coalesce("total", F.lit(0))).drop("total")


def _exceedance_counts(spark, data_dir, run, files_per_trigger, threshold: float, keys: dict[str, str], schema: str) -> DataFrame:
    job = StreamJob(spark, f"exceedance_counts_{len(keys)}", run)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = ops.exceedance_counts(job.unseen(batch, batch_id), threshold, by_sensor="sensor_id" in keys).persist()
        counted = rows
        for key, count in keys.items():
            counted = _with_totals(job, counted, batch_id, key, count)
        job.write("counts", counted, batch_id)
        rows.unpersist()

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return job.output("counts", schema)


def key_exceedance_counts(spark: SparkSession, data_dir: str, run: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of readings above 10 degrees per sensor and per shard; totals outlast restarts."""
    return _exceedance_counts(spark, data_dir, run, files_per_trigger, 10.0,
                              {"sensor_id": "sensor_count", "shard": "shard_count"},
                              "seq long, sensor_id string, shard int, sensor_count long, shard_count long")


def shard_exceedance_counts(spark: SparkSession, data_dir: str, run: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of readings above 120 degrees per shard; totals outlast restarts."""
    return _exceedance_counts(spark, data_dir, run, files_per_trigger, 120.0, {"shard": "shard_count"},
                              "seq long, shard int, shard_count long")


def rolling_max_reading(spark: SparkSession, data_dir: str, run: str | None = None, files_per_trigger: int | None = None,
                        show: Callable[[DataFrame], None] = DataFrame.show) -> DataFrame:
    """For each reading its sensor's hottest so far, the later on equal temperatures.

    ``show`` gets each batch's rows; by default it prints the first of them.
    """
    job = StreamJob(spark, "rolling_max_reading", run)
    names = ["max_temperature", "max_ts"]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, before = ops.rolling_max_reading(job.unseen(batch, batch_id)), job.carried("hottest", batch_id)
        if before is not None:
            old = before.select("sensor_id", *[F.col(name).alias(f"old_{name}") for name in names])
            hotter = F.col("old_max_temperature") > F.col("max_temperature")
            best = [F.when(hotter, F.col(f"old_{name}")).otherwise(F.col(name)).alias(name) for name in names]
            rows = rows.join(old, "sensor_id", "left").select("seq", "sensor_id", *best)
        rows = rows.persist()
        job.write("hottest", rows, batch_id)
        last = united(before, rows).groupBy("sensor_id").agg(F.max_by(F.struct("seq", *names), "seq").alias("last"))
        job.carry("hottest", last.select("last.seq", "sensor_id", *[f"last.{name}" for name in names]), batch_id)
        show(rows)
        rows.unpersist()

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return job.output("hottest", "seq long, sensor_id string, max_temperature double, max_ts timestamp")
