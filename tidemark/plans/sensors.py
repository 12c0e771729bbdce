"""Sensor jobs over ``readings``, ``sensor_controls`` and ``sensor_rooms``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import celsius, plus_millis, utc_text
from tidemark.operators import sensors as ops
from tidemark.operators.watermarks import arrival_watermark, is_late_row
from tidemark.operators.windows import split_on_window_close, windowed_aggregate
from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table

UNKNOWN_ROOM = "UNKNOWN ROOM"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "readings")


def _controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_controls")


# --- event-time windows -----------------------------------------------------

def avg_celsius_per_window(readings: DataFrame, size_s: int = 1, delay_ms: int = 5_000) -> DataFrame:
    """Mean Celsius temperature per sensor and tumbling window of kept rows."""
    agg = windowed_aggregate(
        readings, ["sensor_id"], size_s, delay_ms, [F.avg(celsius("temperature")).alias("avg_celsius")],
        value="temperature",
    )
    return agg.select("sensor_id", "window_start", "window_end", "avg_celsius")


def avg_temperature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch twin of the streaming sensor-average job (1 s windows, 5 s delay)."""
    return avg_celsius_per_window(_readings(spark, data_dir))


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = windowed_aggregate(_readings(spark, data_dir), ["sensor_id"], 15, 5_000,
                             [F.min("temperature").alias("min_temperature")], value="temperature")
    return agg.select("sensor_id", "window_end", "min_temperature")


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per 15 s window from mergeable (sum, count) partials."""
    agg = windowed_aggregate(
        _readings(spark, data_dir), ["sensor_id"], 15, 5_000,
        [F.sum("temperature").alias("s"), F.count("temperature").alias("n")], value="temperature",
    )
    return agg.select("sensor_id", "window_end", (F.col("s") / F.col("n")).alias("avg_temperature"))


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = windowed_aggregate(
        _readings(spark, data_dir), ["sensor_id"], 5, 5_000,
        [F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")],
        value="temperature",
    )
    return agg.select("sensor_id", "window_end", "min_temperature", "max_temperature")


def global_window_avg(readings: DataFrame, spark: SparkSession, size_s: int = 1, delay_ms: int = 5_000) -> DataFrame:
    """Mean raw temperature over all sensors per window, labelled by its end as UTC text."""
    agg = windowed_aggregate(readings, [], size_s, delay_ms, [F.avg("temperature").alias("avg_temperature")],
                             value="temperature")
    return agg.select(utc_text(spark, "window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("window_end_text"),
                      "avg_temperature")


def global_window_avg_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_window_avg(_readings(spark, data_dir), spark)


def latest_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the max temperature of its latest window (10 s, 5 s delay) with kept rows."""
    agg = windowed_aggregate(_readings(spark, data_dir), ["sensor_id"], 10, 5_000,
                             [F.max("temperature").alias("max_temperature")], value="temperature")
    latest = agg.groupBy("sensor_id").agg(F.max_by(F.struct("window_end", "max_temperature"), "window_end").alias("l"))
    return latest.select("sensor_id", "l.window_end", "l.max_temperature")


def window_counts_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per sensor and 10 s window of rows whose window was open on arrival."""
    d = split_on_window_close(_readings(spark, data_dir), 10, 5_000)
    return d.where(~F.col("dropped")).groupBy("sensor_id", "window_end").agg(F.count(F.lit(1)).alias("readings"))


def late_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the late split: the diverted rows, unchanged."""
    d = split_on_window_close(_readings(spark, data_dir), 10, 5_000)
    return d.where(F.col("dropped")).select("seq", "sensor_id", "ts", "temperature", "shard")


def window_counts_with_updates(
    spark: SparkSession, data_dir: str, size_s: int = 10, delay_ms: int = 5_000, lateness_ms: int = 5_000
) -> DataFrame:
    """Window counts when the window closes, then one updated count per late row
    accepted within ``lateness_ms`` of the close; later rows are dropped."""
    d = split_on_window_close(_readings(spark, data_dir), size_s, delay_ms)
    close = plus_millis("window_end", -1)
    on_time = F.col("wm").isNull() | (F.col("wm") < close)
    late_ok = ~on_time & (F.col("wm") < plus_millis(close, lateness_ms))
    d = d.withColumn("on_time", on_time).withColumn("late_ok", late_ok)
    keys = ["sensor_id", "window_end"]
    base = d.groupBy(*keys).agg(F.count(F.when(F.col("on_time"), 1)).alias("on_time_rows"))
    late = d.where("late_ok").withColumn(
        "k", F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    )
    late = late.join(base, keys).select(*keys, (F.col("on_time_rows") + F.col("k")).alias("count"),
                                       F.when((F.col("on_time_rows") == 0) & (F.col("k") == 1), "first")
                                       .otherwise("update").alias("tag"))
    first = base.where(F.col("on_time_rows") > 0).select(*keys, F.col("on_time_rows").alias("count"),
                                                          F.lit("first").alias("tag"))
    return first.unionByName(late)


def early_firing_counts(spark: SparkSession, data_dir: str, size_s: int = 30, delay_ms: int = 5_000) -> DataFrame:
    """Early and final counts per sensor and 30 s window.

    While a window is open, at most one early row per whole second of
    watermark progress carries the count so far (taken at the last row of
    that second); when the window closes a final row carries the total.
    Columns: sensor_id, window_end, watermark, count, final.
    """
    d = split_on_window_close(_readings(spark, data_dir), size_s, delay_ms)
    kept = d.where(~F.col("dropped"))
    keys = ["sensor_id", "window_end"]
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    kept = kept.withColumn("so_far", F.count(F.lit(1)).over(w)).withColumn(
        "tick", F.timestamp_seconds(F.floor(F.unix_micros("wm") / 1_000_000))
    )
    early = kept.groupBy(*keys, "tick").agg(F.max("so_far").alias("count")).select(
        *keys, F.col("tick").alias("watermark"), "count", F.lit(False).alias("final"))
    final = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).select(
        *keys, plus_millis("window_end", -1).alias("watermark"), "count", F.lit(True).alias("final"))
    return early.unionByName(final)


# --- watermarks and late rows ----------------------------------------------

def bounded_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    return arrival_watermark(_readings(spark, data_dir), delay_ms).select("seq", "ts", "wm")


def marker_watermark(spark: SparkSession, data_dir: str, bound_ms: int = 60_000, marker: str = "sensor_1") -> DataFrame:
    """Punctuated watermark: only ``marker`` readings advance it, to ``ts - bound``."""
    adv = F.when(F.col("sensor_id") == marker, F.col("ts"))
    return arrival_watermark(_readings(spark, data_dir), bound_ms, advance=adv).select("seq", "wm")


def late_row_split(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    d = arrival_watermark(_readings(spark, data_dir), delay_ms)
    return d.select("seq", "sensor_id", "ts", is_late_row().alias("late"))


# --- enrichment --------------------------------------------------------------

def with_room(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Left equi-join on the exact sensor id; a miss gives ``UNKNOWN ROOM``."""
    return readings.join(rooms.select("sensor_id", "room"), "sensor_id", "left").withColumn(
        "room", F.coalesce(F.col("room"), F.lit(UNKNOWN_ROOM))
    )


def room_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ops.dedupe_seq(_readings(spark, data_dir).select("seq", "sensor_id"))
    return with_room(r, load(spark, data_dir, "sensor_rooms")).select("seq", "sensor_id", "room")


def _by_day(rows: DataFrame, ts: str, job: str, name: str, run: str | None) -> DataFrame:
    """``rows`` written to a table with a partition for each UTC day of ``ts``."""
    day = utc_text(rows.sparkSession, ts, "yyyy-MM-dd").alias("day")
    return result_table(rows.select("*", day), job, name, run, partition_by=["day"]).drop("day")


def room_window_avg(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Mean Celsius per room per one-minute window; unknown sensors pool under UNKNOWN ROOM.

    The rows are written by day to the table ``means`` of the run's folder.
    """
    d = split_on_window_close(_readings(spark, data_dir), 60, 5_000)
    kept = d.where(~F.col("dropped") & F.col("temperature").isNotNull())
    kept = with_room(kept, load(spark, data_dir, "sensor_rooms"))
    means = kept.groupBy("room", "window_end").agg(
        F.avg(celsius("temperature")).alias("avg_celsius"), F.count_distinct("sensor_id").alias("sensors")
    )
    return _by_day(means, "window_end", "room_window_avg", "means", run)


# --- filters, side outputs, alerts ---------------------------------------------

def hot_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hot_sensor_ids(_readings(spark, data_dir))


def sensor_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_id_parts(_readings(spark, data_dir))


def freezing_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.freezing_alarms(_readings(spark, data_dir))


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.jump_alerts(_readings(spark, data_dir), 1.7)


def expiring_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.expiring_jump_alerts(_readings(spark, data_dir), 1.5)


def rising_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rising_alerts(_readings(spark, data_dir))


def fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fire_alerts(_readings(spark, data_dir), _controls(spark, data_dir))


def gated_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gated_forwarding(_readings(spark, data_dir), _controls(spark, data_dir))


def dynamic_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dynamic_threshold_alerts(_readings(spark, data_dir), _controls(spark, data_dir))


def sensor_alert_feed(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Fire, jump, threshold and freezing alerts in one feed, with the reading's fields.

    They are written by day to the table ``alerts`` of the run's folder; a run of the
    same name replaces them, so none is repeated.
    """
    readings = _readings(spark, data_dir)
    controls = _controls(spark, data_dir)
    alerts = (
        ops.fire_alerts(readings, controls).select(F.lit("fire").alias("alert_type"), "seq")
        .unionByName(ops.jump_alerts(readings, 1.7).select(F.lit("jump").alias("alert_type"), "seq"))
        .unionByName(ops.dynamic_threshold_alerts(readings, controls).select(F.lit("threshold").alias("alert_type"), "seq"))
        .unionByName(ops.freezing_alarms(readings).select(F.lit("freezing").alias("alert_type"), "seq"))
    )
    facts = ops.dedupe_seq(readings.select("seq", "sensor_id", "ts", "temperature"))
    alerts = alerts.join(facts, "seq").select("alert_type", "seq", "sensor_id", "ts", "temperature")
    return _by_day(alerts, "ts", "sensor_alert_feed", "alerts", run)


# --- rolling aggregates ----------------------------------------------------------

def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_sum(_readings(spark, data_dir))


def rolling_max_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_max_reading(_readings(spark, data_dir))


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_min_by(_readings(spark, data_dir))


def key_exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.exceedance_counts(_readings(spark, data_dir), 10.0, by_sensor=True)


def shard_exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.exceedance_counts(_readings(spark, data_dir), 120.0, by_sensor=False)


def latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor: temperature of its greatest-seq non-null reading."""
    r = _readings(spark, data_dir).where(F.col("temperature").isNotNull())
    last = r.groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "seq"), "seq").alias("l"))
    return last.select("sensor_id", "l.temperature", F.col("l.seq").alias("last_seq"))


def fraud_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_alerts(load(spark, data_dir, "transactions"))
