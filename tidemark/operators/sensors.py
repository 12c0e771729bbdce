"""Sensor-stream operators: unit conversion, filters, alerts, control-stream joins.

Inputs are reading rows ``(seq, sensor_id, ts, temperature, shard)`` and
control rows ``(seq, kind, sensor_id, ts, level, duration_ms, threshold)``.
Rows repeating a ``seq`` are replays and count once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import celsius, plus_millis
from tidemark.operators.keyed import finish, fold_sorted, keyed_scan_input, previous_value, running, running_max_before
from tidemark.operators.scan import BUCKET, last_before, running_before, with_buckets
from tidemark.operators.watermarks import arrival_watermark


def dedupe_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq`` (replayed rows are exact copies)."""
    return df.dropDuplicates(["seq"])


def to_celsius(readings: DataFrame) -> DataFrame:
    return readings.withColumn("temperature", celsius("temperature"))


def hot_sensor_ids(readings: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Readings at or above ``threshold``, projected to their sensor id."""
    return dedupe_seq(readings.where(F.col("temperature") >= threshold).select("seq", "sensor_id"))


def sensor_id_parts(readings: DataFrame) -> DataFrame:
    """One row per ``_``-separated part of the sensor id; trailing empty parts dropped."""
    d = dedupe_seq(readings.select("seq", "sensor_id"))
    parts = F.split(F.regexp_replace("sensor_id", "_+$", ""), "_", -1)
    parts = F.when(F.col("sensor_id").rlike("^_*$"), F.array()).otherwise(parts)
    return d.select("seq", F.posexplode(parts).alias("pos", "part")).withColumn("pos", F.col("pos").cast("int"))


def freezing_alarms(readings: DataFrame, threshold: float = 32.0) -> DataFrame:
    """Side output of readings below ``threshold``: ``Freezing Alarm for <sensor_id>``."""
    d = dedupe_seq(readings.where(F.col("temperature") < threshold).select("seq", "sensor_id"))
    return d.withColumn("message", F.concat(F.lit("Freezing Alarm for "), F.col("sensor_id")))


def jump_alerts(readings: DataFrame, threshold: float = 1.7, initial: float | None = 0.0) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous non-null
    reading by more than ``threshold``.  The first reading compares with
    ``initial`` (no comparison when ``initial`` is None)."""
    d = keyed_scan_input(readings.where(F.col("temperature").isNotNull()), ["sensor_id"], "seq")
    d = previous_value(d, ["sensor_id"], ["seq"], F.col("temperature"), "prev")
    prev = F.col("prev") if initial is None else F.coalesce(F.col("prev"), F.lit(initial))
    d = d.withColumn("diff", F.abs(F.col("temperature") - prev))
    return finish(d.where(F.col("diff") > threshold)).select("seq", "sensor_id", "temperature", "diff")


def expiring_jump_alerts(
    readings: DataFrame, threshold: float = 1.5, ttl_ms: int = 3_600_000, delay_ms: int = 5_000
) -> DataFrame:
    """As :func:`jump_alerts`, but the previous reading is forgotten once the
    watermark met by the new reading is at or after ``previous.ts + ttl``."""
    d = arrival_watermark(readings, delay_ms)  # global watermark, one row per seq
    d = keyed_scan_input(d.where(F.col("temperature").isNotNull()), ["sensor_id"], "seq", unique=None)
    d = previous_value(d, ["sensor_id"], ["seq"], F.struct("temperature", "ts"), "p")
    expired = F.col("p").isNull() | (
        F.col("wm").isNotNull() & (F.col("wm") >= plus_millis(F.col("p.ts"), ttl_ms))
    )
    prev = F.when(expired, F.lit(0.0)).otherwise(F.col("p.temperature"))
    d = d.withColumn("diff", F.abs(F.col("temperature") - prev))
    return finish(d.where(F.col("diff") > threshold)).select("seq", "sensor_id", "temperature", "diff")


def _merge_controls(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Readings and control rows in one frame ordered by (ts, control first, seq)."""
    r = dedupe_seq(readings).select(
        "seq", "sensor_id", "ts", "temperature", F.lit(1).alias("_kord"),
        F.lit(None).cast("string").alias("level"), F.lit(None).cast("long").alias("duration_ms"),
        F.lit(None).cast("double").alias("threshold"),
    )
    c = controls.select(
        "seq", "sensor_id", "ts", F.lit(None).cast("double").alias("temperature"), F.lit(0).alias("_kord"),
        "level", "duration_ms", "threshold",
    )
    return r.unionByName(c)


def _arrival_of_readings() -> Column:
    """The order of merged rows of the same ``ts``: control rows (null) come first."""
    return F.when(F.col("_kord") == 1, F.col("seq"))


def fire_alerts(readings: DataFrame, controls: DataFrame, limit: float = 100.0) -> DataFrame:
    """``Risk of fire!`` for readings above ``limit`` while the latest smoke level is High.

    The smoke level is global: an as-of lookup of the last smoke row before
    each reading in (ts, control first, seq) order; it starts Low.
    """
    smoke = controls.where(F.col("kind") == "smoke").dropDuplicates(["seq"])
    m = _merge_controls(readings, smoke)
    m = with_buckets(m, "ts", ties=_arrival_of_readings(), keys=[])
    m = last_before(m, F.when(F.col("_kord") == 0, F.coalesce(F.col("level"), F.lit("Low"))), "cur_level",
                    ["ts", "_kord", "seq"])
    out = m.where((F.col("_kord") == 1) & (F.col("temperature") > limit) & (F.col("cur_level") == "High"))
    return out.select("seq", "sensor_id", "ts", "temperature", F.lit("Risk of fire!").alias("message"))


def gated_forwarding(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    A switch at ``ts`` with duration ``d`` opens the gate until
    ``max(deadline, ts + d)``; a reading passes when ``ts < deadline``.
    """
    switches = controls.where((F.col("kind") == "switch") & F.col("sensor_id").isNotNull()).dropDuplicates(["seq"])
    m = _merge_controls(readings, switches)
    m = with_buckets(m, "ts", ties=_arrival_of_readings(), keys=["sensor_id"])
    deadline = F.when(F.col("_kord") == 0, plus_millis("ts", F.coalesce(F.col("duration_ms"), F.lit(0))))
    m = running_max_before(m, ["sensor_id"], ["ts", "_kord", "seq"], deadline, "deadline")
    out = m.where((F.col("_kord") == 1) & F.col("deadline").isNotNull() & (F.col("ts") < F.col("deadline")))
    return out.select("seq", "sensor_id", "ts", "temperature")


def dynamic_threshold_alerts(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Jump alerts against a per-sensor threshold set by control rows (0.0 removes it).

    Readings and thresholds are merged per sensor in (ts, control first, seq)
    order; the previous temperature advances on every reading.
    """
    th = controls.where(
        (F.col("kind") == "threshold") & F.col("sensor_id").isNotNull() & F.col("threshold").isNotNull()
    ).dropDuplicates(["seq"])
    r = readings.where(F.col("temperature").isNotNull())
    m = _merge_controls(r, th)
    m = with_buckets(m, "ts", ties=_arrival_of_readings(), keys=["sensor_id"])
    order = ["ts", "_kord", "seq"]
    m = previous_value(m, ["sensor_id"], order, F.when(F.col("_kord") == 0, F.col("threshold")), "rule")
    m = previous_value(m, ["sensor_id"], order, F.when(F.col("_kord") == 1, F.col("temperature")), "prev")
    m = m.where(F.col("_kord") == 1).withColumn(
        "diff", F.abs(F.col("temperature") - F.coalesce(F.col("prev"), F.lit(0.0)))
    )
    out = m.where(F.col("rule").isNotNull() & (F.col("rule") != 0.0) & (F.col("diff") > F.col("rule")))
    return out.select("seq", "sensor_id", "temperature", "diff")


def rolling_sum(readings: DataFrame) -> DataFrame:
    """Running temperature sum per sensor, with the ts and shard of its first reading."""
    r = readings.where(F.col("temperature").isNotNull())
    d = keyed_scan_input(r, ["sensor_id"], "seq")
    d = running(d, ["sensor_id"], ["seq"], F.struct("seq", "ts", "shard"), "f", "min")
    d = running(d, ["sensor_id"], ["seq"], F.col("temperature"), "sum_temperature", "sum")
    return finish(d).select("seq", "sensor_id", "sum_temperature", F.col("f.ts").alias("first_ts"),
                    F.col("f.shard").alias("first_shard"))


def rolling_max_reading(readings: DataFrame) -> DataFrame:
    """Per reading, the sensor's hottest reading so far (later reading wins ties)."""
    d = keyed_scan_input(readings.where(F.col("temperature").isNotNull()), ["sensor_id"], "seq")
    d = running(d, ["sensor_id"], ["seq"], F.struct("temperature", "seq", "ts"), "m", "max")
    return finish(d).select("seq", "sensor_id", F.col("m.temperature").alias("max_temperature"),
                            F.col("m.ts").alias("max_ts"))


def rolling_min_by(readings: DataFrame) -> DataFrame:
    """Per reading, the sensor's coldest reading so far (earlier reading wins ties)."""
    d = keyed_scan_input(readings.where(F.col("temperature").isNotNull()), ["sensor_id"], "seq")
    d = running(d, ["sensor_id"], ["seq"], F.struct("temperature", "seq", "ts"), "m", "min")
    return finish(d).select("seq", "sensor_id", F.col("m.seq").alias("min_seq"), F.col("m.ts").alias("min_ts"),
                            F.col("m.temperature").alias("min_temperature"))


def exceedance_counts(readings: DataFrame, threshold: float, by_sensor: bool) -> DataFrame:
    """Running counts of readings above ``threshold`` per shard (and per sensor)."""
    hot = dedupe_seq(readings.where(F.col("temperature") > threshold))
    d = keyed_scan_input(hot, ["shard"], "seq", unique=None)
    d = finish(running(d, ["shard"], ["seq"], F.lit(1), "shard_count", "count"))
    if not by_sensor:
        return d.select("seq", "shard", "shard_count")
    d = keyed_scan_input(d, ["sensor_id"], "seq", unique=None)
    d = finish(running(d, ["sensor_id"], ["seq"], F.lit(1), "sensor_count", "count"))
    return d.select("seq", "sensor_id", "shard", "sensor_count", "shard_count")


def rising_alerts(readings: DataFrame, as_of=None, rise_ms: int = 1000) -> DataFrame:
    """Warn when a sensor's temperature keeps rising for ``rise_ms``.

    Per sensor in seq order, the clock is the greatest ts so far.  Before a
    reading, a pending timer at or before the clock fires.  A rise over a
    non-zero previous value starts a timer at clock + ``rise_ms`` when none is
    pending; a fall cancels it.  Timers left pending fire at the end when at
    or before ``as_of`` (default: the greatest ts of the input).

    Falls split each sensor's readings into independent runs; the timer chain
    of a run is folded over its rows as they stream by in order.
    """
    n, newest = readings.agg(F.count("*"), F.max("ts")).first()
    as_of = newest if as_of is None else as_of
    r = readings.where(F.col("temperature").isNotNull())
    d = keyed_scan_input(r, ["sensor_id"], "seq")
    d = previous_value(d, ["sensor_id"], ["seq"], F.col("temperature"), "prev")
    d = running(d, ["sensor_id"], ["seq"], F.col("ts"), "clock", "max")
    prev = F.coalesce(F.col("prev"), F.lit(0.0))
    d = d.withColumn("fall", (prev != 0.0) & (F.col("temperature") < prev)).withColumn(
        "rise", (prev != 0.0) & (F.col("temperature") > prev)
    )
    # The falling row belongs to the run it ends: its timer check happens before the cancel,
    # so a run number counts the falls strictly before a row.
    d = running_before(d, F.col("fall").cast("long"), "run", ["seq"], ["sensor_id"], "sum")
    d = finish(d.withColumn("run", F.coalesce(F.col("run"), F.lit(0))))

    def timers(key: tuple, rows):
        """Rows (sensor_id, run, time, fired): the timers that fire within a run, and the one it leaves pending."""
        pending = None
        for _, _, _, clock, rise, fall in rows:
            if pending is not None and pending <= clock:
                yield *key, pending, True
                pending = None
            if fall:
                pending = None
            elif rise and pending is None:
                pending = clock + timedelta(milliseconds=rise_ms)
        if pending is not None:
            yield *key, pending, False

    rows = d.select("sensor_id", "run", "seq", "clock", "rise", "fall")
    schema = "sensor_id string, run long, fire_ts timestamp, fired boolean"
    timed = fold_sorted(rows, ["sensor_id", "run"], ["seq"], timers, schema, rows=n)
    last_run = d.groupBy("sensor_id").agg(F.max("run").alias("last_run"))
    at_end = (F.col("run") == F.col("last_run")) & (F.col("fire_ts") <= F.lit(as_of).cast("timestamp"))
    fires = timed.join(last_run, "sensor_id").where(F.col("fired") | at_end).select("sensor_id", "fire_ts")
    return fires.withColumn(
        "message",
        F.format_string("Temperature of sensor '%s' monotonically increased for 1 second.", F.col("sensor_id")),
    )


def fraud_alerts(transactions: DataFrame, small: float = 1.00, large: float = 500.00, within_ms: int = 60_000) -> DataFrame:
    """A charge above ``large`` immediately after one below ``small`` on the same
    account, less than ``within_ms`` later (null amounts are skipped)."""
    t = transactions.where(F.col("amount").isNotNull())
    d = keyed_scan_input(t, ["account_id"], "seq")
    d = previous_value(d, ["account_id"], ["seq"], F.struct("amount", "ts"), "a")
    gap = F.unix_micros("ts") - F.unix_micros(F.col("a.ts"))
    hit = (F.col("a.amount") < small) & (F.col("amount") > large) & (gap > 0) & (gap < within_ms * 1000)
    return finish(d.where(hit)).select("account_id", "seq", "ts", "amount", F.col("a.amount").alias("small_amount"))
