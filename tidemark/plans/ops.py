"""Application telemetry jobs over ``ops_events``: logs, counters, statistics,
configuration and task backlogs."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import epoch_seconds, plus_millis, utc_hour, utc_text
from tidemark.functions.json_text import top_fields
from tidemark.operators.ranking import rank_within, top_k, top_per_key
from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table

PRECISIONS = (1, 5, 60, 300, 3600, 18000, 86400)


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ops_events")


def _logs(ops: DataFrame) -> DataFrame:
    return ops.where((F.col("kind") == "log") & F.col("message").isNotNull())


def log_frequencies(ops: DataFrame) -> DataFrame:
    """Occurrences per (name, severity, UTC hour, message); null severity is its own group."""
    return _logs(ops).groupBy("name", "severity", utc_hour("ts").alias("hour"), "message").agg(
        F.count(F.lit(1)).alias("count")
    )


def common_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    f = log_frequencies(_ops(spark, data_dir))
    ranked = rank_within(f, ["name", "severity", "hour"], [F.col("count").desc(), F.col("message").desc()])
    return ranked.select("name", "severity", "hour", "message", "count", F.col("rank").cast("int").alias("rank"))


def recent_logs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    logs = _logs(_ops(spark, data_dir))
    top = top_per_key(logs, ["name", "severity"], [F.col("seq").desc()], k, out="position")
    hour_text = utc_text(spark, utc_hour("ts"), "EEE MMM dd HH:00:00 yyyy")
    return top.select("seq", "name", "severity", F.col("position").cast("int"),
                      F.concat(hour_text, F.lit(" "), F.col("message")).alias("line"))


def counters(ops: DataFrame, precisions=PRECISIONS) -> DataFrame:
    """Counter sums per (name, precision, bucket).

    Increments are first summed per whole second (a partial aggregate), then
    fanned out to the coarser precisions and summed again.
    """
    inc = ops.where((F.col("kind") == "counter") & F.col("name").isNotNull() & F.col("value").isNotNull())
    per_second = inc.groupBy("name", epoch_seconds("ts").alias("t")).agg(F.sum("value").alias("v"))
    p = F.explode(F.array(*[F.lit(x) for x in precisions])).alias("precision")
    fanned = per_second.select("name", "t", "v", p)
    bucket = (F.floor(F.col("t") / F.col("precision")) * F.col("precision")).cast("long")
    return fanned.groupBy("name", F.col("precision").cast("int").alias("precision"), bucket.alias("bucket")).agg(
        F.sum("v").alias("count")
    )


def multi_resolution_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters(_ops(spark, data_dir))


def retained_counters(ops: DataFrame, samples: int = 100, as_of: int | None = None) -> DataFrame:
    """Buckets newer than ``as_of - samples * precision`` (``as_of`` in epoch seconds)."""
    c = counters(ops)
    if as_of is None:
        as_of = ops.agg(F.max(epoch_seconds("ts"))).first()[0]
    cut = F.lit(as_of)
    return c.where(F.col("bucket") > cut - F.lit(samples) * F.col("precision")).select(
        "name", "precision", "bucket", "count"
    )


def counter_retention(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The counters that are kept.  The run's folder gets the ``catalogue`` of names that still hold a bucket."""
    retained = result_table(retained_counters(_ops(spark, data_dir)), "counter_retention", "counters", run)
    result_table(counter_catalogue(retained), "counter_retention", "catalogue", run)
    return retained


def counter_catalogue(retained: DataFrame) -> DataFrame:
    """(name, precision) pairs that still hold a bucket."""
    return retained.select("name", "precision").distinct()


def counter_series(spark: SparkSession, data_dir: str, name: str = "hits:/", precision: int = 3600) -> DataFrame:
    c = counters(_ops(spark, data_dir).where(F.col("name") == name), precisions=(precision,))
    return c.select("bucket", "count").orderBy("bucket")


def measurement_stats(rows: DataFrame) -> DataFrame:
    """count, sum, sumsq, min, max, average and sample deviation per (context, type, hour)."""
    g = rows.groupBy("context", F.col("name").alias("type"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("value").alias("sum"),
        F.sum(F.col("value") * F.col("value")).alias("sumsq"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    var = (F.col("sumsq") - F.col("sum") * F.col("sum") / F.col("count")) / (F.col("count") - 1)
    return g.select(
        "context", "type", "hour", "count", "sum", "sumsq", "min", "max",
        (F.col("sum") / F.col("count")).alias("average"),
        F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
    )


def context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ops = _ops(spark, data_dir)
    return measurement_stats(ops.where((F.col("kind") == "stat") & F.col("value").isNotNull()))


def slowest_contexts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    ops = _ops(spark, data_dir)
    t = ops.where((F.col("kind") == "timing") & F.col("context").isNotNull() & F.col("value").isNotNull())
    avg = t.groupBy("context").agg(F.avg("value").alias("avg_seconds"))
    top = top_k(avg, [F.col("avg_seconds").desc(), F.col("context").desc()], k)
    return top.select("context", "avg_seconds", F.col("rank").cast("int"))


def current_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest configuration per (type, component); ``{}`` when the latest is null."""
    c = _ops(spark, data_dir).where(F.col("kind") == "config")
    last = c.groupBy(F.col("name").alias("type"), F.col("context").alias("component")).agg(
        F.max_by("message", "seq").alias("m")
    )
    config = F.coalesce(F.col("m"), F.lit("{}"))
    return last.select("type", "component", config.alias("config"),
                       ((F.col("component") == "is-under-maintenance") & (config == "yes")).alias("flag_on"))


def json_fields_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, port and db of configuration JSON objects as text, whatever their JSON type.

    A message that is not one complete JSON object has none of them.
    """
    names = ("host", "port", "db")

    @F.pandas_udf("host string, port string, db string")
    def fields(messages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([top_fields(m, names) for m in messages], columns=names, dtype=object)

    c = _ops(spark, data_dir).where(F.col("kind") == "config").select("seq", fields("message").alias("found"))
    return c.select("seq", "found.host", "found.port", "found.db")


def due_tasks(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Tasks due at ``as_of`` (default: the latest event time) per queue, in due order."""
    ops = _ops(spark, data_dir)
    t = ops.where(F.col("kind") == "task")
    delay = F.coalesce(F.col("delay_ms"), F.lit(0))
    t = t.withColumn("due", F.when(delay > 0, plus_millis("ts", delay)).otherwise(F.col("ts")))
    if as_of is None:
        as_of = ops.agg(F.max("ts")).first()[0]
    t = t.where(F.col("due") <= F.lit(as_of))
    ranked = rank_within(t, ["queue"], [F.col("due").asc(), F.col("seq").asc()], out="position")
    return ranked.select("seq", "queue", "name", "args", "due", F.col("position").cast("int").alias("position"))


def row_json_snapshot(requests: DataFrame, rows: DataFrame, key: str = "row_id") -> DataFrame:
    """The published JSON snapshot of a row cache after its refresh requests.

    ``requests`` holds ``key``, ``delay`` (time between refreshes; null counts as 0) and ``seq``.  Only the latest request of a key (greatest
    ``seq``) counts: a positive delay keeps the key's row published as JSON,
    zero or less withdraws it.  ``rows`` holds at most one row per ``key``; all
    of its columns go into the JSON text.  Returns one row per requested key:
    ``key``, ``delay``, ``published`` and ``json`` (null when withdrawn or when
    ``rows`` has no row for the key).  A null key is a key of its own.
    """
    delay = F.coalesce(F.col("delay").cast("long"), F.lit(0).cast("long"))
    # greatest seq wins; max over the struct is deterministic for repeated seqs
    latest = requests.groupBy(key).agg(F.max(F.struct(F.col("seq"), delay.alias("delay"))).alias("_r"))
    latest = latest.select(key, F.col("_r.delay").alias("delay"))
    body = rows.select(F.col(key).alias("_k"), F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("_json"))
    j = latest.join(body, latest[key].eqNullSafe(body["_k"]), "left")
    published = (F.col("delay") > 0) & F.col("_json").isNotNull()
    return j.select(key, "delay", published.alias("published"), F.when(published, F.col("_json")).alias("json"))


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory rows that are published as JSON after all requests to refresh or withdraw them."""
    requests = load(spark, data_dir, "row_refreshes").select("row_id", F.col("delay_s").alias("delay"), "seq")
    return row_json_snapshot(requests, load(spark, data_dir, "inventory_rows"))
