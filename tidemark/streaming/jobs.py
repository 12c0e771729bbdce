"""Streaming jobs.  Each ``*_stream`` function starts a query over the table
folder, runs it over everything available, and returns the table it keeps.

Passing ``run`` names the job folder under the checkpoint root, so calling the
function again with the same ``run`` resumes from the checkpoint instead of
starting over.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.expressions import celsius, epoch_seconds, plus_millis, utc_hour, utc_text
from tidemark.functions.text import index_terms
from tidemark.operators.sensors import fraud_alerts as find_fraud
from tidemark.plans.ops import PRECISIONS
from tidemark.sources.tables import stream
from tidemark.streaming.sinks import KeyedTable, StreamJob, read_batches, united
from tidemark.streaming.windows import ExactWindowStream


def _mean_celsius(rows: DataFrame) -> DataFrame:
    r = rows.where(F.col("temperature").isNotNull())
    return r.groupBy("sensor_id", "window_start", "window_end").agg(F.avg(celsius("temperature")).alias("avg_celsius"))


def avg_temperature_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Mean Celsius per sensor per 1 s window behind a 5 s watermark, as a stream.

    Results are written to a table as windows close. At the end of input the
    windows still open are returned too; a resumed run may still change them.
    """
    job = StreamJob(spark, "avg_temperature", run)
    windows = ExactWindowStream(job, 1, 5_000, ["sensor_id", "temperature"], _mean_celsius)
    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), windows.process)
    found = windows.results("sensor_id string, window_start timestamp, window_end timestamp, avg_celsius double")
    return found.select("sensor_id", "window_start", "window_end", "avg_celsius")


def _global_mean(spark: SparkSession):
    def finalize(rows: DataFrame) -> DataFrame:
        r = rows.where(F.col("temperature").isNotNull())
        g = r.groupBy("window_end").agg(F.avg("temperature").alias("avg_temperature"))
        return g.select(utc_text(spark, "window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("window_end_text"),
                        "avg_temperature")

    return finalize


_MEANS = "window_end_text string, avg_temperature double"


class WindowMeanFiles:
    """Global mean temperature per 1 s window as text lines ``(end,avg)`` in files.

    Each micro-batch stages the lines of the windows it closes.  They move to the folder
    ``lines`` once the checkpoint has committed the batch: when the next one begins, or
    at the end of the run.  What a failed batch staged is replaced when it is replayed,
    so lines are neither lost nor repeated, wherever the job stops.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run: str | None, files_per_trigger: int | None = None):
        self.job = StreamJob(spark, "window_avg_files", run)
        self.windows = ExactWindowStream(self.job, 1, 5_000, ["temperature"], _global_mean(spark))
        self.readings = stream(spark, data_dir, "readings", files_per_trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch_id - 1)
        self.job.write("staged", _lines(self.windows.closed(batch, batch_id)), batch_id, "text")

    def publish(self, batch_id: int) -> None:
        """Move the lines of a committed batch to where readers look; doing it again changes nothing."""
        staged = read_batches(self.job.spark, f"{self.job.folder}/staged", "text")
        if staged is not None and "batch_id" in staged.columns:
            self.job.write("lines", staged.where(F.col("batch_id") == batch_id).select("value"), batch_id, "text")

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Run until stopped, with a commit every ``interval``."""
        return self.job.writer(self.readings, self.process).trigger(processingTime=interval).start()

    def process_all(self) -> None:
        self.job.process_all(self.readings, self.process)
        self.publish(self.job.last_commit())

    def lines(self) -> DataFrame:
        """All published lines."""
        return self.job.output("lines", "value string", "text")


def exactly_once_window_avg_files(spark: SparkSession, data_dir: str, run: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Write the lines of :class:`WindowMeanFiles` for everything available, and read them back.

    Lines of windows still open at the end of input are returned too, but not
    published, as a resumed run may still change them.
    """
    files = WindowMeanFiles(spark, data_dir, run, files_per_trigger)
    files.process_all()
    rest = files.windows.still_open()
    return united(files.lines(), None if rest is None else _lines(rest)).select(
        F.regexp_extract("value", r"^\(([^,]*),", 1).alias("window_end_text"),
        F.regexp_extract("value", r",([^)]*)\)$", 1).try_cast("double").alias("avg_temperature"))


def _lines(results: DataFrame) -> DataFrame:
    text = F.format_string("(%s,%s)", F.col("window_end_text"), F.col("avg_temperature").cast("string"))
    return results.select(text.alias("value"))


def replay_safe_window_avg(spark: SparkSession, data_dir: str, run: str | None = None,
                           files_per_trigger: int | None = None, show: bool = True) -> DataFrame:
    """The same global 1 s means, delivered to a plain (appending) sink once per
    completed micro-batch; batch ids already delivered are skipped on replay,
    so delivery is at least once.  Windows still open at the end of input are
    returned but not delivered, as a resumed run may still change them.  Unless ``show``
    is off, each delivered row is printed to the standard error of the worker that has it."""
    job = StreamJob(spark, "replay_safe_window_avg", run)
    windows = ExactWindowStream(job, 1, 5_000, ["temperature"], _global_mean(spark))
    sink = f"{job.folder}/sink"

    def process(batch: DataFrame, batch_id: int) -> None:
        windows.process(batch, batch_id)
        delivered = read_batches(spark, f"{job.folder}/delivered_{batch_id % 2}")
        if delivered is not None and delivered.first()["last"] == batch_id:
            return
        rows = read_batches(spark, f"{job.folder}/results")
        if rows is not None and "batch_id" in rows.columns:
            rows = rows.where(F.col("batch_id") == batch_id).drop("batch_id")
            rows.write.mode("append").parquet(sink)
            if show:
                rows.foreach(lambda r: print(f"({r['window_end_text']},{r['avg_temperature']})", file=sys.stderr))
        job.note("delivered", batch_id, last=F.lit(batch_id))

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return united(read_batches(spark, sink), windows.still_open()).distinct()


def sensor_upsert_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keyed table of each sensor's last temperature (by seq).

    Each batch upserts its latest row per sensor; the live row of a sensor is
    its version with the greatest ``last_seq``, so replaying any prefix of the
    stream leaves the table unchanged.
    """
    job = StreamJob(spark, "sensor_upsert", run)
    table = KeyedTable(job, ["sensor_id"], version="last_seq")

    def process(batch: DataFrame, batch_id: int) -> None:
        r = batch.where(F.col("temperature").isNotNull())
        last = r.groupBy("sensor_id").agg(F.max(F.struct("seq", "temperature")).alias("l"))
        table.upsert(last.select("sensor_id", F.col("l.temperature").alias("temperature"),
                                 F.col("l.seq").alias("last_seq")), batch_id)

    job.process_all(stream(spark, data_dir, "readings", files_per_trigger), process)
    return table.rows().select("sensor_id", "temperature", "last_seq")


def latest_window_max_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Lookup table of each sensor's maximum in its most recent closed 10 s window.

    The table is kept current as windows close.  The returned rows also count the
    windows still open at the end of input.
    """

    def maxima(rows: DataFrame) -> DataFrame:
        r = rows.where(F.col("temperature").isNotNull())
        g = r.groupBy("sensor_id", "window_end").agg(F.max("temperature").alias("max_temperature"))
        last = F.max_by(F.struct("window_end", "max_temperature"), "window_end").alias("l")
        return g.groupBy("sensor_id").agg(last).select("sensor_id", "l.*")

    job = StreamJob(spark, "latest_window_max", run)
    windows = ExactWindowStream(job, 10, 5_000, ["sensor_id", "temperature"], maxima)
    table = KeyedTable(job, ["sensor_id"], version="window_end")
    job.process_all(stream(spark, data_dir, "readings", files_per_trigger),
                    lambda batch, batch_id: table.upsert(windows.closed(batch, batch_id), batch_id))
    columns = ["sensor_id", "window_end", "max_temperature"]
    rows = united(*(t if t is None else t.select(*columns) for t in (table.rows(), windows.still_open())))
    last = F.max_by(F.struct("window_end", "max_temperature"), "window_end").alias("l")
    return rows.groupBy("sensor_id").agg(last).select("sensor_id", "l.*")


# --- live keyed aggregates -------------------------------------------------------------------

def _live(spark: SparkSession, data_dir: str, table: str, job: str, build, keys, run: str | None,
          files_per_trigger: int | None, partition_by=()) -> DataFrame:
    """Run an update-mode streaming aggregation and upsert every micro-batch's
    changed rows into a keyed table; return the live rows."""
    run_of_job = StreamJob(spark, job, run)
    kept = KeyedTable(run_of_job, keys, partition_by=partition_by)
    run_of_job.process_all(build(stream(spark, data_dir, table, files_per_trigger)), kept.upsert, mode="update")
    return kept.rows()


def live_item_popularity(spark: SparkSession, data_dir: str, run: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    def build(web: DataFrame) -> DataFrame:
        v = web.where((F.col("kind") == "view") & F.col("item").isNotNull())
        return v.groupBy("item").agg(F.count(F.lit(1)).alias("views"))

    return _live(spark, data_dir, "web_events", "live_item_popularity", build, ["item"], run, files_per_trigger)


def live_cart_state(spark: SparkSession, data_dir: str, run: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Carts kept current; a line whose last quantity is <= 0 is sent as a tombstone."""

    def build(web: DataFrame) -> DataFrame:
        c = web.where((F.col("kind") == "cart") & F.col("item").isNotNull() & F.col("qty").isNotNull())
        g = c.groupBy("token", "item").agg(F.max(F.struct("seq", "qty")).alias("l"))
        return g.select("token", "item", F.col("l.qty").alias("qty"), (F.col("l.qty") <= 0).alias("deleted"))

    return _live(spark, data_dir, "web_events", "live_cart_state", build, ["token", "item"], run, files_per_trigger)


def live_session_table(spark: SparkSession, data_dir: str, run: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    def build(web: DataFrame) -> DataFrame:
        s = web.where(F.col("kind").isin("login", "view"))
        g = s.groupBy("token").agg(F.max(F.when(F.col("user_name").isNotNull(), F.struct("seq", "user_name"))).alias("u"),
                                   F.max("ts").alias("last_seen"))
        return g.select("token", F.col("u.user_name").alias("user_name"), "last_seen")

    return _live(spark, data_dir, "web_events", "live_session_table", build, ["token"], run, files_per_trigger)


def live_common_logs(spark: SparkSession, data_dir: str, run: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    def build(ops: DataFrame) -> DataFrame:
        logs = ops.where((F.col("kind") == "log") & F.col("message").isNotNull())
        return logs.groupBy("name", "severity", utc_hour("ts").alias("hour"), "message").agg(
            F.count(F.lit(1)).alias("count"))

    return _live(spark, data_dir, "ops_events", "live_common_logs", build,
                 ["name", "severity", "hour", "message"], run, files_per_trigger)


def live_multi_resolution_counters(spark: SparkSession, data_dir: str, run: str | None = None,
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Counters at every precision, kept current; each increment is fanned out to
    the seven precisions before the streaming aggregation."""

    def build(ops: DataFrame) -> DataFrame:
        inc = ops.where((F.col("kind") == "counter") & F.col("name").isNotNull() & F.col("value").isNotNull())
        x = inc.select("name", "value", epoch_seconds("ts").alias("t"),
                       F.explode(F.array(*[F.lit(p) for p in PRECISIONS])).alias("precision"))
        bucket = (F.floor(F.col("t") / F.col("precision")) * F.col("precision")).cast("long")
        return x.groupBy(F.col("precision").cast("int").alias("precision"), "name", bucket.alias("bucket")).agg(
            F.sum("value").alias("count"))

    out = _live(spark, data_dir, "ops_events", "live_multi_resolution_counters", build,
                ["name", "precision", "bucket"], run, files_per_trigger, partition_by=["precision"])
    return out.select("name", "precision", "bucket", "count")


def live_context_stats(spark: SparkSession, data_dir: str, run: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    def build(ops: DataFrame) -> DataFrame:
        s = ops.where((F.col("kind") == "stat") & F.col("value").isNotNull())
        return s.groupBy("context", F.col("name").alias("type"), utc_hour("ts").alias("hour")).agg(
            F.count(F.lit(1)).alias("count"), F.sum("value").alias("sum"),
            F.sum(F.col("value") * F.col("value")).alias("sumsq"), F.min("value").alias("min"),
            F.max("value").alias("max"))

    g = _live(spark, data_dir, "ops_events", "live_context_stats", build, ["context", "type", "hour"], run,
              files_per_trigger)
    var = (F.col("sumsq") - F.col("sum") * F.col("sum") / F.col("count")) / (F.col("count") - 1)
    return g.select("context", "type", "hour", "count", "sum", "sumsq", "min", "max",
                    (F.col("sum") / F.col("count")).alias("average"),
                    F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"))


def live_inverted_index(spark: SparkSession, data_dir: str, run: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Postings appended per micro-batch for articles not indexed before.

    The least-seq post of each new article is indexed; articles already in the
    index are skipped, so no posting is written twice.
    """
    job = StreamJob(spark, "live_inverted_index", run)

    def process(batch: DataFrame, batch_id: int) -> None:
        p = batch.where(F.col("action") == "post")
        first = p.groupBy("article_id").agg(F.min(F.struct("seq", "title", "body")).alias("p"))
        known = read_batches(spark, f"{job.folder}/postings")
        if known is not None and "batch_id" in known.columns:
            known = known.where(F.col("batch_id") < batch_id)
            first = first.join(known.select("article_id").distinct(), "article_id", "left_anti")
        content = F.concat(F.coalesce(F.col("p.title"), F.lit("")), F.lit(" "), F.coalesce(F.col("p.body"), F.lit("")))
        postings = first.select(F.explode(index_terms(content)).alias("term"), "article_id").distinct()
        job.write("postings", postings.sortWithinPartitions("term"), batch_id)

    job.process_all(stream(spark, data_dir, "article_events", files_per_trigger), process)
    return job.output("postings", "term string, article_id long").select("term", "article_id")


def live_unique_visitors(spark: SparkSession, data_dir: str, run: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visitors per UTC hour, each hour emitted once when it closes
    behind a one-hour watermark; the visitor sets of an hour are held only
    while it is open."""
    from tidemark.plans.shop import visitor_id

    def finalize(rows: DataFrame) -> DataFrame:
        r = rows.where(F.col("visitor").isNotNull())
        return r.groupBy(F.col("window_start").alias("hour")).agg(F.count_distinct("visitor").alias("visitors"))

    job = StreamJob(spark, "live_unique_visitors", run)
    windows = ExactWindowStream(job, 3600, 3_600_000, ["visitor"], finalize)
    src = stream(spark, data_dir, "web_events", files_per_trigger).select(
        "seq", "ts", visitor_id(F.col("token")).alias("visitor"))
    job.process_all(src, windows.process)
    return windows.results("hour timestamp, visitors long").select("hour", "visitors")


# --- fraud -------------------------------------------------------------------------------------

def fraud_alerts_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                        files_per_trigger: int | None = None, console: bool = True, within_ms: int = 60_000) -> DataFrame:
    """Stream of probe-then-large-charge alerts.

    Between batches only the last charge of each account is kept, and only while it can
    still matter: until a charge of any account is ``within_ms`` past it, with an hour to
    spare for charges that arrive late.  Alerts go to a log and, unless ``console`` is
    off, to the workers' standard error.  The returned table is the whole log.
    """
    job = StreamJob(spark, "fraud_alerts", run)

    def process(batch: DataFrame, batch_id: int) -> None:
        before, mark = job.carried("last", batch_id), job.carried("mark", batch_id)
        last_seq, high = (None, None) if mark is None else mark.first()
        charges = batch.where(F.col("amount").isNotNull()).select("account_id", "seq", "ts", "amount")
        if last_seq is not None:
            charges = charges.where(F.col("seq") > last_seq)  # others came before
        newest = batch.agg(F.max("seq"), F.max("ts")).first()
        seq, high = (max([v for v in pair if v is not None], default=None) for pair in zip((last_seq, high), newest))
        rows = united(before, charges)
        alerts = find_fraud(rows, within_ms=within_ms)
        if last_seq is not None:
            alerts = alerts.where(F.col("seq") > last_seq)
        job.write("alerts", alerts, batch_id)
        if console:
            alerts = read_batches(spark, f"{job.folder}/alerts")
            if alerts is not None and "batch_id" in alerts.columns:
                alerts.where(F.col("batch_id") == batch_id).foreach(lambda alert: print("fraud alert:", alert, file=sys.stderr))
        last = rows.groupBy("account_id").agg(F.max(F.struct("seq", "ts", "amount")).alias("l")).select("account_id", "l.*")
        expires = plus_millis("ts", within_ms + 3_600_000)
        job.carry("last", last.where(expires >= F.lit(high).cast("timestamp")), batch_id)
        job.note("mark", batch_id, seq=F.lit(seq).cast("long"), high=F.lit(high).cast("timestamp"))

    job.process_all(stream(spark, data_dir, "transactions", files_per_trigger), process)
    return job.output("alerts", "account_id long, seq long, ts timestamp, amount double, small_amount double")
