"""Shop-front jobs over ``web_events``: popularity, sessions, carts, caching, visitors."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import floor_to, utc_hour
from tidemark.operators.pairs import shared_pairs
from tidemark.operators.ranking import rank_within, top_k, top_per_key
from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table


def _web(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_events")


def view_counts(web: DataFrame) -> DataFrame:
    """Views per item (null items ignored)."""
    return web.where((F.col("kind") == "view") & F.col("item").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("views")
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = view_counts(_web(spark, data_dir))
    ranked = rank_within(counts, [], [F.col("views").desc(), F.col("item").asc()])
    return ranked.select("item", "views", F.col("rank").cast("int").alias("rank"))


def sessions(web: DataFrame) -> DataFrame:
    """Per token: user of its latest login/view row with a user, and last-seen time."""
    d = web.where(F.col("kind").isin("login", "view"))
    return d.groupBy("token").agg(
        F.max(F.when(F.col("user_name").isNotNull(), F.struct("seq", "user_name"))).alias("u"),
        F.max("ts").alias("last_seen"),
    ).select("token", F.col("u.user_name").alias("user_name"), "last_seen")


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(_web(spark, data_dir))


def carts(web: DataFrame) -> DataFrame:
    """Last quantity per (token, item); a quantity of zero or less removes the line."""
    d = web.where((F.col("kind") == "cart") & F.col("item").isNotNull() & F.col("qty").isNotNull())
    last = d.groupBy("token", "item").agg(F.max_by("qty", "seq").alias("qty"))
    return last.where(F.col("qty") > 0)


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts(_web(spark, data_dir))


def recently_viewed(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    d = _web(spark, data_dir).where((F.col("kind") == "view") & F.col("item").isNotNull())
    last = d.groupBy("token", "item").agg(floor_to(F.max("ts"), 1).alias("last_viewed"))
    top = top_per_key(last, ["token"], [F.col("last_viewed").desc(), F.col("item").desc()], k)
    return top.select("token", "item", "last_viewed", F.col("rank").cast("int"))


def viewed_together(web: DataFrame, n: int = 10, block: int = 10_000) -> DataFrame:
    """For each item the ``n`` others seen in most of its sessions, the first in byte order on equal counts."""
    views = web.where((F.col("kind") == "view") & F.col("item").isNotNull()).select("token", "item").distinct()
    pairs = shared_pairs(views.withColumnRenamed("item", "a"), views.withColumnRenamed("item", "b"), "token", block)
    counts = pairs.where("a < b").groupBy("a", "b").agg(F.count("*").alias("sessions"))
    sides = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other_item")),
                    F.struct(F.col("b").alias("item"), F.col("a").alias("other_item")))
    both = counts.select(F.explode(sides).alias("side"), "sessions").select("side.*", "sessions")
    top = top_per_key(both, ["item"], [F.col("sessions").desc(), F.col("other_item").asc()], n, out="position")
    return top.withColumn("position", F.col("position").cast("int"))


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewed_together(_web(spark, data_dir))


def kept_sessions(web: DataFrame, limit: int = 1000) -> DataFrame:
    s = sessions(web)
    return top_k(s, [F.col("last_seen").desc(), F.col("token").desc()], limit).select("token", "last_seen")


def session_retention(spark: SparkSession, data_dir: str, run: str | None = None, limit: int = 1000,
                      full: bool = False) -> DataFrame:
    """The newest sessions.  The run's folder gets ``web_events`` without the history of the others."""
    web = _web(spark, data_dir)
    kept = result_table(kept_sessions(web, limit), "session_retention", "sessions", run)
    result_table(pruned_history(web, kept, full), "session_retention", "web_events", run)
    return kept


def pruned_history(web: DataFrame, kept: DataFrame, full: bool = False) -> DataFrame:
    """Web events after retention: logins and views of dropped sessions are
    removed, and with ``full`` their cart rows too.  Other rows stay."""
    kinds = ["login", "view", "cart"] if full else ["login", "view"]
    keep = kept.select("token")
    # ``kept`` holds at most ``limit`` rows, so it is broadcast.
    session_rows = web.where(F.col("kind").isin(*kinds)).join(F.broadcast(keep), "token", "left_semi")
    return web.where(~F.col("kind").isin(*kinds)).unionByName(session_rows)


def cacheable(web: DataFrame, top_items: int = 10_000) -> DataFrame:
    """Per view/request row: may its page be cached?

    Valid URL scheme, an ``item`` parameter (the last repeat wins) with a
    non-empty value among the ``top_items`` most viewed, and no ``_``
    cache-busting parameter.
    """
    d = web.where(F.col("kind").isin("view", "request") & F.col("url").isNotNull()).select("seq", "url")
    valid = F.col("url").rlike(r"^(http://|https://|ftp://|file:)")
    query = F.when(F.col("url").contains("?"), F.regexp_extract("url", r"^[^?]*\?([^#]*)", 1))
    params = F.transform(
        F.split(F.coalesce(query, F.lit("")), "&", -1),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(p.contains("="), F.substr(p, F.instr(p, "=") + 1)).alias("value"),
        ),
    )
    d = d.withColumn("_params", F.when(query.isNotNull(), params).otherwise(F.array()))
    item = F.try_element_at(F.filter("_params", lambda p: p["name"] == "item"), F.lit(-1))["value"]
    buster = F.exists("_params", lambda p: p["name"] == "_")
    d = d.withColumn("_item", item).withColumn("_ok", valid & ~buster & (F.length(F.col("_item")) > 0))
    # The head of the popularity ranking is bounded by ``top_items``: broadcast it.
    top = top_k(view_counts(web), [F.col("views").desc(), F.col("item").asc()], top_items).select(
        F.col("item").alias("_top")
    )
    j = d.join(F.broadcast(top), d["_item"] == top["_top"], "left")
    return j.select("seq", "url", (F.col("_ok") & F.col("_top").isNotNull()).alias("cacheable"))


def cacheable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cacheable(_web(spark, data_dir))


def rolling_list_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view row: the items its session has viewed so far, in arrival order."""
    d = _web(spark, data_dir).where((F.col("kind") == "view") & F.col("item").isNotNull())
    w = Window.partitionBy("token").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return d.select("seq", "token", F.collect_list("item").over(w).alias("items_so_far"))


def countdown_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtract-one-while-positive loop on each cart quantity.

    Every value makes at least one round; a value ``v >= 1`` leaves after
    ``v`` rounds at 0, any other value after one round at ``v - 1``.  The
    loop's fixpoint is evaluated in closed form per row rather than by
    re-running a Spark job per round.
    """
    d = _web(spark, data_dir).where((F.col("kind") == "cart") & F.col("qty").isNotNull())
    start = F.col("qty")
    return d.select(
        "seq", start.alias("start"),
        F.when(start >= 1, F.lit(0)).otherwise(start - 1).cast("int").alias("result"),
        F.when(start >= 1, start).otherwise(F.lit(1)).cast("int").alias("rounds"),
    )


# --- visitors -------------------------------------------------------------------

def visitor_id(token) -> F.Column:
    """First 15 hex digits of the session token (dashes removed), lower-cased; null if not hex."""
    t = F.substring(F.regexp_replace(token, "-", ""), 1, 15)
    return F.when(t.rlike(r"^[0-9a-fA-F]{15}$"), F.lower(t))


def visits(web: DataFrame) -> DataFrame:
    return web.select(utc_hour("ts").alias("hour"), visitor_id(F.col("token")).alias("visitor"), "seq", "ts")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    v = visits(_web(spark, data_dir)).where(F.col("visitor").isNotNull())
    return v.groupBy("hour").agg(F.count_distinct("visitor").alias("visitors"))


def expected_from(visitors: DataFrame, default: int = 1_000_000) -> DataFrame:
    """2^ceil(log2(1.5 n)) with n the visitors of the same hour a day earlier."""
    prev = visitors.select((F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"), F.col("visitors").alias("n"))
    j = visitors.join(prev, "hour", "left")
    n = F.coalesce(F.col("n"), F.lit(default)).cast("long")
    # smallest k with 2^k >= 1.5 n  <=>  2^(k+1) >= 3 n
    bits = F.length(F.bin(n * 3 - 1))
    return j.select("hour", F.pow(F.lit(2.0), bits - 1).cast("long").alias("expected"))


def expected_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_from(unique_visitors(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct visitors per hour: fixed memory per hour."""
    v = visits(_web(spark, data_dir)).where(F.col("visitor").isNotNull())
    return v.groupBy("hour").agg(F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors_estimate"))


_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Every item's count is underestimated by at most (rows seen) / (capacity + 1).
    """

    def run(batches):
        counts = pd.Series(dtype="int64")
        for b in batches:
            c = b["item"].value_counts()
            counts = counts.add(c, fill_value=0) if len(counts) else c.astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index.astype(str), "n": counts.values.astype("int64")})

    return run


def heavy_items(views: DataFrame, k: int = 100, capacity: int = 2000) -> DataFrame:
    """Approximate top-``k`` items in memory bounded by ``capacity`` counters per task.

    Partition summaries are merged by summing; each estimate is low by at most
    N / (capacity + 1) over the N view rows.
    """
    summaries = views.select("item").mapInPandas(_misra_gries(capacity), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("n").cast("double").alias("views_estimate"))
    return merged.orderBy(F.col("views_estimate").desc(), F.col("item").asc()).limit(k)


def approx_item_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    web = _web(spark, data_dir)
    views = web.where((F.col("kind") == "view") & F.col("item").isNotNull())
    return heavy_items(views)
