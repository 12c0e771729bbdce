"""Item market jobs over ``market_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table


def _inventory_events(market: DataFrame) -> DataFrame:
    return market.where(F.col("action").isin("stock", "list"))


def listings(market: DataFrame) -> DataFrame:
    """Each list request with whether it succeeded.

    After any list request the item is not held (it was listed, or it was not
    held to begin with), and only stock rows make it held again.  So a request
    succeeds exactly when the seller's previous stock/list row for that item
    is a stock row.
    """
    ev = _inventory_events(market)
    w = Window.partitionBy("user_name", "item").orderBy("seq")
    ev = ev.withColumn("_prev", F.lag("action").over(w))
    lst = ev.where(F.col("action") == "list")
    return lst.select("seq", F.col("user_name").alias("seller"), "item", "price",
                      F.coalesce(F.col("_prev") == "stock", F.lit(False)).alias("listed"))


def remaining_inventory(market: DataFrame) -> DataFrame:
    """(user_name, item) still held after the listings: the last stock/list row is a stock."""
    ev = _inventory_events(market)
    last = ev.groupBy("user_name", "item").agg(F.max_by("action", "seq").alias("a"))
    return last.where(F.col("a") == "stock").select("user_name", "item")


def market_listings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Each list request and its outcome.  The run's folder gets the ``inventory`` that is left."""
    market = load(spark, data_dir, "market_events")
    result_table(remaining_inventory(market), "market_listings", "inventory", run)
    return listings(market)
