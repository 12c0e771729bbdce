"""Rankings that stay distributed.

``row_number()`` over an unpartitioned window (a global rank) or over a key
holding a large share of the rows runs in one task.  :func:`global_index`
instead range-partitions the rows by the sort order and saves them once with
their partition number, because sorting again may cut the ranges elsewhere.  It
counts each partition, turns the counts into offsets (a table with one row per
partition, safe to broadcast) and numbers rows inside each partition.  :func:`rank_within`
builds per-key positions on top of it, so a hot key is numbered by many
tasks.  For small fixed k, :func:`top_per_key` keeps Spark's
``WindowGroupLimit``, which trims each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, order: Sequence[Column], out: str = "_idx") -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total ``order``."""
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    d = ordered.join(F.broadcast(offsets), "_pid")
    idx = F.coalesce(F.col("_off"), F.lit(0)) + (F.col("_mid") - F.col("_first"))
    return d.withColumn(out, idx).drop("_pid", "_mid", "_first", "_off")


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: 1-based position within ``partition`` by ``order`` (a row number)."""
    if not partition:
        return global_index(df, order, "_idx").withColumn(out, F.col("_idx") + 1).drop("_idx")
    d = global_index(df, [*[F.col(p).asc_nulls_first() for p in partition], *order], "_idx")
    keys = [f"_key{i}" for i in range(len(partition))]
    starts = d.groupBy(*partition).agg(F.min("_idx").alias("_start")).select(
        *[F.col(p).alias(k) for p, k in zip(partition, keys)], "_start")
    cond = [F.col(p).eqNullSafe(F.col(k)) for p, k in zip(partition, keys)]
    j = d.join(starts, cond).drop(*keys)
    return j.withColumn(out, F.col("_idx") - F.col("_start") + 1).drop("_idx", "_start")


def top_per_key(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within ``partition``; the limit is pushed before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank", offset: int = 0) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+k`` of the total ``order`` with their 1-based position.

    ``limit`` after ``orderBy`` plans as a bounded top-k per partition and a
    final merge; the numbering is done on at most ``offset + k`` rows.
    """
    head = df.orderBy(*order).limit(offset + k)
    w = Window.orderBy(*order)
    return head.withColumn(out, F.row_number().over(w)).where(F.col(out) > offset)
