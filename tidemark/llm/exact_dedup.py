"""Exact deduplication that splits off the texts copied most often.

A Misra-Gries summary finds digests that may be frequent. One exact count
confirms them and picks the row that stays. That short table is broadcast, so
their copies are settled where they are read. All other digests are grouped by
an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def text_digest(text: str) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _reduce(counters: dict, capacity: int) -> dict:
    """Misra-Gries: take the (capacity + 1)-th largest count from all, and drop those at zero."""
    if len(counters) <= capacity:
        return counters
    floor = sorted(counters.values(), reverse=True)[capacity]
    return {k: n - floor for k, n in counters.items() if n > floor}


def frequent_digests(rows: DataFrame, capacity: int) -> DataFrame:
    """At most ``capacity`` digests, among them every one on over 2 / (capacity + 1) of the rows."""

    def summarise(batches):
        counters, total = {}, 0
        for batch in batches:
            total += batch.num_rows
            for pair in batch.column(0).value_counts().to_pylist():
                counters[pair["values"]] = counters.get(pair["values"], 0) + pair["counts"]
            counters = _reduce(counters, capacity)
        if total:
            digests = [None, *counters]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([total, *counters.values()], pa.int64())], ["digest", "seen"]
            )

    sums = saved(
        rows.select("digest").mapInArrow(summarise, "digest binary, seen long").groupBy("digest").agg(F.sum("seen").alias("seen"))
    )
    total = sums.where("digest is null").agg(F.sum("seen")).first()[0] or 0
    return sums.where(F.col("digest").isNotNull() & (F.col("seen") * (capacity + 1) > total)).select("digest")


def _winners(rows: DataFrame, order: Column, capacity: int) -> DataFrame:
    """For each frequent digest, the least ``order`` and the exact number of rows."""
    return saved(
        rows.join(F.broadcast(frequent_digests(rows, capacity)), "digest")
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    )


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts, the one with the smallest id stays; null ids come
    last, and of rows that repeat an id exactly one stays. Null texts equal empty
    ones. Other columns are ignored, and an empty table gives an empty result.
    ``capacity`` bounds the broadcast table.
    """
    rows = saved(
        docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    winners = F.broadcast(_winners(rows, order, capacity))
    frequent = rows.join(winners, "digest")
    same = Window.partitionBy("digest")
    rest = (
        rows.join(winners, "digest", "left_anti")
        .withColumn("first", F.min(order).over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return frequent.unionByName(rest).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """``docs`` with one row of each text: the one with the smallest id (null ids last). All columns stay."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), text_digest(text).alias("digest"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id")
    winners = _winners(rows.select("id", "digest"), order, capacity)
    chosen = F.broadcast(winners.select("digest", F.col("first.id").alias("first_id"), F.lit(True).alias("frequent")))
    left = rows.join(chosen, "digest", "left").where(F.col("frequent").isNull() | F.col("id").eqNullSafe(F.col("first_id")))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last()))
    return left.withColumn("place", place).where("place = 1").select("doc.*")
