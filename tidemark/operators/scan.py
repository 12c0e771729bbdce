"""Ordered scans that stay distributed.

Many stream operators depend on arrival order: a watermark is the running
maximum of event time, a rolling aggregate is a running fold per key, an
as-of join needs the last control value before each row.  A plain
``Window.partitionBy(key).orderBy(seq)`` sends every row of a key -- or, for
an unkeyed scan, the whole table -- to one task.  These helpers split the
order column into contiguous ranges ("buckets") of bounded size instead:

1. aggregate each ``(key, bucket)`` (a small summary table),
2. scan the summary per key to get each bucket's carry-in,
3. join the carry-in back (small side: adaptive execution broadcasts it),
4. finish with a window partitioned by ``(key, bucket)``.

A hot key is thereby spread over many tasks, and no task holds more than
``rows_per_bucket`` rows of any key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
#: About how many rows go to one task when they are dealt by key.
ROWS_PER_TASK = 1 << 18


def _order_value(df: DataFrame, order: str) -> Column:
    dtype = dict(df.dtypes)[order]
    return F.unix_micros(F.col(order)) if dtype.startswith("timestamp") else F.col(order).cast("long")


def dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt to tasks by ``keys``: more rows make more tasks, not larger ones."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*([tasks] if tasks > usual else []), *[F.col(k) for k in keys])


def with_buckets(
    df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, ties: Column | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``order`` holding about ``rows_per_bucket`` rows.

    The bounds are approximate quantiles, so outlying values don't crowd the others
    into one bucket.  A value that fills buckets by itself is split by ``ties``, a
    number that rises with the rest of the order (null for rows that come first).
    Rows without an ``order`` value have no bucket.  With ``keys`` the rows are dealt to
    tasks by these and the bucket, which the scans below then need no shuffle for.
    """
    d = df.withColumn("_at", _order_value(df, order).cast("double"))
    rows = d.agg(F.count("_at")).first()[0]
    buckets = math.ceil(rows / max(1, rows_per_bucket))
    cuts = d.approxQuantile("_at", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else [0.0]
    full = sorted({low for low, high in pairwise(cuts) if low == high})
    bounds = sorted({*cuts, *(math.nextafter(value, math.inf) for value in full)})
    ranges = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_at", outputCol="_range", handleInvalid="keep")
    d = ranges.transform(d)
    bucket = F.when(F.col("_at").isNotNull(), F.col("_range").cast("long"))
    if not full or ties is None:
        d = d.withColumn(BUCKET, bucket).drop("_at", "_range")
        return d if keys is None else dealt(d, [*keys, BUCKET], rows)
    d = d.withColumn("_tie", ties)
    spans = (
        d.where(F.col("_at").isin(full))
        .groupBy("_at")
        .agg(F.min("_tie").alias("_lo"), F.max("_tie").alias("_hi"), F.ceil(F.count("*") / rows_per_bucket).alias("_parts"))
    )
    most = spans.agg(F.max("_parts")).first()[0]
    part = F.floor((F.col("_tie") - F.col("_lo")) * F.col("_parts") / (F.col("_hi") - F.col("_lo") + 1))
    d = d.join(spans, "_at", "left").withColumn(BUCKET, bucket * most + F.coalesce(part, F.lit(0)))
    d = d.drop("_at", "_range", "_tie", "_lo", "_hi", "_parts")
    return d if keys is None else dealt(d, [*keys, BUCKET], rows)


def distinct_on(df: DataFrame, unique: Sequence[str], partition: Sequence[str]) -> DataFrame:
    """Keep one row per ``unique`` value of a frame that is dealt by ``partition``.

    ``unique`` must determine ``partition`` (e.g. ``seq`` determines its
    bucket and, for exact replays, its key), so the de-duplication shares the
    exchange that the following ordered window needs.
    """
    return df.dropDuplicates(list(dict.fromkeys([*partition, *unique])))


def running_before(
    df: DataFrame,
    value: Column,
    out: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
    how: str = "max",
) -> DataFrame:
    """``out`` = ``how`` (max/min/sum) of ``value`` over the rows of the same
    ``partition`` that come strictly before this row in ``order``.

    ``df`` must carry ``_bucket`` (see :func:`with_buckets`), computed from
    the leading ``order`` column, and ``order`` must be unique per partition.
    """
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    merge = {"max": F.greatest, "min": F.least}.get(how)
    part = list(partition)
    tmp = f"_v_{out}"
    d = df.withColumn(tmp, value)
    summary = d.groupBy(*part, BUCKET).agg(agg(tmp).alias("_b"))
    w_sum = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, BUCKET, agg("_b").over(w_sum).alias("_carry"))
    d = d.join(carry, [*part, BUCKET], "left")
    w = Window.partitionBy(*part, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = agg(tmp).over(w)
    if merge is not None:
        total = merge(F.col("_carry"), local)
    else:
        total = F.when(F.col("_carry").isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    return d.withColumn(out, total).drop(tmp, "_carry")


def last_before(
    df: DataFrame,
    value: Column,
    out: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
) -> DataFrame:
    """``out`` = the last non-null ``value`` among the rows of the same
    ``partition`` strictly before this row in ``order`` (null if none).

    Same bucket contract as :func:`running_before`.
    """
    part = list(partition)
    tmp = f"_v_{out}"
    d = df.withColumn(tmp, value)
    # every (partition, bucket) present needs a summary row, even one without a value
    keyed = F.when(F.col(tmp).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(tmp).alias("_val")))
    summary = d.groupBy(*part, BUCKET).agg(F.max(keyed)["_val"].alias("_b"))
    w_sum = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, BUCKET, F.last("_b", ignorenulls=True).over(w_sum).alias("_carry"))
    d = d.join(carry, [*part, BUCKET], "left")
    w = Window.partitionBy(*part, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.last(F.col(tmp), ignorenulls=True).over(w)
    return d.withColumn(out, F.coalesce(local, F.col("_carry"))).drop(tmp, "_carry")


def running_upto(
    df: DataFrame,
    value: Column,
    out: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
    how: str = "sum",
) -> DataFrame:
    """Inclusive running aggregate: ``how`` over rows up to and including this one."""
    agg = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[how]
    part = list(partition)
    tmp = f"_v_{out}"
    d = df.withColumn(tmp, value)
    summary = d.groupBy(*part, BUCKET).agg(agg(tmp).alias("_b"))
    outer = F.sum if how in ("sum", "count") else agg
    w_sum = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, BUCKET, outer("_b").over(w_sum).alias("_carry"))
    d = d.join(carry, [*part, BUCKET], "left")
    w = Window.partitionBy(*part, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = agg(tmp).over(w)
    if how in ("sum", "count"):
        total = F.coalesce(F.col("_carry"), F.lit(0)) + local
    else:
        total = (F.greatest if how == "max" else F.least)(F.col("_carry"), local)
    return d.withColumn(out, total).drop(tmp, "_carry")
