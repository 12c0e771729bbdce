"""Per-key ordered operators: previous value, running folds, as-of lookups.

All of them use the bucketed scan of :mod:`tidemark.operators.scan`, so a
key holding a large share of the rows is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.operators.scan import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    dealt,
    distinct_on,
    last_before,
    running_before,
    running_upto,
    with_buckets,
)


def keyed_scan_input(
    df: DataFrame, keys: Sequence[str], order: str, unique: str | None = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Bucket ``df`` by ``order`` and co-partition it by ``(keys, bucket)``,
    dropping rows that repeat ``unique`` within that partitioning."""
    d = with_buckets(df, order, rows_per_bucket, keys=keys)
    return d if unique is None else distinct_on(d, [unique], [*keys, BUCKET])


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str
) -> DataFrame:
    """``out``: the last non-null ``value`` of an earlier row of the same key."""
    return last_before(df, value, out, order, keys)


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str, how: str
) -> DataFrame:
    """Inclusive running ``how`` (sum, count, max, min) per key."""
    return running_upto(df, value, out, order, keys, how)


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str
) -> DataFrame:
    return running_before(df, value, out, order, keys, "max")


def finish(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET)


def fold_sorted(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fold: Callable[[tuple, Iterator[tuple]], Iterator[tuple]],
    schema: str, rows: int = 0,
) -> DataFrame:
    """Run ``fold(key, rows)`` over the rows of each key in order, as they stream through a task.

    Rows come as tuples in the order of ``df.columns``, and ``fold`` yields tuples of
    ``schema``.  Only what ``fold`` itself keeps is held in memory.  Keys are split over
    tasks, so a key that may hold a large share of the rows needs a bucket among ``keys``.
    ``rows`` says about how many there are, if they may be too many for the usual tasks.
    """
    places = [df.columns.index(k) for k in keys]
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        results = (out for key, group in groupby(rows, lambda r: tuple(r[i] for i in places)) for out in fold(key, group))
        while part := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return dealt(df, keys, rows).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
