"""Per-row watermarks and late-data flags.

The watermark a row meets on arrival is the greatest event time among rows
that arrived before it (smaller ``seq``), minus a delay; the first row meets
none.  This is the exact, replayable form of a streaming watermark: a
micro-batch stream computes the same column by carrying the high-water mark
of earlier batches into the next (``initial_high``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import plus_millis
from tidemark.operators.scan import BUCKET, ROWS_PER_TASK, distinct_on, running_before, with_buckets


def arrival_watermark(
    df: DataFrame,
    delay_ms: int,
    order: str = "seq",
    ts: str = "ts",
    out: str = "wm",
    advance: Column | None = None,
    initial_high: Column | None = None,
    dedupe: bool = True,
    rows_per_bucket: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``out``: greatest ``advance`` (default: ``ts``) over rows with a
    smaller ``order``, minus ``delay_ms``; null when there is none.

    ``advance`` may be null for rows that must not move the watermark
    (punctuated watermarks).  ``initial_high`` is a high-water mark carried
    in from earlier input.  With ``dedupe`` rows repeating ``order`` count once.
    """
    d = with_buckets(df, order, rows_per_bucket, keys=[])
    if dedupe:
        d = distinct_on(d, [order], [BUCKET])
    value = F.col(ts) if advance is None else advance
    d = running_before(d, value, "_high", [order])
    high = F.col("_high") if initial_high is None else F.greatest(F.col("_high"), initial_high)
    return d.withColumn(out, plus_millis(high, -delay_ms)).drop("_high", BUCKET)


def is_late_row(ts: str = "ts", wm: str = "wm") -> Column:
    """A row is late when its event time is strictly behind its watermark."""
    return F.col(wm).isNotNull() & (F.col(ts) < F.col(wm))


def is_closed_window(end: str | Column, wm: str = "wm") -> Column:
    """A window ``[start, end)`` is closed once the watermark reaches ``end - 1 ms``."""
    e = F.col(end) if isinstance(end, str) else end
    return F.col(wm).isNotNull() & (plus_millis(e, -1) <= F.col(wm))
