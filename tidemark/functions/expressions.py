"""Scalar column expressions: units, epoch arithmetic, UTC formatting, parsing.

All time bucketing is done with epoch arithmetic on ``unix_micros`` so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius(fahrenheit: str | Column) -> Column:
    """Fahrenheit to Celsius: ``(t - 32) * 5 / 9``."""
    return (col(fahrenheit) - F.lit(32.0)) * F.lit(5.0 / 9.0)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000)).cast("long")


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(us)).cast("long") * F.lit(us))


def utc_hour(ts: str | Column) -> Column:
    return floor_to(ts, 3600)


def window_end(ts: str | Column, seconds: int) -> Column:
    """Exclusive end of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(col(ts)) / F.lit(us)).cast("long") + 1) * F.lit(us))


def plus_millis(ts: str | Column, millis: int | Column) -> Column:
    m = F.lit(millis) if isinstance(millis, int) else millis
    return F.timestamp_micros(F.unix_micros(col(ts)) + m.cast("long") * F.lit(1000))


def utc_text(spark: SparkSession, ts: str | Column, fmt: str) -> Column:
    """Format ``ts`` as wall-clock text in UTC whatever the session zone is."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    shifted = col(ts) if zone in ("UTC", "Etc/UTC", "Z", "GMT") else F.to_utc_timestamp(col(ts), zone)
    return F.date_format(shifted, fmt)


def strip(c: str | Column) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_int_text(c: str | Column) -> Column:
    """Base-10 integer with an optional sign."""
    return col(c).rlike(r"^[+-]?[0-9]+$")


def is_decimal_text(c: str | Column) -> Column:
    """Plain decimal number (optional sign, digits with an optional fraction)."""
    return col(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def dotted_ipv4_to_long(c: str | Column, strict: bool) -> Column:
    """Dotted address text as a 64-bit number: each part is a base-10 octet,
    ``a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d``.

    With ``strict`` the text must be exactly four octets 0-255, else null.
    Otherwise the parts are folded as ``acc * 256 + part`` whatever their
    count; a part that is not a base-10 number gives null.
    """
    parts = F.split(col(c), r"\.", -1)
    digits = F.forall(parts, lambda p: p.rlike(r"^[0-9]+$"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda acc, p: acc * F.lit(256) + p.try_cast("long"))
    ok = digits
    if strict:
        ok = (F.size(parts) == 4) & digits & F.forall(parts, lambda p: p.try_cast("long") <= 255)
    return F.when(ok, value)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
