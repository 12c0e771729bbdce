"""Explicit schemas and loaders for the raw event tables.

Every table is read with a fixed ``StructType`` so that a batch job and its
streaming twin see exactly the same columns, and so that Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "readings": _schema(("seq", _L), ("sensor_id", _S), ("ts", _TS), ("temperature", _D), ("shard", _I)),
    "sensor_controls": _schema(
        ("seq", _L), ("kind", _S), ("sensor_id", _S), ("ts", _TS), ("level", _S),
        ("duration_ms", _L), ("threshold", _D),
    ),
    "sensor_rooms": _schema(("sensor_id", _S), ("room", _S)),
    "transactions": _schema(("seq", _L), ("account_id", _L), ("ts", _TS), ("amount", _D), ("merchant", _S)),
    "feed_lines": _schema(("source", _S), ("line_no", _L), ("value", _S), ("arrived", _TS)),
    "web_events": _schema(
        ("seq", _L), ("ts", _TS), ("kind", _S), ("token", _S), ("user_name", _S), ("item", _S),
        ("qty", _I), ("url", _S), ("client_ip", _S), ("query", _S),
    ),
    "article_events": _schema(
        ("seq", _L), ("ts", _TS), ("action", _S), ("article_id", _L), ("user_name", _S),
        ("title", _S), ("link", _S), ("body", _S), ("group_name", _S),
    ),
    "ops_events": _schema(
        ("seq", _L), ("ts", _TS), ("kind", _S), ("name", _S), ("severity", _S), ("message", _S),
        ("context", _S), ("value", _D), ("queue", _S), ("args", T.ArrayType(_S)), ("delay_ms", _L),
    ),
    "social_events": _schema(
        ("seq", _L), ("ts", _TS), ("action", _S), ("uid", _L), ("other_uid", _L), ("login", _S),
        ("display_name", _S), ("message", _S), ("data", T.MapType(_S, _S)), ("status_id", _L),
        ("country", _S), ("state", _S), ("member", _S), ("guild", _S), ("chat_id", _L),
        ("recipients", T.ArrayType(_L)),
    ),
    "ad_events": _schema(
        ("seq", _L), ("ts", _TS), ("action", _S), ("ad_id", _S), ("ad_type", _S), ("ad_value", _D),
        ("locations", T.ArrayType(_S)), ("content", _S), ("target_id", _L),
    ),
    "market_events": _schema(
        ("seq", _L), ("ts", _TS), ("action", _S), ("user_name", _S), ("item", _S), ("seller", _S),
        ("price", _D), ("funds", _L),
    ),
    "skill_lists": _schema(
        ("seq", _L), ("kind", _S), ("owner_id", _S), ("skills", T.ArrayType(_S)), ("applied_job", _S),
    ),
    "inventory_rows": _schema(("row_id", _S), ("data", _S), ("updated", _TS)),
    "row_refreshes": _schema(("seq", _L), ("ts", _TS), ("row_id", _S), ("delay_s", _L)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its fixed schema.

    ``data_dir/name.parquet`` may be a single file or a folder that new files
    are added to.  Each micro-batch takes all files that are there, or at most
    ``files_per_trigger``.  Files that were copied together have no order, so only
    a stream that takes them together sees all their rows in order of arrival.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Spark streams a single file, like a folder, only when a pattern names it.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")
