"""How much of a table's files a stream takes at a time."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import readings


def test_small_files_are_taken_together(spark, tmp_path):
    """Files copied in another order than they were filled lose no reading."""
    day, schema = dt.datetime(2024, 3, 1), SCHEMAS["readings"]
    folder = tmp_path / "readings.parquet"
    for i, start in enumerate((200, 100, 0)):
        values = [{"seq": seq, "ts": day + dt.timedelta(seconds=seq), "sensor_id": "s", "shard": 0, "temperature": 130.0}
                  for seq in range(start, start + 5)]
        rows = [tuple(v.get(name) for name in schema.names) for v in values]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("part-*"):
            if file.stat().st_mtime > 2_000:
                os.utime(file, (1_000 + i, 1_000 + i))
    found = readings.shard_exceedance_counts(spark, str(tmp_path))
    assert sorted(r["shard_count"] for r in found.collect()) == list(range(1, 16))
