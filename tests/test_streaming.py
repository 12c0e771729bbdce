"""Streaming jobs equal their batch definitions, across several micro-batches,
a restart from the checkpoint, and a replayed prefix of the input."""

import os
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import assert_same
from tidemark.plans import sensors, shop
from tidemark.sources.tables import table_path
from tidemark.streaming import jobs

RUN = uuid.uuid4().hex  # job folders of this test session


def _split(spark, src_dir, name, dest, parts):
    """Copy table ``name`` into ``dest/name.parquet/`` as ``parts`` files in seq order."""
    table = pq.read_table(table_path(src_dir, name)).sort_by("seq")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        os.utime(p, (1_700_000_000 + i,) * 2)  # a stream takes the oldest file first
        paths.append(p)
    return paths


def _stage(spark, src_dir, name, dest, parts):
    """Split into files, keeping them aside in ``dest/_incoming`` so a test can release them in order."""
    staged = os.path.join(dest, "_incoming", name)
    os.makedirs(staged, exist_ok=True)
    paths = _split(spark, src_dir, name, os.path.join(dest, "_incoming"), parts)
    os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
    return paths


def _release(paths, dest, name):
    for p in paths:
        os.link(p, os.path.join(dest, f"{name}.parquet", os.path.basename(p)))


def test_window_stream_matches_batch_across_batches_and_restart(spark, small_dir, tmp_path):
    dest = str(tmp_path)
    paths = _stage(spark, small_dir, "readings", dest, 4)
    _release(paths[:2], dest, "readings")
    jobs.avg_temperature_stream(spark, dest, run=f"t1-{RUN}", files_per_trigger=1)
    _release(paths[2:], dest, "readings")
    resumed = jobs.avg_temperature_stream(spark, dest, run=f"t1-{RUN}", files_per_trigger=1)
    expected = sensors.avg_temperature_batch(spark, small_dir)
    assert_same(resumed, expected.toPandas())


def test_window_streams_resumed_twice_equal_the_batch_result(spark, tmp_path):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    # Made-up readings: the second file closes no window, the third adds to one left open and closes all before it.
    files = [[(1, 0, 50.0), (2, 20, 60.0), (3, 40, 70.0)], [(4, 40.5, 80.0)], [(5, 40.2, 90.0), (6, 90, 40.0)]]
    types = {"seq": pa.int64(), "sensor_id": pa.string(), "ts": pa.timestamp("us", "UTC"),
             "temperature": pa.float64(), "shard": pa.int32()}
    folder = tmp_path / "readings.parquet"
    folder.mkdir()
    for n, rows in enumerate(files):
        rows = [(seq, "s", start + timedelta(seconds=at), value, 0) for seq, at, value in rows]
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types)),
                       folder / f"part-{n}.parquet")
        for stream, batch in ((jobs.avg_temperature_stream, sensors.avg_temperature_batch),
                              (jobs.exactly_once_window_avg_files, sensors.global_window_avg_batch),
                              (jobs.replay_safe_window_avg, sensors.global_window_avg_batch)):
            found = stream(spark, str(tmp_path), run=f"{stream.__name__}-{RUN}", files_per_trigger=1)
            assert_same(found, batch(spark, str(tmp_path)).toPandas())


def test_exactly_once_lines_and_replay_safe_delivery(spark, small_dir, tmp_path):
    dest = str(tmp_path)
    _split(spark, small_dir, "readings", dest, 3)
    expected = sensors.global_window_avg_batch(spark, small_dir).toPandas()
    assert_same(jobs.exactly_once_window_avg_files(spark, dest, run=f"f1-{RUN}", files_per_trigger=1), expected)
    assert_same(jobs.replay_safe_window_avg(spark, dest, run=f"r1-{RUN}", files_per_trigger=1), expected)


def test_delivered_rows_are_printed_without_passing_through_the_driver(spark, small_dir, monkeypatch):
    monkeypatch.delattr(type(spark.range(1)), "toLocalIterator")
    expected = sensors.global_window_avg_batch(spark, small_dir).toPandas()
    assert_same(jobs.replay_safe_window_avg(spark, small_dir, run=f"r2-{RUN}"), expected)


def test_upsert_survives_a_replayed_prefix(spark, small_dir, tmp_path):
    dest = str(tmp_path)
    paths = _split(spark, small_dir, "readings", dest, 3)
    first = jobs.sensor_upsert_stream(spark, dest, run=f"u1-{RUN}", files_per_trigger=1).toPandas()
    # deliver the first file again under a new name: the same rows arrive twice
    os.link(paths[0], paths[0].replace("part-000", "part-999"))
    again = jobs.sensor_upsert_stream(spark, dest, run=f"u1-{RUN}", files_per_trigger=1)
    assert_same(again, first)
    assert_same(again, sensors.latest_temperature(spark, small_dir).toPandas())


def test_live_counts_resume_without_double_counting(spark, small_dir, tmp_path):
    dest = str(tmp_path)
    paths = _stage(spark, small_dir, "web_events", dest, 3)
    _release(paths[:1], dest, "web_events")
    jobs.live_item_popularity(spark, dest, run=f"p1-{RUN}", files_per_trigger=1)
    _release(paths[1:], dest, "web_events")
    out = jobs.live_item_popularity(spark, dest, run=f"p1-{RUN}", files_per_trigger=1)
    expected = shop.item_popularity(spark, small_dir).select("item", "views").toPandas()
    assert_same(out, expected)
    carts = jobs.live_cart_state(spark, dest, run=f"c1-{RUN}", files_per_trigger=1)
    assert_same(carts, shop.cart_state(spark, small_dir).toPandas())


def test_fraud_stream_alerts_once_across_restart_and_replay(spark, small_dir, tmp_path):
    dest = str(tmp_path)
    paths = _stage(spark, small_dir, "transactions", dest, 4)
    _release(paths[:2], dest, "transactions")
    jobs.fraud_alerts_stream(spark, dest, run=f"a1-{RUN}", files_per_trigger=1)
    _release(paths[2:], dest, "transactions")
    # the second file arrives again under a new name: its rows must not alert twice
    os.link(paths[1], os.path.join(dest, "transactions.parquet", "part-999.parquet"))
    out = jobs.fraud_alerts_stream(spark, dest, run=f"a1-{RUN}", files_per_trigger=1)
    assert_same(out, sensors.fraud_alerts_batch(spark, small_dir).toPandas())


def test_live_unique_visitors_equal_the_batch_result(spark, small_dir):
    assert_same(jobs.live_unique_visitors(spark, small_dir), shop.unique_visitors(spark, small_dir).toPandas())
