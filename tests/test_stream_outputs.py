"""Streams with several outputs or carried totals: stopped and resumed twice, they equal the batch jobs."""

import os
import uuid

import pytest

from conftest import assert_same
from test_streaming import _release, _stage
from tidemark.plans import sensors
from tidemark.sources.tables import load
from tidemark.streaming import jobs, readings
from tidemark.streaming.sinks import KeyedTable, StreamJob

RUN = uuid.uuid4().hex
quiet = {"show": lambda rows: None}


@pytest.fixture(scope="module")
def parts(spark, small_dir, tmp_path_factory):
    """A folder for each stage of delivery: one file of readings, then two, then all three and the second once more."""
    folder = str(tmp_path_factory.mktemp("stages"))
    files = _stage(spark, small_dir, "readings", folder, 3)
    again = files[1].replace("part-001", "part-003")
    os.link(files[1], again)
    return folder, [files[:1], files[1:2], [files[2], again]]


def resumed_twice(spark, job, parts, dest, name, **options):
    os.makedirs(os.path.join(dest, f"{name}.parquet"))
    for files in parts[1]:
        _release(files, dest, name)
        found = job(spark, dest, run=f"{job.__name__}-{RUN}", files_per_trigger=1, **options)
    return found


def written(spark, job, run, name, schema):
    return StreamJob(spark, job, f"{run}-{RUN}").output(name, schema)


READING = "seq long, sensor_id string, ts timestamp, temperature double, shard int"


@pytest.mark.parametrize("job, batch, options", [
    (readings.key_exceedance_counts, sensors.key_exceedance_counts, {}),
    (readings.shard_exceedance_counts, sensors.shard_exceedance_counts, {}),
    (readings.rolling_max_reading, sensors.rolling_max_reading, quiet),
    (jobs.latest_window_max_stream, sensors.latest_window_max, {}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_totals_outlast_restarts(spark, small_dir, parts, tmp_path, job, batch, options):
    assert_same(resumed_twice(spark, job, parts, str(tmp_path), "readings", **options), batch(spark, small_dir).toPandas())


def test_alarms_and_all_readings(spark, small_dir, parts, tmp_path):
    alarms = resumed_twice(spark, readings.freezing_alarms, parts, str(tmp_path), "readings")
    assert_same(alarms, sensors.freezing_side_output(spark, small_dir).toPandas())
    passed = written(spark, "freezing_alarms", "freezing_alarms", "readings", READING)
    assert passed.count() == load(spark, str(tmp_path), "readings").count()


def test_late_readings_have_an_output_of_their_own(spark, small_dir, parts, tmp_path):
    marked = resumed_twice(spark, readings.late_readings, parts, str(tmp_path), "readings")
    expected = sensors.late_row_split(spark, small_dir).toPandas()
    assert_same(marked, expected)
    late = written(spark, "late_readings", "late_readings", "late", READING)
    assert sorted(r.seq for r in late.collect()) == sorted(expected[expected.late].seq)


def test_rows_behind_closed_windows_have_an_output_of_their_own(spark, small_dir, parts, tmp_path):
    counts = resumed_twice(spark, readings.window_counts, parts, str(tmp_path), "readings")
    assert_same(counts, sensors.window_counts_late_split(spark, small_dir).toPandas())
    assert_same(written(spark, "window_counts", "window_counts", "late", READING), sensors.late_window_rows(spark, small_dir).toPandas())


def test_uncommitted_batches_stay_hidden(spark, small_dir):
    run = f"hidden-{RUN}"
    found = readings.freezing_alarms(spark, small_dir, run)
    rows = found.count()
    # A batch that wrote its rows and failed before the checkpoint committed it.
    StreamJob(spark, "freezing_alarms", run).write("alarms", found, 1)
    assert readings.freezing_alarms(spark, small_dir, run).count() == rows > 0


def test_keyed_tables_stay_small(spark):
    class Committed(StreamJob):
        last = -1

        def last_commit(self):
            return self.last

    job = Committed(spark, "keyed", RUN)
    table, expected = KeyedTable(job, ["k"], every=2), {}
    for batch in range(9):
        rows = [(batch % 3, batch, False), (100 + batch, batch, False), (99 + batch, batch, True)]
        for _ in range(2):  # each batch is replayed once
            table.upsert(spark.createDataFrame(rows, "k long, v long, deleted boolean").coalesce(1), batch)
        job.last = batch
        expected = {k: v for k, v in expected.items() if k < 100} | {batch % 3: batch, 100 + batch: batch}
        assert {r.k: r.v for r in table.rows().collect()} == expected
    assert len(os.listdir(job.folder.removeprefix("file:"))) == 6
