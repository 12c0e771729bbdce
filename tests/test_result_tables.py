"""Tables that batch jobs write beside what they return."""

import uuid
from tidemark.plans import  sensors
from tidemark.sources.tables import load
from tidemark.streaming.runtime import job_folder

RUN = uuid.uuid4().hex


def run(spark, data_dir, job):
    """What the job returns, and a reader of the tables it writes."""
    rows = job(spark, data_dir, run=RUN)
    return rows, lambda name: spark.read.parquet(f"{job_folder(spark, job.__name__, RUN)}/{name}")


def test_tables_by_day(spark, small_dir):
    for job, name in ((sensors.room_window_avg, "means"), (sensors.sensor_alert_feed, "alerts")):
        rows, table = run(spark, small_dir, job)
        assert table(name).count() == rows.count() and table(name).select("day").distinct().count() > 1
