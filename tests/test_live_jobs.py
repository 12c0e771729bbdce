"""Live tables equal the batch results over the same rows."""

import gzip

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from tidemark.plans import  ops, sensors, social
from tidemark.sources.tables import load


def log_counts(spark, data_dir):
    return ops.log_frequencies(load(spark, data_dir, "ops_events"))


def test_early_counts_grow_to_the_final_one(spark, small_dir):
    found = {}
    for r in sensors.early_firing_counts(spark, small_dir).collect():
        found.setdefault((r.sensor_id, r.window_end), []).append((r.final, r.watermark is not None, r.watermark, r["count"]))
    assert any(len(rows) > 2 for rows in found.values())
    for rows in found.values():
        counts = [count for *_, count in sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0))]
        assert counts == sorted(counts) and [final for final, *_ in rows].count(True) == 1


def test_contacts_by_prefix(spark, small_dir):
    found = social.contact_autocomplete(spark, small_dir)
    assert_same(found, social.recent_contacts(spark, small_dir).where(F.lower("contact").startswith("ma")).toPandas())
    assert found.count()


def test_refilled_timelines_have_no_gaps_and_no_deleted_posts(spark, small_dir):
    purged = {(r.uid, r.status_id) for r in social.timeline_purge(spark, small_dir).collect()}
    found = {}
    for r in social.timeline_refill(spark, small_dir).collect():
        found.setdefault(r.uid, []).append(r.position)
        assert (r.uid, r.status_id) not in purged
    assert found and all(sorted(places) == list(range(1, len(places) + 1)) for places in found.values())
