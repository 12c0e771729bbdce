"""Order-dependent jobs against small sequential models of the same rules."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Row

from conftest import assert_same
from tidemark.operators import sensors as ops
from tidemark.plans import shop, social
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def _readings(spark, rows):
    return spark.createDataFrame([Row(seq=s, sensor_id=k, ts=T0 + dt.timedelta(milliseconds=ms), temperature=t, shard=0)
                                  for s, k, ms, t in rows], SCHEMAS["readings"])


def _rising_model(rows, as_of):
    fires = []
    by = {}
    for s, k, ms, t in sorted(rows):
        by.setdefault(k, []).append((s, ms, t))
    for k, rs in by.items():
        seen, prev, timer, clock = set(), 0.0, None, None
        for s, ms, t in rs:
            if s in seen or t is None:
                continue
            seen.add(s)
            clock = ms if clock is None else max(clock, ms)
            if timer is not None and timer <= clock:
                fires.append((k, timer))
                timer = None
            if prev != 0.0:
                if t < prev:
                    timer = None
                elif t > prev and timer is None:
                    timer = clock + 1000
            prev = t
        if timer is not None and timer <= as_of:
            fires.append((k, timer))
    return fires


def test_rising_alerts_match_sequential_timers(spark):
    rnd = random.Random(5)
    rows, seq = [], 0
    for k in ("sensor_1", "sensor_2", "sensor_3"):
        ms, t = 0, 20.0
        for _ in range(120):
            seq += 1
            ms += rnd.choice([100, 200, 400, 700])
            t = round(t + rnd.choice([-1, 0.5, 1, 1, 0]), 1)
            rows.append((seq, k, ms + rnd.randint(-300, 0), None if rnd.random() < 0.05 else t))
    rows.append(rows[10])  # a replayed row
    as_of = max(r[2] for r in rows)
    got = ops.rising_alerts(_readings(spark, rows)).collect()
    got = sorted((r["sensor_id"], round((r["fire_ts"] - T0).total_seconds() * 1000)) for r in got)
    assert got == sorted(_rising_model(rows, as_of))
    assert got, "the case should fire"


def test_recent_contacts_move_to_front_with_eviction(spark):
    # made-up contact events for the test: one user churns through more than 100 contacts
    rows, seq = [], 0
    rnd = random.Random(2)
    for _ in range(400):
        seq += 1
        act = "contact_remove" if rnd.random() < 0.2 else "contact_add"
        rows.append(Row(seq=seq, ts=T0, action=act, uid=1 + (seq % 2), member=f"Ma{rnd.randint(1, 150)}"))
    schema = SCHEMAS["social_events"]
    df = spark.createDataFrame([{**r.asDict()} for r in rows], schema)
    lists = {}
    for r in rows:
        cur = [c for c in lists.get(r.uid, []) if c != r.member]
        lists[r.uid] = ([r.member] + cur)[:100] if r.action == "contact_add" else cur
    exp = pd.DataFrame([(u, i + 1, c) for u, l in lists.items() for i, c in enumerate(l)],
                       columns=["uid", "position", "contact"])
    assert_same(social.recent_contact_lists(df), exp)


def test_approximate_counts_stay_within_bounds(spark, small_dir):
    exact = {r["hour"]: r["visitors"] for r in shop.unique_visitors(spark, small_dir).collect()}
    for r in shop.approx_unique_visitors(spark, small_dir).collect():
        assert abs(r["visitors_estimate"] - exact[r["hour"]]) <= 0.05 * exact[r["hour"]] + 1
    views = {r["item"]: r["views"] for r in shop.item_popularity(spark, small_dir).collect()}
    n = sum(views.values())
    v100 = sorted(views.values(), reverse=True)[min(99, len(views) - 1)]
    top = {r["item"]: r["views_estimate"] for r in shop.approx_item_popularity_top(spark, small_dir).collect()}
    assert len(top) <= 100
    for item, est in top.items():
        assert views[item] >= v100 - 0.002 * n and abs(est - views[item]) <= 0.001 * n
    for item, c in views.items():
        if c > v100 + 0.002 * n:
            assert item in top


def test_heavy_items_with_tiny_summaries(spark):
    # many partitions and a summary far smaller than the number of items
    rows = [Row(item=f"i{(i * i) % 97}" if i % 3 else "hot") for i in range(5000)]
    views = spark.createDataFrame(rows).repartition(7)
    out = {r["item"]: r["views_estimate"] for r in shop.heavy_items(views, k=5, capacity=40).collect()}
    exact = pd.Series([r.item for r in rows]).value_counts()
    assert "hot" in out
    for item, est in out.items():
        assert exact[item] - len(rows) / 41 <= est <= exact[item]
