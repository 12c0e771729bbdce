"""The bucketed ordered scans against straightforward Python, with many small
buckets, a hot key, repeated rows and nulls."""

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.ranking import global_index, rank_within
from tidemark.operators.keyed import keyed_scan_input
from tidemark.operators.watermarks import arrival_watermark


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 6)}"
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append(Row(seq=i * 3 + 1, key=key, ts=base + dt.timedelta(seconds=rnd.randint(0, 600)), v=val))
    rows += [rows[5], rows[77], rows[200]]  # repeated deliveries of the same rows
    rnd.shuffle(rows)
    return rows


def test_running_before_max_with_small_buckets(spark):
    rows = _rows()
    df = scan.with_buckets(spark.createDataFrame(rows).dropDuplicates(["seq"]), "seq", rows_per_bucket=17)
    out = scan.running_before(df, F.col("v"), "m", ["seq"], ["key"], "max").select("seq", "m").collect()
    got = {r["seq"]: r["m"] for r in out}
    uniq = {r.seq: r for r in rows}
    for s, r in uniq.items():
        prior = [x.v for x in uniq.values() if x.key == r.key and x.seq < s and x.v is not None]
        assert got[s] == (max(prior) if prior else None)


def test_running_upto_sum_and_last_before(spark):
    rows = _rows(seed=3)
    df = scan.with_buckets(spark.createDataFrame(rows).dropDuplicates(["seq"]), "seq", rows_per_bucket=11)
    d = scan.running_upto(df, F.coalesce("v", F.lit(0)), "s", ["seq"], ["key"], "sum")
    d = scan.last_before(d, F.col("v"), "p", ["seq"], ["key"])
    got = {r["seq"]: (r["s"], r["p"]) for r in d.collect()}
    uniq = {r.seq: r for r in rows}
    for s, r in uniq.items():
        same = sorted((x for x in uniq.values() if x.key == r.key), key=lambda x: x.seq)
        upto = [x.v or 0 for x in same if x.seq <= s]
        before = [x.v for x in same if x.seq < s and x.v is not None]
        assert got[s] == (sum(upto), before[-1] if before else None)


def test_arrival_watermark_counts_repeats_once(spark):
    rows = _rows(seed=11)
    d = arrival_watermark(spark.createDataFrame(rows), 5_000, rows_per_bucket=13)
    got = {r["seq"]: r["wm"] for r in d.collect()}
    uniq = sorted({r.seq: r for r in rows}.values(), key=lambda r: r.seq)
    assert len(got) == len(uniq)
    high = None
    for r in uniq:
        assert got[r.seq] == (None if high is None else high - dt.timedelta(seconds=5))
        high = r.ts if high is None else max(high, r.ts)


def test_rank_within_hot_key_and_null_key(spark):
    rows = [Row(k=None if i % 13 == 0 else ("a" if i % 3 else "b"), v=i % 17, id=i) for i in range(300)]
    df = spark.createDataFrame(rows).repartition(5)
    out = rank_within(df, ["k"], [F.col("v").desc(), F.col("id").asc()], out="r").collect()
    got = {r["id"]: r["r"] for r in out}
    for k in ("a", "b", None):
        members = sorted((r for r in rows if r.k == k), key=lambda r: (-r.v, r.id))
        assert [got[r.id] for r in members] == list(range(1, len(members) + 1))
    idx = global_index(df, [F.col("id").desc()], "i").collect()
    assert sorted((r["id"], r["i"]) for r in idx) == [(i, 299 - i) for i in range(300)]


def test_buckets_stay_small_with_an_outlier_and_many_equal_times(spark):
    times = [10**15] + [500] * 4000 + list(range(6000))
    rows = [Row(ts=t, seq=i, v=i * 7919 % 1000) for i, t in enumerate(times)] + [Row(ts=None, seq=-1, v=0)]
    df = scan.with_buckets(spark.createDataFrame(rows), "ts", rows_per_bucket=500, ties=F.col("seq"))
    sizes = df.groupBy(scan.BUCKET).count().collect()
    assert max(r["count"] for r in sizes) <= 1000 and sum(r["count"] for r in sizes) == len(rows)
    sums = {r.seq: r.s for r in scan.running_upto(df.where("ts is not null"), F.col("v"), "s", ["ts", "seq"]).collect()}
    total = 0
    for r in sorted((r for r in rows if r.ts is not None), key=lambda r: (r.ts, r.seq)):
        total += r.v
        assert sums[r.seq] == total


def test_more_rows_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10, raising=False)
    rows = spark.range(2000).selectExpr("id AS seq", "id % 50 AS key", "timestamp_seconds(id) AS ts")
    for dealt in (keyed_scan_input(rows, ["key"], "seq"), arrival_watermark(rows, 5_000, rows_per_bucket=10)):
        sizes = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert sizes[0] <= 200 and sizes[1] == 2000
