"""The row JSON snapshot against a sequential replay of its refresh requests."""

import json

from tidemark.plans.ops import inventory_snapshot, row_json_snapshot
from tidemark.sources.tables import load


def replay(requests):
    """Apply requests one at a time in seq order: the last delay set per key stays."""
    state = {}
    for row_id, delay, seq in sorted(requests, key=lambda r: (r[2], -1 if r[1] is None else r[1])):
        state[row_id] = 0 if delay is None else delay
    return state


def test_latest_request_decides_and_odd_rows(spark):
    requests = [
        ("a", 500, 1), ("a", 0, 2), ("a", 250, 3),  # re-published after a withdrawal
        ("b", 100, 1), ("b", -5, 4),  # withdrawn by a negative delay
        ("c", None, 7),  # null delay withdraws
        ("d", 300, 9), ("d", 300, 9),  # repeated request
        ("e", 50, 2),  # no row to publish
        (None, 10, 5),  # a null key is a key of its own
    ]
    rows = [("a", "q1", 1), ("b", "q2", 2), ("c", None, 3), ("d", "q4", 4), (None, "qn", 5)]
    req = spark.createDataFrame(requests, "row_id string, delay long, seq long")
    body = spark.createDataFrame(rows, "row_id string, queue string, n int")
    out = {r["row_id"]: r for r in row_json_snapshot(req, body).collect()}
    expected = replay(requests)
    assert set(out) == set(expected)
    for k, delay in expected.items():
        assert out[k]["delay"] == delay
        has_row = k in {r[0] for r in rows}
        assert out[k]["published"] == (delay > 0 and has_row)
    assert json.loads(out["a"]["json"]) == {"row_id": "a", "queue": "q1", "n": 1}
    assert json.loads(out[None]["json"]) == {"queue": "qn", "n": 5}
    assert out["b"]["json"] is None and out["e"]["json"] is None


def test_whole_inventory_matches_a_replay(spark, small_dir):
    requests = load(spark, small_dir, "row_refreshes").collect()
    rows = {r.row_id: r for r in load(spark, small_dir, "inventory_rows").collect()}
    expected = replay([(r.row_id, r.delay_s, r.seq) for r in requests])
    out = {r["row_id"]: r for r in inventory_snapshot(spark, small_dir).collect()}
    assert set(out) == set(expected) and expected
    for key, delay in expected.items():
        assert out[key]["published"] == (delay > 0 and key in rows)
        if out[key]["published"]:
            assert json.loads(out[key]["json"]).get("data") == rows[key].data
