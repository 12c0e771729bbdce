"""Counts of pairs with one very long session and one very popular account, cut into small blocks."""

import datetime as dt
import random
from collections import Counter

from tidemark.plans import shop, social
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def first_ten(counts):
    """The ten most frequent partners of each left side, the least first on equal counts."""
    best = {}
    for (a, b), n in sorted(counts.items(), key=lambda pair: (-pair[1], pair[0][1])):
        best.setdefault(a, []).append((b, n))
    return {(a, b, n, i) for a, found in best.items() for i, (b, n) in enumerate(found[:10], 1)}


def test_items_viewed_together(spark):
    rng = random.Random(1)
    views = [("long", f"i{i}") for i in range(60)] + [(f"s{rng.randrange(40)}", f"i{rng.randrange(70)}") for _ in range(300)]
    views += [("long", "i1"), ("long", None), ("alone", "unseen")]
    schema = SCHEMAS["web_events"]
    rows = [(i, T0, "view", token, None, item, None, None, None, None) for i, (token, item) in enumerate(views)]
    sessions = {}
    for token, item in views:
        sessions.setdefault(token, set()).add(item)
    counts = Counter((a, b) for items in sessions.values() for a in items - {None} for b in items - {None, a})
    found = shop.viewed_together(spark.createDataFrame(rows, schema), block=7).select("item", "other_item", "sessions", "position")
    assert set(map(tuple, found.collect())) == first_ten(counts)


def test_suggestions_through_a_popular_account(spark):
    rng = random.Random(2)
    edges = {(u, 0) for u in range(1, 80)} | {(0, w) for w in range(100, 150)}
    edges |= {(rng.randrange(80), rng.randrange(80)) for _ in range(300)}
    counts = Counter((u, w) for u, v in edges for x, w in edges if v == x and u != w and (u, w) not in edges)
    frame = spark.createDataFrame(sorted(edges), "follower long, followee long")
    found = social.suggestions(frame, block=9).select("uid", "suggested_uid", "shared", "position")
    assert set(map(tuple, found.collect())) == first_ten(counts)
