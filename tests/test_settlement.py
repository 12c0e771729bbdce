"""The market settlement against a replay of the log in arrival order."""

import datetime as dt
import math
import os
import random

from tidemark.plans import settlement
from tidemark.sources.tables import SCHEMAS, load
from tidemark.streaming.runtime import job_folder


def replay(rows):
    """Outcomes of buys, balances, held items and live listings after all rows, one at a time."""
    funds, held, live, buys = {}, set(), {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        user, item = r["user_name"], r["item"]
        if r["action"] == "fund":
            funds[user] = funds.get(user, 0) if r["funds"] is None else r["funds"]
        elif r["action"] == "stock":
            held.add((user, item))
        elif r["action"] == "list" and (user, item) in held:
            held.remove((user, item))
            live[user, item] = r["price"]
        elif r["action"] == "buy":
            seller, price = r["seller"], r["price"]
            offer = live.get((seller, item))
            ok = None not in (item, price, offer) and offer == price and funds.setdefault(user, 0) >= price
            funds.setdefault(user, 0)
            if seller is not None:
                funds.setdefault(seller, 0)
            if ok:
                funds[user] -= math.floor(price)
                funds[seller] += math.floor(price)
                held.add((user, item))
                del live[seller, item]
            buys[r["seq"]] = (user, item, seller, ok, funds[user])
    return buys, funds, held, {(*key, price) for key, price in live.items()}


def compare(market, rows_per_bucket):
    rows = market.collect()
    settled = settlement.settle(market, rows_per_bucket)
    buys, funds, held, live = replay(rows)
    assert {r[0]: tuple(r[1:]) for r in settlement.purchases(settled).collect()} == buys
    assert dict(map(tuple, settlement.balances(settled).collect())) == funds
    assert set(map(tuple, settlement.inventories(settled).collect())) == held
    assert set(map(tuple, settlement.live_listings(settled).collect())) == live
    return buys


def made_up_market(spark, rows):
    t = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(i, t, *row) for i, row in enumerate(rows)], SCHEMAS["market_events"])


def test_chains_of_purchases_that_pay_for_each_other(spark):
    # Made up: each account can buy only with what it earned in the purchase before.
    rows = [("fund", "u0", None, None, None, 100)]
    rows += [(action, f"u{i}", f"i{i}", None, 100.5 - i if action == "list" else None, None)
             for i in range(1, 5) for action in ("stock", "list")]
    rows += [("buy", f"u{i - 1}", f"i{i}", f"u{i}", 100.5 - i, None) for i in range(1, 5)]
    buys = compare(made_up_market(spark, rows), rows_per_bucket=8)
    assert all(ok for *_, ok, _ in buys.values())


def test_random_markets_with_small_buckets(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        user, item = (f"u{min(rng.randrange(4), rng.randrange(4))}", f"i{rng.randrange(3)}")
        action = rng.choice(["stock", "list", "buy", "buy", "fund"] if rng.random() < 0.3 else ["stock", "list", "buy", "buy"])
        price = rng.choice([1.5, 20.0]) if action in ("list", "buy") else None
        seller = f"u{rng.randrange(4)}" if action == "buy" and rng.random() < 0.97 else None
        rows.append((action, user, None if action == "fund" else item, seller, price, rng.choice([5, 60, 90, None]) if action == "fund" else None))
    buys = compare(made_up_market(spark, rows), rows_per_bucket=90)
    assert 10 < sum(ok for *_, ok, _ in buys.values()) < len(buys) - 10


def test_a_market_with_missing_values(spark, data_root):
    compare(load(spark, os.path.join(data_root, "odd"), "market_events"), 1 << 20)


def test_final_tables_are_written(spark, small_dir):
    settlement.market_settlement(spark, small_dir, run="settled")
    folder = job_folder(spark, "market_settlement", "settled")
    _, funds, held, live = replay(load(spark, small_dir, "market_events").collect())
    assert dict(map(tuple, spark.read.parquet(f"{folder}/balances").collect())) == funds
    assert spark.read.parquet(f"{folder}/inventories").count() == len(held)
    assert spark.read.parquet(f"{folder}/live_listings").count() == len(live)
