"""Settlement of the item market: which purchases succeed, and who owns what afterwards.

A purchase depends on earlier ones, through the buyer's balance and the seller's
listing.  All are judged at once against guesses about the earlier ones, then again
until no guess changes.  Each round is right for one more link of every chain from one
account to the next, so the guesses that remain are the outcome of a replay in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keyed import fold_sorted
from tidemark.operators.scan import BUCKET, DEFAULT_ROWS_PER_BUCKET, last_before, with_buckets
from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table

ORDER = ["seq", "role"]


def ledger(market: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per event and account that it concerns: a buy is a purchase of its user and a sale of its seller."""
    row = lambda kind, user, role: F.struct(F.lit(kind).alias("kind"), F.col(user).alias("user"), F.lit(role).alias("role"))
    sides = F.when(F.col("action") == "buy", F.array(row("purchase", "user_name", 0), row("sale", "seller", 1)))
    for kind in ("stock", "list", "fund"):
        sides = sides.when(F.col("action") == kind, F.array(row(kind, "user_name", 0)))
    rows = market.select("seq", "item", "price", "funds", F.explode(sides).alias("side"))
    return with_buckets(rows.select("seq", "item", "price", "funds", "side.*"), "seq", rows_per_bucket)


def _is(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def with_inventory(rows: DataFrame) -> DataFrame:
    """Rows about items with ``held`` and ``listing`` (seq and price): what the user held and had listed before the row."""
    keys, listed = ["user", "item"], F.struct("seq", "price")
    held = F.when(_is("stock") | (_is("purchase") & F.col("accepted")), True).when(_is("list"), False)
    rows = last_before(rows.where(~_is("fund")).withColumn("gained", held), F.col("gained"), "held", ORDER, keys)
    rows = rows.withColumn("listed", F.when(_is("list") & F.col("held"), listed))
    return last_before(rows, F.col("listed"), "listing", ORDER, keys)


def with_offers(rows: DataFrame) -> DataFrame:
    """All rows with ``offered``: whether a buy quotes the price of a listing that no earlier buyer took."""
    sales = with_inventory(rows).where(_is("sale") & (F.col("listing.price") == F.col("price")) & F.col("item").isNotNull())
    sales = sales.select("seq", "user", "item", "affordable", F.col("listing.seq").alias("listed_at"))
    taken = sales.where("affordable").groupBy("user", "item", "listed_at").agg(F.min("seq").alias("first"))
    free = F.col("first").isNull() | (F.col("seq") <= F.col("first"))
    offers = sales.join(taken, ["user", "item", "listed_at"], "left").where(free)
    return rows.join(offers.select("seq", F.lit(True).alias("offered")), "seq", "left").fillna(False, ["offered"])


def _settle_account(key: tuple, rows):
    """Go through the money of one account: what is offered is bought if the balance covers it."""
    balance = None
    for seq, role, _, _, kind, price, funds, offered, affordable, before in rows:
        balance = before if balance is None else balance
        accepted = False
        if kind == "fund":
            balance = balance if funds is None else funds
        elif kind == "purchase":
            affordable = price is not None and balance >= price
            accepted = offered and affordable
            balance -= math.floor(price) if accepted else 0
        elif offered and affordable:
            balance += math.floor(price)
        yield seq, role, affordable, accepted, balance


def settle(market: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The ledger with ``accepted`` for purchases and sales, and ``after``, the account's balance after a row about money.

    A purchase succeeds if the seller's listing of the item is live at exactly the quoted
    price and the balance covers it; the whole part of the price is paid.  Buys without
    a price or an item fail, and funds without an amount change nothing.
    """
    rows = ledger(market, rows_per_bucket)
    fixed = rows.columns
    guess = {"affordable": F.lit(True), "accepted": F.lit(False), "after": F.lit(0).cast("long")}
    rows = rows.withColumns(guess).checkpoint()
    while True:
        money = with_offers(rows).where(_is("fund", "purchase", "sale"))
        money = last_before(money, F.col("after"), "before", ORDER, ["user"]).fillna(0, ["before"])
        money = money.select(*ORDER, "user", BUCKET, "kind", "price", "funds", "offered", "affordable", "before")
        judged = fold_sorted(
            money, ["user", BUCKET], ORDER, _settle_account,
            "seq long, role int, affordable boolean, accepted boolean, after long").groupBy("seq").agg(
            F.max(F.when(F.col("role") == 0, F.struct("affordable", "accepted"))).alias("buy"),
            F.map_from_entries(F.collect_list(F.struct("role", "after"))).alias("balances"))
        new = {"affordable": F.coalesce("buy.affordable", F.lit(False)), "accepted": F.coalesce("buy.accepted", F.lit(False)),
               "after": F.coalesce(F.col("balances")[F.col("role")], F.lit(0))}
        changed = ~F.struct(*[value.alias(name) for name, value in new.items()]).eqNullSafe(F.struct(*new))
        rows = rows.join(judged, "seq", "left").select(
            *fixed, *[value.alias(name) for name, value in new.items()], changed.alias("changed")).checkpoint()
        if rows.where("changed").isEmpty():
            return rows.drop("changed")
        rows = rows.drop("changed")


def _last(value: Column) -> Column:
    """The last value of a group in arrival order; nulls are passed over."""
    return F.max(F.when(value.isNotNull(), F.struct(*ORDER, value.alias("value"))))["value"]


def purchases(settled: DataFrame) -> DataFrame:
    """One row per buy: whether it was accepted, and the buyer's balance after it."""
    side = lambda column, role: F.max(F.when(F.col("role") == role, F.col(column)))
    buys = settled.where(_is("purchase", "sale")).groupBy("seq", "item").agg(
        side("user", 0).alias("buyer"), side("user", 1).alias("seller"), F.max("accepted").alias("accepted"),
        side("after", 0).alias("paid"), side("after", 1).alias("received"))
    balance = F.when(F.col("buyer") == F.col("seller"), F.col("received")).otherwise(F.col("paid"))
    return buys.select("seq", "buyer", "item", "seller", "accepted", balance.alias("buyer_balance"))


def balances(settled: DataFrame) -> DataFrame:
    """What each account that money concerned has at the end."""
    money = settled.where(_is("fund", "purchase", "sale") & F.col("user").isNotNull())
    return money.groupBy(F.col("user").alias("user_name")).agg(_last(F.col("after")).alias("balance"))


def inventories(settled: DataFrame) -> DataFrame:
    """The items that each user holds at the end."""
    last = with_inventory(settled).groupBy(F.col("user").alias("user_name"), "item").agg(_last(F.col("gained")).alias("held"))
    return last.where("held").select("user_name", "item")


def live_listings(settled: DataFrame) -> DataFrame:
    """The listings that nobody bought, with their prices."""
    state = F.when(F.col("listed").isNotNull(), F.struct(F.lit(True).alias("live"), "price")).when(
        _is("sale") & F.col("accepted"), F.struct(F.lit(False).alias("live"), "price"))
    last = with_inventory(settled).groupBy(F.col("user").alias("seller"), "item").agg(_last(state).alias("listing"))
    return last.where("listing.live").select("seller", "item", "listing.price")


def market_settlement(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every buy with its outcome.  The run's folder gets the final balances, inventories and live listings."""
    settled = settle(load(spark, data_dir, "market_events"))
    for table in (balances, inventories, live_listings):
        result_table(table(settled), "market_settlement", table.__name__, run)
    return purchases(settled)
