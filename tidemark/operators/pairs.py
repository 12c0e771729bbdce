"""Pairs of things that share a key, where a key may have very many of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_pairs(left: DataFrame, right: DataFrame, key: str, block: int = 10_000) -> DataFrame:
    """Each value of ``left`` with each value of ``right`` that has the same ``key``.

    Both frames hold ``key`` and one more column, of different names.  A key's values are
    dealt to blocks of about ``block`` rows, and each pair of blocks meets on its own, so
    the pairs of a key with many values come from many tasks.  Count them with a plain
    ``groupBy``: Spark adds them up where they are made.
    """
    sides = [(df, next(c for c in df.columns if c != key)) for df in (left, right)]
    sizes = [df.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias(f"_blocks_{value}")) for df, value in sides]
    sizes = sizes[0].join(sizes[1], key)
    dealt = []
    for (df, own), (_, other) in (sides, sides[::-1]):
        d = df.join(sizes, key).withColumn(f"_{own}", F.pmod(F.xxhash64(own), F.col(f"_blocks_{own}")).cast("int"))
        d = d.withColumn(f"_{other}", F.explode(F.sequence(F.lit(0), F.col(f"_blocks_{other}") - 1)))
        dealt.append(d.select(key, own, f"_{own}", f"_{other}"))
    blocks = [f"_{value}" for _, value in sides]
    return dealt[0].join(dealt[1], [key, *blocks]).drop(*blocks)
