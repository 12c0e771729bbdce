from pyspark.sql import functions as F

from tidemark.operators.ranking import global_index, rank_within


def test_ranks_of_many_wide_rows_have_no_gaps(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        n = 1_000_000
        rows = spark.range(n).select(
            F.xxhash64("id").alias("value"), (F.col("id") % 3).alias("key"), F.repeat(F.lit("x"), 200).alias("wide")
        )
        index = global_index(rows, [F.col("value")]).agg(F.count("*"), F.countDistinct("_idx"), F.min("_idx"), F.max("_idx"))
        assert tuple(index.first()) == (n, n, 0, n - 1)
        ranks = rank_within(rows, ["key"], [F.col("value")]).groupBy("key").agg(
            F.count("*").alias("n"), F.countDistinct("rank").alias("distinct"), F.min("rank").alias("a"), F.max("rank").alias("b"))
        assert all(r.n == r.distinct == r.b and r.a == 1 for r in ranks.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
