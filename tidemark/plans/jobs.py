"""Job-board matching over ``skill_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.holders import holders
from tidemark.sources.tables import load


def required_skills(lists: DataFrame) -> DataFrame:
    """(job, skill): distinct skills over each job's rows (exact text)."""
    jobs = lists.where(F.col("kind") == "job")
    return jobs.select(F.col("owner_id").alias("job"), F.explode(F.coalesce("skills", F.array())).alias("skill")).where(
        F.col("skill").isNotNull()).distinct()


def job_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application row: does the candidate hold every skill the job requires?"""
    lists = load(spark, data_dir, "skill_lists")
    apps = lists.where(F.col("kind") == "candidate").select("seq", "owner_id", "applied_job", "skills")
    req = required_skills(lists)
    held = apps.select("seq", F.explode(F.coalesce("skills", F.array())).alias("skill")).distinct()
    missing = (
        apps.select("seq", F.col("applied_job").alias("job"))
        .join(req, "job")
        .join(held, ["seq", "skill"], "left_anti")
        .select("seq")
        .distinct()
    )
    return apps.join(missing.withColumn("_missing", F.lit(True)), "seq", "left").select(
        "seq", "owner_id", "applied_job", F.col("_missing").isNull().alias("qualified"))


def job_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational division: jobs whose whole (non-empty) requirement a candidate holds."""
    lists = load(spark, data_dir, "skill_lists")
    held = lists.where(F.col("kind") == "candidate").select(
        F.col("owner_id").alias("item"), F.explode(F.coalesce("skills", F.array())).alias("term")).where(
        F.col("term").isNotNull())
    required = required_skills(lists).select(F.col("job").alias("search"), F.col("skill").alias("gid"), F.col("skill").alias("term"))
    return holders(required, held).select(F.col("item").alias("candidate_id"), F.col("search").alias("job_id"))
