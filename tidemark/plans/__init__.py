"""Whole jobs: ``job(spark, data_dir) -> DataFrame`` over the raw tables in ``data_dir``."""
