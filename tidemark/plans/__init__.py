"""Batch jobs, each a ``(spark, folder) -> DataFrame`` function over the
Parquet tables in ``folder``."""
