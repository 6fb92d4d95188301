"""File outputs: typed and quarantine tables, side outputs, labelled folders.

All writers take the destination folder from the caller; every folder is
written with Spark's committers, so a failed task is retried without
leaving partial files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def write_with_quarantine(
    parsed: DataFrame,
    *,
    typed_path: str,
    quarantine_path: str,
    typed_columns: list[str],
    raw: str = "value",
    error: str = "error",
    key: str = "line_id",
) -> None:
    """Write valid rows (``error`` null) to a typed table and the rest, with
    their raw text and error, to a quarantine table.

    ``parsed`` is scanned once per output; persist it first when the parse
    is costly and the input cannot be re-read cheaply."""
    parsed.where(F.col(error).isNull()).select(key, *typed_columns).write.mode("overwrite").parquet(typed_path)
    parsed.where(F.col(error).isNotNull()).select(key, raw, error).write.mode("overwrite").parquet(quarantine_path)


def write_split(df: DataFrame, *, status: str, path: str) -> dict[str, str]:
    """Write a main and a side output from one computation.

    The rows are written once, partitioned by ``status``; each status value
    becomes its own output folder ``path/<status>=<value>``.  Returns the
    folder of each value seen."""
    df.write.mode("overwrite").partitionBy(status).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return {v: f"{path}/{status}={v}" for (v,) in written.select(status).distinct().collect()}


def deliver_split(df: DataFrame, *, status: str, name: str) -> DataFrame:
    """Write each ``status`` of ``df`` to an output of its own, in a fresh
    folder ``name`` of the shared scratch space, and return all outputs read
    back."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(status).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_labelled(df: DataFrame, *, label: str, path: str, column: str = "label") -> None:
    """Tag every row with ``label`` and write it under ``path/<column>=<label>``,
    one folder per label value."""
    df.withColumn(column, F.lit(label)).write.mode("append").partitionBy(column).parquet(path)
