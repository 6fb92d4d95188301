"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table

# A word is a run of anything but ASCII white space, as ``bytes.split`` sees it.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that no column of ``df`` uses
    (Spark matches column names without regard to case)."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones in every run: those whose keys
    have the smallest hashes.

    Only the hashes are sorted; the rows themselves are picked by a filter,
    so no text is moved to choose the sample."""
    order = F.xxhash64(F.col(key), F.lit("sample"))
    cut = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    if cut is None:
        return df.limit(0)
    return df.filter(order <= F.lit(cut)).limit(rows)
