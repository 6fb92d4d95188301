"""Text folders as tables or streams: one row per line.

Lines are split on ``\\n`` only, so tabs, carriage returns and Unicode stay
inside the value, and an empty line is the empty string.  The schema is
fixed (``value string``); nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "value string"


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``."""
    return spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)


def stream_text_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear under ``path``; each file is read once,
    tracked by the query's checkpoint."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def write_text_folder(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a single string column as UTF-8 text, one line per row, spread
    over ``files`` files; by default each task writes the rows that it has, so
    that files stay small however many rows there are."""
    rows = df.repartition(files) if files else df
    rows.write.mode("overwrite").option("lineSep", "\n").text(path)
