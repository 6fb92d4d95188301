"""Exactly-once delivery of a stream in checkpoint-sized groups.

Each micro-batch is one delivery group, numbered by its batch id.  The
group is written to its own folder (overwritten if a replay writes it
again) and then a commit record is written next to it; readers see only
groups with a commit record.  A restarted query replays an unfinished
batch with the same id and the same rows, while a group whose commit
record exists is skipped, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import path_exists

COMMITS = "_commits"


def commit_record(sink: str, batch_id: int) -> str:
    return f"{sink}/{COMMITS}/batch_id={batch_id}"


def deliver_groups(
    stream: DataFrame,
    *,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    group_column: str = "batch_id",
) -> StreamingQuery:
    """Start delivering ``stream`` to ``sink`` group by group."""

    def write_group(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record = commit_record(sink, batch_id)
        if path_exists(spark, f"{record}/_SUCCESS"):
            return
        batch.withColumn(group_column, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink}/{group_column}={batch_id}"
        )
        spark.createDataFrame([(1,)], "committed int").write.mode("overwrite").parquet(record)

    writer = stream.writeStream.foreachBatch(write_group).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def read_committed(spark: SparkSession, sink: str, schema: str, group_column: str = "batch_id") -> DataFrame:
    """The rows of every committed group (``schema`` without the group
    column)."""
    if not path_exists(spark, f"{sink}/{COMMITS}"):
        return spark.createDataFrame([], f"{schema}, {group_column} long")
    committed = spark.read.schema(f"committed int, {group_column} long").parquet(f"{sink}/{COMMITS}").select(
        group_column
    )
    rows = spark.read.schema(f"{schema}, {group_column} long").parquet(sink)
    return rows.join(committed, group_column, "left_semi")
