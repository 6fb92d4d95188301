"""Kafka topics of behaviour lines.

``kafka_lines`` subscribes with a consumer group and starts at the latest
offset; after a restart the query resumes from the offsets in its
checkpoint, so no message is lost or read twice.  ``parse_messages`` works
on any frame with Kafka's ``value`` column (binary), which is also how the
parsing is exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import BEHAVIOR_FIELDS, behavior_fields

# Columns of a Kafka source row.
KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def kafka_lines(
    spark: SparkSession,
    *,
    servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of a topic's messages; needs the Spark Kafka connector on
    the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def parse_messages(messages: DataFrame, *, keep_invalid: bool = False) -> DataFrame:
    """Behaviour rows from message values (UTF-8 CSV lines).  Invalid
    messages are dropped, or kept with ``error`` set when ``keep_invalid``
    (for a quarantine sink)."""
    text = F.col("value").cast("string")
    f = behavior_fields(text)
    cols = [f[c].alias(c) for c in (*BEHAVIOR_FIELDS, "ts")]
    if keep_invalid:
        return messages.select(*cols, text.alias("raw"), f["error"].alias("error"))
    return messages.select(*cols, f["valid"].alias("__valid")).where("__valid").drop("__valid")
