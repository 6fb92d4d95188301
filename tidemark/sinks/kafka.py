"""Publishing lines to a Kafka topic as unkeyed string messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Kafka's record shape: null key, the line as the UTF-8 value."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def publish_lines(
    lines: DataFrame,
    *,
    topic: str,
    servers: str | None = None,
    value: str = "value",
    format: str = "kafka",
    path: str | None = None,
) -> None:
    """Publish every row of ``lines`` as one message of ``topic``.

    With ``format='kafka'`` (the Kafka connector on the classpath) the rows
    go to the brokers at ``servers``; any other format writes the same
    records as files under ``path``, a stand-in topic for tests."""
    messages = as_messages(lines, value)
    if format == "kafka":
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").format(format).save(path)
