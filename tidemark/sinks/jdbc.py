"""Upserting the latest value per key into a relational table over JDBC.

The updates are reduced to the latest value per key (``max_by`` on arrival
order, combined map-side so a hot key costs nothing extra), keys the
target column cannot hold are set aside for a quarantine, the rest are
written to a staging table in parallel with ``write.jdbc``, and one
``MERGE`` statement updates existing keys and inserts new ones.  Running
it again on the same input leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_SQL = (
    "MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
    "WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
    "WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})"
)


def split_by_key_length(updates: DataFrame, *, key: str = "k", max_length: int = 10) -> tuple[DataFrame, DataFrame]:
    """(updates whose key fits, updates whose key is longer than
    ``max_length`` characters)."""
    fits = F.length(F.col(key)) <= max_length
    return updates.where(fits), updates.where(~fits)


def write_quarantine(
    updates: DataFrame, *, path: str, key: str = "k", value: str = "v", seq: str = "update_id", max_key_length: int = 10
) -> DataFrame:
    """Write the updates whose key is too long to ``path``; returns the
    others."""
    fits, too_long = split_by_key_length(updates, key=key, max_length=max_key_length)
    too_long.select(seq, key, value).write.mode("overwrite").parquet(path)
    return fits


def latest_per_key(updates: DataFrame, *, key: str = "k", value: str = "v", seq: str = "update_id") -> DataFrame:
    """Per key, the value (null included) of the update with the largest
    ``seq``."""
    return updates.groupBy(key).agg(F.max_by(F.col(value), F.col(seq)).alias(value))


def jdbc_upsert(
    updates: DataFrame,
    *,
    url: str,
    target: str,
    staging: str,
    properties: dict[str, str],
    quarantine_path: str,
    key: str = "k",
    value: str = "v",
    seq: str = "update_id",
    max_key_length: int = 10,
    merge_sql: str = MERGE_SQL,
) -> DataFrame:
    """Upsert the latest value of every key into ``target``; returns the rows
    written to staging.  ``merge_sql`` can be swapped for databases without
    ``MERGE`` (for example ``INSERT ... ON DUPLICATE KEY UPDATE``)."""
    fits = write_quarantine(
        updates, path=quarantine_path, key=key, value=value, seq=seq, max_key_length=max_key_length
    )
    latest = latest_per_key(fits, key=key, value=value, seq=seq)
    latest.write.jdbc(url, staging, mode="overwrite", properties=properties)
    spark = updates.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_sql.format(target=target, staging=staging, key=key, value=value))
        stmt.close()
    finally:
        conn.close()
    return latest
