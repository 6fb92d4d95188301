"""Writing the latest value per key into one hash of a key-value store.

Updates are first reduced to the latest non-null value per key (a
map-side-combined ``max_by`` on arrival order), so every field is written
exactly once and the order in which tasks write cannot change the result;
re-running writes the same fields again.  Writes go through a client made
by a caller-supplied factory inside each task, pipelined in batches.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderHashes:
    """A client that keeps hashes as Parquet files in a shared folder, for
    jobs without a key-value server.  The folder is a path or URI that Arrow
    can open from every executor.  Each call adds a file; fields written again
    by a retried task hold the same values."""

    def __init__(self, folder: str) -> None:
        self.files, self.folder = FileSystem.from_uri(folder)

    def hset(self, name: str, mapping: dict[str, str]) -> None:
        self.files.create_dir(f"{self.folder}/{name}")
        fields = pa.table({"field": pa.array(mapping, pa.string()), "value": pa.array(mapping.values(), pa.string())})
        pq.write_table(fields, f"{self.folder}/{name}/{uuid.uuid4().hex}.parquet", filesystem=self.files)


def read_hash(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``field`` and ``value`` of a hash kept by ``FolderHashes``."""
    return spark.read.schema("field string, value string").parquet(f"{folder}/{name}").distinct()


def latest_fields(updates: DataFrame, *, key: str = "k", value: str = "v", seq: str = "update_id") -> DataFrame:
    """``field``/``value`` text pairs: per key, the decimal text of the
    non-null value with the largest ``seq``."""
    present = updates.where(F.col(value).isNotNull())
    return present.groupBy(F.col(key).alias("field")).agg(
        F.max_by(F.col(value), F.col(seq)).cast("string").alias("value")
    )


def hash_upsert(
    updates: DataFrame,
    *,
    hash_name: str,
    client_factory: Callable[[], Any],
    key: str = "k",
    value: str = "v",
    seq: str = "update_id",
    batch_size: int = 1000,
) -> None:
    """Set field ``k`` of hash ``hash_name`` to the text of ``v`` for the
    latest non-null update of every key.

    ``client_factory()`` must return an object with ``hset(name, mapping=)``
    (as redis-py clients have) and, optionally, ``close()``."""
    fields = latest_fields(updates, key=key, value=value, seq=seq)

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for row in rows:
                batch[row["field"]] = row["value"]
                if len(batch) >= batch_size:
                    client.hset(hash_name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(hash_name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.foreachPartition(write_partition)
