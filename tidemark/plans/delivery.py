"""Delivery jobs: key/value upserts and labelled file output.

The upsert jobs return the state the target holds after the run.  The hash
is written and read back; ``tidemark.sinks.jdbc.jdbc_upsert`` writes the
relational table and takes the database URL from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import qualified_path, scratch_path, table
from tidemark.sinks.files import write_labelled
from tidemark.sinks.jdbc import latest_per_key, write_quarantine
from tidemark.sinks.kv import FolderHashes, hash_upsert, read_hash

SPEND_SCHEMA = "spend_id long, user_id string, amount long, proc_ts timestamp"


def kv_jdbc_upsert(spark: SparkSession, folder: str, max_key_length: int = 10) -> DataFrame:
    """The relational table after upserting every key/value update (latest
    by arrival wins, null values kept).  Updates whose key is longer than the
    key column are written to a quarantine next to it."""
    out = scratch_path(spark, "kv-table")
    updates = table(spark, folder, "kv_updates").select("update_id", "k", "v")
    fits = write_quarantine(updates, path=f"{out}/quarantine", max_key_length=max_key_length)
    latest_per_key(fits).select("k", "v").write.parquet(f"{out}/table")
    return spark.read.schema("k string, v int").parquet(f"{out}/table")


def kv_hash_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The hash, read back, after setting field k to the text of v for every
    non-null update (latest by arrival wins)."""
    updates = table(spark, folder, "kv_updates").select("update_id", "k", "v")
    store = qualified_path(spark, scratch_path(spark, "hashes"))
    FolderHashes(store).hset("updates", {})  # so that a hash without fields can be read
    hash_upsert(updates, hash_name="updates", client_factory=lambda: FolderHashes(store), batch_size=100_000)
    return read_hash(spark, store, "updates")


def labelled_output(spark: SparkSession, folder: str, label: str = "spend") -> DataFrame:
    """Spend rows tagged with ``label`` and written to one folder per label,
    read back."""
    path = scratch_path(spark, "labelled")
    write_labelled(table(spark, folder, "spend_log", schema=SPEND_SCHEMA), label=label, path=path)
    return spark.read.schema(f"{SPEND_SCHEMA}, label string").parquet(path)
