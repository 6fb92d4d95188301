"""Session-level helpers: UTC time zone, input tables and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; window alignment and text formatting
    follow the session time zone, so pin it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    Parquet carries its own schema, so nothing is inferred from the data;
    ``schema`` (a DDL string) pins the expected columns and types.
    """
    ensure_utc(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to the session's tasks."""
    return spark.sparkContext.defaultParallelism


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every file this library writes on its own account (stand-in inputs,
    stream checkpoints, result tables) goes under it, never under a
    machine-local temporary folder.  Only a ``local[...]`` session with no
    setting gets a fresh folder of its own (all its tasks share one
    machine).
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example an HDFS or object-store path)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported
    scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or []]


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with the scheme that Spark would read it with, for
    readers and writers that would otherwise take the local disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    whole = place.getFileSystem(conf).makeQualified(place).toString()
    return whole.replace("file:/", "file:///", 1) if not whole.startswith("file://") else whole


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from
    the written copy.

    Used where one costly intermediate result feeds several branches (for
    example self-joins): the branches read the copy instead of recomputing
    it, and a lost executor recovers from the copy instead of replaying the
    whole lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``materialize`` for large results: the copy is a Parquet table, whose
    compressed columns take a fraction of a checkpoint's rows, and of which each
    branch reads only the columns that it needs."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
