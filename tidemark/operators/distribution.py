"""Redistributing rows over tasks: round-robin, random and broadcast copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_on_targets(df: DataFrame, n: int, target: Column, name: str = "task") -> DataFrame:
    """Move each row to task ``target`` (0..n-1) of ``n`` and record the index
    of the task that holds it in ``name``."""
    placed = df.withColumn("__target", target.cast("int")).repartitionById(n, F.col("__target"))
    return placed.withColumn(name, F.spark_partition_id()).drop("__target")


def spread_round_robin(df: DataFrame, n: int, name: str = "task") -> DataFrame:
    """Deal rows to ``n`` tasks in turn: task counts differ by at most one,
    however skewed any key is.

    A row's global position is its input partition's offset plus its index
    inside the partition (from ``monotonically_increasing_id``); offsets come
    from one count per input partition, a table bounded by the number of
    input partitions and therefore safe to broadcast."""
    with_id = df.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftright("__mid", 33)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = with_id.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    positioned = with_id.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    target = F.pmod(F.col("__offset") + local, F.lit(n))
    out = place_on_targets(positioned, n, target, name)
    return out.drop("__mid", "__part", "__offset")


def spread_random(df: DataFrame, n: int, *, key: str, seed: int, name: str = "task") -> DataFrame:
    """Send each row to a task chosen from a seeded hash of ``key``:
    independent per row and the same on every run."""
    target = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(n))
    return place_on_targets(df, n, target, name)


def copy_to_targets(df: DataFrame, n: int, name: str = "target") -> DataFrame:
    """Give each of ``n`` consumer tasks a full copy of ``df``: every row is
    emitted once per target and placed on that target's task."""
    copies = df.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    placed = place_on_targets(copies, n, F.col("__copy"), name)
    return placed.drop("__copy")
