"""Ingest and reshaping jobs: parsing raw lines into typed tables with a
quarantine, replication, rebalancing, broadcasting and per-task row
functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import BEHAVIOR_FIELDS, parse_behavior, parse_key_lines
from tidemark.operators.distribution import (
    copy_to_targets,
    spread_random,
    spread_round_robin,
)
from tidemark.operators.rowfn import TaskLog, map_with_resource, square_values
from tidemark.session import scratch_path, table
from tidemark.sinks.files import write_with_quarantine

LINES_SCHEMA = "line_id long, value string"
BEHAVIOR_SCHEMA = "line_id long, user_id string, item_id string, category_id string, behavior string, ts timestamp"
KEY_LINE_SCHEMA = "line_id long, key string, ts timestamp"
QUARANTINE_SCHEMA = "line_id long, value string, error string"


def ingest_behavior(spark: SparkSession, lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Parse behaviour lines, write valid rows to a typed table and the
    others to a quarantine table, and return both read back as one row per
    input line (typed columns, or nulls and the error)."""
    parsed = parse_behavior(lines, keep=("line_id", "value"))
    write_with_quarantine(
        parsed, typed_path=typed_path, quarantine_path=quarantine_path, typed_columns=[*BEHAVIOR_FIELDS, "ts"]
    )
    typed = spark.read.schema(BEHAVIOR_SCHEMA).parquet(typed_path).withColumn("error", F.lit(None).cast("string"))
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "line_id", *[F.lit(None).cast("string").alias(c) for c in BEHAVIOR_FIELDS],
        F.lit(None).cast("timestamp").alias("ts"), "error",
    )
    return typed.unionByName(bad)


def behavior_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw behaviour CSV lines to a typed table plus a quarantine of lines
    that do not parse ('bad_line': fewer than five fields; 'bad_timestamp')."""
    lines = table(spark, folder, "behavior_lines", schema=LINES_SCHEMA)
    out = scratch_path(spark, "behavior-ingest")
    return ingest_behavior(spark, lines, f"{out}/behavior", f"{out}/quarantine")


def ingest_key_lines(spark: SparkSession, lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Parse 'key seconds' lines into a typed table and a quarantine and
    return both read back, one row per input line."""
    parsed = parse_key_lines(lines, keep=("line_id", "value"))
    write_with_quarantine(parsed, typed_path=typed_path, quarantine_path=quarantine_path, typed_columns=["key", "ts"])
    typed = spark.read.schema(KEY_LINE_SCHEMA).parquet(typed_path).withColumn("error", F.lit(None).cast("string"))
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "line_id", F.lit(None).cast("string").alias("key"), F.lit(None).cast("timestamp").alias("ts"), "error"
    )
    return typed.unionByName(bad)


def keyed_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw 'key seconds' lines to key and millisecond event time, with a
    quarantine ('bad_line': fewer than two fields; 'bad_seconds')."""
    lines = table(spark, folder, "key_lines", schema=LINES_SCHEMA)
    out = scratch_path(spark, "key-line-ingest")
    return ingest_key_lines(spark, lines, f"{out}/keyed", f"{out}/quarantine")


# Copies emitted per behaviour value; any other value gets none.
BEHAVIOR_COPIES = {"pv": 1, "cart": 2, "fav": 3}


def replicate_by_behavior(spark: SparkSession, folder: str, copies: dict[str, int] | None = None) -> DataFrame:
    """Zero to three copies of each valid behaviour line by its exact
    behaviour value, numbered from 1."""
    table_copies = copies or BEHAVIOR_COPIES
    parsed = parse_behavior(table(spark, folder, "behavior_lines")).where("valid")
    lookup = F.create_map(*[x for k, v in table_copies.items() for x in (F.lit(k), F.lit(v))])
    n = F.coalesce(F.try_element_at(lookup, F.col("behavior")), F.lit(0))
    numbers = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return parsed.select("line_id", F.explode(numbers).alias("copy"), "behavior").select(
        "line_id", F.col("copy").cast("int"), "behavior"
    )


def rebalance_rows(spark: SparkSession, folder: str, tasks: int = 8, mode: str = "round_robin", seed: int = 7) -> DataFrame:
    """Every behaviour line, unchanged, spread over ``tasks`` tasks
    (round-robin: counts differ by at most one; random: a seeded, repeatable
    choice per row), with the index of the task holding it."""
    lines = table(spark, folder, "behavior_lines").select("line_id", "value")
    if mode == "round_robin":
        return spread_round_robin(lines, tasks)
    return spread_random(lines, tasks, key="line_id", seed=seed)


def broadcast_copy(spark: SparkSession, folder: str, targets: int = 4) -> DataFrame:
    """Every control rule copied to each of ``targets`` consumer tasks."""
    rules = table(spark, folder, "url_rules").select("rule_id", "url", "ts")
    return copy_to_targets(rules, targets).select("target", "rule_id", "url", "ts")


def square_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's value squared by a row function with per-task setup and
    teardown, with the index of the task that processed it."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "value")
    return map_with_resource(
        readings,
        square_values,
        schema="reading_id long, value int, squared long, task int",
        setup=TaskLog,
        teardown=TaskLog.close,
    )
