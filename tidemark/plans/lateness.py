"""Late-data jobs: event-time progress, late flags, side outputs, window
diversion and allowed lateness, all replayed exactly from arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import valid_behavior, valid_key_lines
from tidemark.operators.lateness import (
    is_late,
    millis,
    one_ms,
    window_closed,
    with_marker_watermark,
    with_replay_watermark,
)
from tidemark.operators.windows import window_of
from tidemark.session import table
from tidemark.sinks.files import deliver_split


def replay_watermark(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """The watermark each valid behaviour line meets with ``delay_ms`` of
    tolerated disorder, and whether the line is late."""
    lines = valid_behavior(table(spark, folder, "behavior_lines")).select("line_id", "ts")
    wm = with_replay_watermark(lines, seq="line_id", ts="ts", delay_ms=delay_ms)
    return wm.select("line_id", "ts", "watermark", is_late("ts").alias("late"))


def marker_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark declared by producer markers that each reading meets,
    and whether the reading is late."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "ts", "marker")
    wm = with_marker_watermark(readings, seq="reading_id", marker="marker")
    return wm.select("reading_id", "ts", "watermark", is_late("ts").alias("late"))


def flag_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, labelled late against a watermark with no tolerated
    disorder (largest earlier ts minus 1 ms)."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "value", "ts")
    wm = with_replay_watermark(readings, seq="reading_id", ts="ts", delay_ms=0)
    return wm.select("reading_id", "sensor_id", "value", "ts", is_late("ts").alias("late"))


def split_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings behind the producer's marker watermark get status 'late', the
    rest 'main'.  Each status is written to an output of its own; the result
    is both, read back."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "value", "ts", "marker")
    wm = with_marker_watermark(readings, seq="reading_id", marker="marker")
    status = F.when(is_late("ts"), F.lit("late")).otherwise(F.lit("main"))
    split = wm.select("reading_id", "sensor_id", "value", "ts", status.alias("status"))
    return deliver_split(split, status="status", name="late-readings")


def window_late_output(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Tumbling count per sensor that diverts readings whose window had
    already fired under the marker watermark when they arrived.  Counts and
    diverted readings are separate outputs, read back."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "ts", "marker")
    wm = with_marker_watermark(readings, seq="reading_id", marker="marker")
    w = window_of("ts", size)
    rows = wm.select(
        "reading_id", "sensor_id", w.start.alias("window_start"), w.end.alias("window_end"), "watermark"
    ).withColumn("diverted", window_closed(F.col("window_end")))
    counts = (
        rows.where(~F.col("diverted"))
        .groupBy("sensor_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit("count").alias("kind"),
            "sensor_id",
            "window_start",
            "window_end",
            "n",
            F.lit(None).cast("long").alias("reading_id"),
        )
    )
    diverted = rows.where("diverted").select(
        F.lit("diverted").alias("kind"),
        "sensor_id",
        "window_start",
        "window_end",
        F.lit(None).cast("long").alias("n"),
        "reading_id",
    )
    return deliver_split(counts.unionByName(diverted), status="kind", name="late-window-readings")


def allowed_lateness_windows(
    spark: SparkSession,
    folder: str,
    size_ms: int = 5000,
    slide_ms: int = 2000,
    delay_ms: int = 5000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """Sliding windows that fire when the watermark passes their end, fire
    again for each late line within ``lateness_ms`` more, and divert lines
    that arrive after every one of their windows has expired.

    For a line and a window ending ``e`` (watermark ``W`` on arrival): on
    time if ``W < e - 1 ms``, an update if ``W < e - 1 ms + lateness``, else
    expired.  A window fires 'first' with its on-time count, or, with none,
    at its first update line; each further update line fires 'update' with
    the cumulative count.  First firings, updates and diverted lines are
    separate outputs, read back.
    """
    lines = valid_key_lines(table(spark, folder, "key_lines")).select("line_id", "key", "ts")
    wm = with_replay_watermark(lines, seq="line_id", ts="ts", delay_ms=delay_ms)

    # A line is diverted when even its latest window has expired.
    t_ms = F.unix_millis("ts")
    last_end = F.timestamp_millis(F.floor(t_ms / slide_ms) * slide_ms + size_ms)
    def expired_at(end):
        return end - one_ms() + millis(lateness_ms)

    diverted_line = F.coalesce(F.col("watermark") >= expired_at(last_end), F.lit(False))
    wm = wm.withColumn("__diverted", diverted_line)

    diverted = wm.where("__diverted").select(
        "key",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.lit("diverted").alias("kind"),
        F.lit(None).cast("long").alias("n"),
        "line_id",
    )

    w = window_of("ts", f"{size_ms / 1000} seconds", f"{slide_ms / 1000} seconds")
    per_window = wm.where(~F.col("__diverted")).select(
        "line_id", "key", w.start.alias("window_start"), w.end.alias("window_end"), "watermark"
    )
    on_time = F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end") - one_ms())
    update = ~on_time & (F.col("watermark") < expired_at(F.col("window_end")))
    per_window = per_window.withColumns({"on_time": on_time, "update": update}).where("on_time OR update")

    group = Window.partitionBy("key", "window_start")
    ordered = group.orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)

    def as_int(c):
        return F.when(F.col(c), 1).otherwise(0)

    scored = per_window.withColumns(
        {
            "c0": F.sum(as_int("on_time")).over(group),
            "k_on": F.sum(as_int("on_time")).over(ordered),
            "k_up": F.sum(as_int("update")).over(ordered),
        }
    )
    first_fire = scored.where(F.col("on_time") & (F.col("k_on") == 1)).select(
        "key", "window_start", "window_end", F.lit("first").alias("kind"),
        F.col("c0").cast("long").alias("n"), F.lit(None).cast("long").alias("line_id"),
    )
    updates = scored.where("update").select(
        "key",
        "window_start",
        "window_end",
        F.when((F.col("c0") == 0) & (F.col("k_up") == 1), F.lit("first")).otherwise(F.lit("update")).alias("kind"),
        (F.col("c0") + F.col("k_up")).cast("long").alias("n"),
        "line_id",
    )
    fired = first_fire.unionByName(updates).unionByName(diverted)
    return deliver_split(fired, status="kind", name="allowed-lateness")


def late_rows_by_hour(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Per event-time hour: valid lines, how many arrived behind the
    watermark, and the largest lag in milliseconds."""
    lines = valid_behavior(table(spark, folder, "behavior_lines")).select("line_id", "ts")
    wm = with_replay_watermark(lines, seq="line_id", ts="ts", delay_ms=delay_ms)
    late = is_late("ts")
    lag = F.when(late, F.unix_millis("watermark") - F.unix_millis("ts"))
    return (
        wm.groupBy(F.window("ts", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late"),
            F.max(lag).cast("long").alias("max_lag_ms"),
        )
    )


def late_rows_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour: readings, how many arrived behind the
    producers' marker watermark, and the largest lag in milliseconds."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "ts", "marker")
    wm = with_marker_watermark(readings, seq="reading_id", marker="marker")
    late = is_late("ts")
    lag_us = F.when(late, F.unix_micros("watermark") - F.unix_micros("ts"))
    return wm.groupBy("sensor_id", F.window("ts", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).alias("late"),
        F.call_function("div", F.max(lag_us), F.lit(1000)).alias("max_lag_ms"),
    )


def key_sliding_contents(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Lists and counts the on-time lines of each five-second window sliding
    by two seconds, per key, rejecting lines behind the watermark."""
    lines = valid_key_lines(table(spark, folder, "key_lines")).select("line_id", "key", "ts")
    wm = with_replay_watermark(lines, seq="line_id", ts="ts", delay_ms=delay_ms)
    accepted = wm.where(~is_late("ts"))
    w = window_of("ts", "5 seconds", "2 seconds")
    return (
        accepted.groupBy("key", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("ts")).alias("times"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "times")
    )
