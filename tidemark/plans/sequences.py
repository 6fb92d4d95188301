"""Sequence detection and timers: failed-login patterns, a login state
machine, order payment timeouts, rising-value alerts, anchored windows and
follow-up timers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import valid_key_lines
from tidemark.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, crowded, order_buckets, reset_chunks, running
from tidemark.operators.stateful import anchored_windows, per_segment, rising_alerts
from tidemark.plans.traffic import distinct_visits
from tidemark.session import materialize, table
from tidemark.sinks.files import deliver_split


def failure_runs(attempts: DataFrame, *, fail: str = "fail") -> DataFrame:
    """Per user, in order of (ts, login_id): ``pos`` (1-based position) and
    ``fails`` (consecutive attempts with event_type exactly ``fail`` ending
    here; 0 for any other attempt).

    Two ordered scans: the running count of non-failures numbers the runs,
    and the position inside a run gives the streak.  Both are bucketed by
    time, so an attacked user's millions of attempts are spread out."""
    is_fail = F.coalesce(F.col("event_type") == fail, F.lit(False))
    marked = attempts.withColumn("__fail", is_fail)
    buckets = order_buckets(marked, "ts")
    first = running(
        marked,
        keys=["user_id"],
        order=["ts", "login_id"],
        aggs=[Running("pos", "count", F.lit(1)), Running("__run", "count", F.when(~F.col("__fail"), 1))],
        buckets=buckets,
    )
    second = running(
        first,
        keys=["user_id", "__run"],
        order=["ts", "login_id"],
        aggs=[Running("__in_run", "count", F.lit(1))],
        buckets=buckets,
    )
    streak = F.col("__in_run") - F.when(F.col("__run") > 0, 1).otherwise(0)
    return second.withColumn("fails", F.when(F.col("__fail"), streak).otherwise(0).cast("long")).drop(
        "__fail", "__run", "__in_run"
    )


def login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts, one row per login_id (redelivered copies dropped)."""
    logins = table(spark, folder, "login_log").select("login_id", "user_id", "event_type", "ts")
    return logins.dropDuplicates(["login_id"])


def login_state_machine(spark: SparkSession, folder: str, threshold: int = 3) -> DataFrame:
    """Per user, alert on the ``threshold``-th and every further consecutive
    failed login; any other attempt resets the count."""
    runs = failure_runs(login_attempts(spark, folder))
    return runs.where(F.col("fails") >= threshold).select("user_id", "login_id", "ts", "fails")


def login_fail_pattern(spark: SparkSession, folder: str, length: int = 3) -> DataFrame:
    """Every ``length`` consecutive failed logins of a user (matches may
    overlap), reporting the attempts' ids and times in order.

    A match ends at each attempt whose streak reaches ``length``; the
    earlier attempts are fetched by an equi-join on (user, position).  The
    streaks are written once and read by every branch of the joins."""
    runs = materialize(failure_runs(login_attempts(spark, folder)).select("user_id", "login_id", "ts", "pos", "fails"))
    ends = runs.where(F.col("fails") >= length)
    names = ["first", "second", "third"] if length == 3 else [f"step{i + 1}" for i in range(length)]
    out = ends.select("user_id", F.col("pos").alias("__end"), F.col("login_id").alias(f"{names[-1]}_id"),
                      F.col("ts").alias(f"{names[-1]}_ts"))
    for back, name in zip(range(length - 1, 0, -1), names):
        step = runs.select(
            F.col("user_id").alias("__u"),
            (F.col("pos") + back).alias("__p"),
            F.col("login_id").alias(f"{name}_id"),
            F.col("ts").alias(f"{name}_ts"),
        )
        out = out.join(step, (out["user_id"] == step["__u"]) & (out["__end"] == step["__p"])).drop("__u", "__p")
    return out.select("user_id", *[f"{n}_id" for n in names], *[f"{n}_ts" for n in names])


def order_pay_timeout(spark: SparkSession, folder: str, within_s: int = 5) -> DataFrame:
    """An order creation directly followed by its payment within
    ``within_s`` is 'paid'; a creation with no next event of that order
    inside the bound (also at the end of input) is 'timeout'; a creation
    followed by anything else inside the bound produces nothing.  Paid and
    timed-out attempts are separate outputs, read back.

    Each event's position within its order comes from the ordered scan and
    the next event is an equi-join on (order, position + 1), so even an
    order id with a huge share of the events is spread over many tasks."""
    events = table(spark, folder, "order_log").select("event_id", "order_id", "event_type", "ts")
    placed = running(
        events,
        keys=["order_id"],
        order=["ts", "event_id"],
        aggs=[Running("pos", "count", F.lit(1))],
        buckets=order_buckets(events, "ts"),
    )
    creates = placed.where(F.col("event_type") == "create")
    following = placed.select(
        F.col("order_id").alias("__order"),
        (F.col("pos") - 1).alias("__pos"),
        F.col("event_id").alias("next_id"),
        F.col("event_type").alias("next_type"),
        F.col("ts").alias("next_ts"),
    )
    nxt = creates.join(
        following, (creates["order_id"] == following["__order"]) & (creates["pos"] == following["__pos"]), "left"
    )
    bound = F.expr(f"INTERVAL {within_s} SECOND")
    in_time = F.col("next_ts").isNotNull() & (F.col("next_ts") - F.col("ts") < bound)
    paid = in_time & (F.col("next_type") == "pay")
    status = F.when(paid, F.lit("paid")).when(~in_time, F.lit("timeout"))
    attempts = nxt.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "order_id",
        F.col("event_id").alias("create_id"),
        F.col("ts").alias("create_ts"),
        "status",
        F.when(paid, F.col("next_id")).cast("long").alias("pay_id"),
        F.when(paid, F.col("next_ts")).alias("pay_ts"),
        F.when(~in_time, F.col("ts") + bound).alias("timeout_at"),
    )
    return deliver_split(attempts, status="status", name="order-payments")


def sensor_rising_alert(
    spark: SparkSession, folder: str, hold_ms: int = 1000, rows_per_chunk: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per sensor: a rise starts a deadline ``hold_ms`` later unless one is
    pending, a fall cancels it, and an alert is raised when it is reached.

    Nothing is pending after a pause of at least ``hold_ms`` or after a
    falling reading, so each sensor's readings are cut at such points into
    chunks of bounded size that run in parallel.  The value before a chunk
    and the time of the reading after it come from ordered scans: a
    deadline still pending at a chunk's end fires unless the next reading
    comes first (that reading then falls and cancels it)."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "value", "ts").where(
        F.col("value").isNotNull()
    )
    cut = reset_chunks(
        readings,
        keys=["sensor_id"],
        order=["ts", "reading_id"],
        ts="ts",
        gap_at_least=f"{hold_ms / 1000:.3f} SECOND",
        rows_per_chunk=rows_per_chunk,
        carry=[Running("prev_value", "last", F.col("value"), exclusive=True)],
        reset_also=F.col("value") < F.col("prev_value"),
        next_ts=True,
    )
    rows = cut.select(
        "sensor_id",
        "chunk",
        "reading_id",
        "value",
        "prev_value",
        F.unix_micros("ts").alias("ts_us"),
        F.unix_micros("next_ts").alias("next_us"),
    )
    alerts = per_segment(
        rows,
        keys=["sensor_id", "chunk"],
        order=["ts_us", "reading_id"],
        fn=partial(rising_alerts, hold_us=hold_ms * 1000),
        schema="sensor_id string, alert_us long, started_by long",
    )
    return alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"), "started_by")


def reading_blocks(readings: DataFrame, rows_per_chunk: int) -> Column:
    """Blocks of time of about ``rows_per_chunk`` rows of all sensors, for the
    sensors that have many rows; null for the others, which need no cutting.
    Cut alike, all sensors would come in ever more and smaller pieces as
    readings grow."""
    block = order_buckets(readings, "ts", rows_per_chunk, at_least=1)
    return F.when(crowded(readings, "sensor_id", rows_per_chunk // 8), block)


def sensor_anchored_windows(
    spark: SparkSession, folder: str, length_s: int = 10, rows_per_chunk: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per sensor, the first reading opens a ``length_s`` window; at its end
    sum, count and mean are emitted and the next reading opens a new one.
    Open windows are emitted at the end of input.

    A sensor with many readings is taken in blocks of time, and a window may
    span several."""
    readings = table(spark, folder, "sensor_readings").select("sensor_id", "value", "ts").where(F.col("value").isNotNull())
    block = reading_blocks(readings, rows_per_chunk)
    rows = readings.select("sensor_id", "value", F.unix_micros("ts").alias("ts_us"), block.alias("block"))
    windows = anchored_windows(rows, length_s * 1_000_000)
    start = F.timestamp_micros("start_us")
    return windows.select(
        "sensor_id",
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {length_s} SECOND")).alias("window_end"),
        "total",
        "n",
        (F.col("total") / F.col("n")).cast("double").alias("avg"),
    )


def event_time_followups(spark: SparkSession, folder: str, delay_s: int = 5) -> DataFrame:
    """A follow-up per key due ``delay_s`` of event time after each line;
    equal (key, due time) pairs fire once, as event-time timers do."""
    lines = valid_key_lines(table(spark, folder, "key_lines")).select("key", "ts")
    return lines.select("key", (F.col("ts") + F.expr(f"INTERVAL {delay_s} SECOND")).alias("fire_at")).distinct()


def processing_time_followups(spark: SparkSession, folder: str, delay_s: int = 10) -> DataFrame:
    """Each visit reported on arrival, plus one follow-up per user and due
    time ``delay_s`` after the recorded processing time."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "proc_ts"))
    arrivals = visits.select("user_id", F.lit("arrival").alias("kind"), F.col("proc_ts").alias("at"), "visit_id")
    followups = (
        visits.select("user_id", (F.col("proc_ts") + F.expr(f"INTERVAL {delay_s} SECOND")).alias("at"))
        .distinct()
        .select("user_id", F.lit("followup").alias("kind"), "at", F.lit(None).cast("long").alias("visit_id"))
    )
    return arrivals.unionByName(followups)
