"""Structured Streaming jobs over the event tables.

Every job is a function that builds the streaming plan from a streaming
DataFrame and starts it with a checkpoint, plus a ``(spark, folder)``
runner that streams one table to completion (``availableNow``) and returns
the result read back from the sink.  Live deployments call the builders
with their own source, sink folder, checkpoint and trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parse import page_views, parse_key_lines, valid_behavior
from tidemark.operators.lateness import is_late, millis, with_replay_watermark
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import count_over_panes, duration_micros, pane_of
from tidemark.session import default_parallelism, ensure_utc, path_exists, scratch_path
from tidemark.sinks.commit import deliver_groups, read_committed
from tidemark.streaming.stateful import pay_timeouts, reconcile_stream

LINES_SCHEMA = "line_id long, value string"
VISITS_SCHEMA = "visit_id long, user_id string, url string, ts timestamp, proc_ts timestamp"
READINGS_SCHEMA = "reading_id long, sensor_id string, value int, ts timestamp, marker timestamp"
ORDERS_SCHEMA = "event_id long, order_id string, event_type string, ts timestamp"
PAYMENTS_SCHEMA = "payment_id long, order_id string, channel string, amount long, ts timestamp"

AVAILABLE_NOW = {"availableNow": True}


def stream_source(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a
    stream with a fixed schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """One table file of ``folder`` read as a stream (the bracket makes the
    exact file name a glob, which the file stream source accepts)."""
    return stream_source(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes;
    its failure is raised here."""
    query.awaitTermination()


# Ingest ---------------------------------------------------------------------


def ingest_files(
    source: DataFrame, *, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving row to a Parquet table; the file sink's log and
    the checkpoint make each file count exactly once across restarts.  The
    default trigger checkpoints every 10 seconds."""
    return (
        source.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def dedupe_stream(source: DataFrame, *, key: str) -> DataFrame:
    """Keep the first copy of every ``key``, however late a copy or a new key
    arrives.  State holds every key seen, so keep it in a RocksDB state store
    on large streams."""
    return source.dropDuplicates([key])


def stream_dedupe_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visit stream with redelivered copies removed, written to a table
    and read back."""
    out = scratch_path(spark, "dedupe-visits")
    visits = dedupe_stream(table_stream(spark, folder, "url_visits", VISITS_SCHEMA), key="visit_id")
    run_to_end(ingest_files(visits, output=f"{out}/table", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{out}/table")


# Running counts -------------------------------------------------------------


def user_url_counts_stream(
    visits: DataFrame, *, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Visit counts per (user, url), updated every micro-batch.

    Each batch's changed counts are written as that batch's folder of an
    update log (overwritten on replay); the current value of a key is its
    row in the latest batch (``read_latest_counts``)."""
    counts = (
        dedupe_stream(visits, key="visit_id")
        .where(F.col("url").isNotNull())
        .groupBy("user_id", "url")
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_latest_counts(spark: SparkSession, output: str) -> DataFrame:
    log = spark.read.schema("user_id string, url string, visits long, batch_id long").parquet(output)
    return log.groupBy("user_id", "url").agg(F.max_by("visits", "batch_id").alias("visits"))


def stream_user_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, url) visit counts maintained by a restartable stream."""
    out = scratch_path(spark, "user-url-counts")
    visits = table_stream(spark, folder, "url_visits", VISITS_SCHEMA)
    run_to_end(user_url_counts_stream(visits, output=f"{out}/updates", checkpoint=f"{out}/checkpoint",
                                      trigger=AVAILABLE_NOW))
    return read_latest_counts(spark, f"{out}/updates")


# Windows --------------------------------------------------------------------


def hot_items_stream(
    lines: DataFrame,
    *,
    output: str,
    checkpoint: str,
    n: int = 3,
    delay: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Top ``n`` items per sliding hour over a stream of behaviour lines.

    Each micro-batch stores its views per item and five-minute pane next to
    the output, then ranks the windows that end at most ``delay`` before the
    latest view so far and writes them as its own folder.  A view that comes
    later still counts in those of its windows that have not closed.  A
    replayed batch overwrites its own folders."""
    views = page_views(lines, keep=()).select("item_id", "ts")
    panes, progress = f"{output}/_panes", f"{output}/_progress"
    size_us, slide_us = duration_micros("1 hour"), duration_micros("5 minutes")

    def rank(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, None
        if batch_id:
            before = spark.read.schema("closed_us long").parquet(f"{progress}/batch_id={batch_id - 1}").first()[0]
        counts = batch.groupBy("item_id", pane_of("ts", slide_us).alias("__pane")).agg(
            F.count(F.lit(1)).alias("__n"), F.max(F.unix_micros("ts")).alias("latest_us")
        )
        counts.write.mode("overwrite").parquet(f"{panes}/batch_id={batch_id}")
        stored = spark.read.schema("item_id string, __pane long, __n long, latest_us long, batch_id long").parquet(panes)
        latest = stored.where(F.col("batch_id") == batch_id).agg(F.max("latest_us") - duration_micros(delay)).first()[0]
        closed = max((us for us in (before, latest) if us is not None), default=None)
        spark.createDataFrame([(closed,)], "closed_us long").write.mode("overwrite").parquet(f"{progress}/batch_id={batch_id}")

        due = stored.where((F.col("batch_id") <= batch_id) & (F.col("__pane") < F.lit(closed)))
        end_us = F.unix_micros("window_end")
        newly = end_us <= F.lit(closed)
        if before is not None:
            due, newly = due.where(F.col("__pane") > before - size_us), newly & (end_us > before)
        whole = due.groupBy("item_id", "__pane").agg(F.sum("__n").alias("__n"))
        flat = count_over_panes(whole, ["item_id"], size_us, slide_us, "views").where(newly)
        ranked = top_n(flat, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], n)
        ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "views").write.mode(
            "overwrite"
        ).parquet(f"{output}/batch_id={batch_id}")

    return (
        views.writeStream.foreachBatch(rank)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


HOT_ITEMS_SCHEMA = "window_start timestamp, window_end timestamp, rank int, item_id string, views long"


def stream_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Hot items computed by a stream over the behaviour lines (windows
    still open when the input ends are not emitted)."""
    out = scratch_path(spark, "stream-hot-items")
    lines = table_stream(spark, folder, "behavior_lines", LINES_SCHEMA)
    run_to_end(hot_items_stream(lines, output=f"{out}/ranks", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    if not path_exists(spark, f"{out}/ranks"):
        return spark.createDataFrame([], HOT_ITEMS_SCHEMA)
    return spark.read.schema(f"{HOT_ITEMS_SCHEMA}, batch_id long").parquet(f"{out}/ranks").drop("batch_id")


def keyed_tumbling_stream(lines: DataFrame, *, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Lines per key and tumbling window, appended when the window closes."""
    parsed = parse_key_lines(lines).where("valid").select("key", "ts")
    return (
        parsed.withWatermark("ts", delay)
        .groupBy("key", F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def stream_keyed_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Five-second counts per key from the key lines read as a stream."""
    out = scratch_path(spark, "stream-keyed-count")
    counts = keyed_tumbling_stream(table_stream(spark, folder, "key_lines", LINES_SCHEMA))
    query = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**AVAILABLE_NOW).start()
    )
    run_to_end(query)
    return spark.read.schema("key string, window_start timestamp, window_end timestamp, n long").parquet(f"{out}/table")


# Late data ------------------------------------------------------------------


def split_late_stream(
    readings: DataFrame,
    *,
    seq: str,
    ts: str,
    output: str,
    checkpoint: str,
    delay_ms: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route each micro-batch's rows to a 'main' or a 'late' output.

    A row is late when its event time lies behind the watermark it meets: the
    largest event time of all earlier batches and of the rows with smaller
    ``seq`` in its own, minus ``delay_ms`` and 1 ms.  Each batch records the
    largest event time so far next to the output, so a restart continues
    from the same watermark; a replayed batch overwrites its own folders."""
    progress = f"{output}/_progress"

    def route(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, None
        if batch_id:
            before = spark.read.schema("max_ts timestamp").parquet(f"{progress}/batch_id={batch_id - 1}").first()[0]
        batch = batch.persist()
        before = F.lit(before).cast("timestamp")
        rows = with_replay_watermark(batch, seq=seq, ts=ts, delay_ms=delay_ms, name="__watermark")
        late = is_late(ts, "__met")
        rows.withColumn("__met", F.greatest("__watermark", before - millis(delay_ms + 1))).withColumn(
            "status", F.when(late, "late").otherwise("main")
        ).drop("__watermark", "__met").write.mode("overwrite").partitionBy("status").parquet(f"{output}/batch_id={batch_id}")
        so_far = batch.agg(F.greatest(F.max(ts), before).alias("max_ts"))
        so_far.write.mode("overwrite").parquet(f"{progress}/batch_id={batch_id}")
        batch.unpersist()

    return (
        readings.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def stream_split_late(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings read as a stream, each routed to the main or the late
    output; returns both outputs with their status."""
    out = scratch_path(spark, "stream-split-late")
    readings = table_stream(spark, folder, "sensor_readings", READINGS_SCHEMA)
    run_to_end(split_late_stream(readings, seq="reading_id", ts="ts", output=f"{out}/routed", checkpoint=f"{out}/checkpoint",
                                 trigger=AVAILABLE_NOW))
    return spark.read.schema(f"{READINGS_SCHEMA}, batch_id long, status string").parquet(f"{out}/routed").select(
        "reading_id", "sensor_id", "value", "ts", "status"
    )


# Delivery -------------------------------------------------------------------


def exactly_once_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings delivered in committed groups; returns every
    committed row with its group number."""
    out = scratch_path(spark, "exactly-once")
    readings = table_stream(spark, folder, "sensor_readings", READINGS_SCHEMA)
    run_to_end(deliver_groups(readings, sink=f"{out}/sink", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    rows = read_committed(spark, f"{out}/sink", READINGS_SCHEMA)
    return rows.select("reading_id", "sensor_id", "value", "ts", "marker", "batch_id")


def resumable_ingest(spark: SparkSession, source: str, schema: str, output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Stream the Parquet files appearing in ``source`` into ``output``."""
    return ingest_files(stream_source(spark, source, schema), output=output, checkpoint=checkpoint, trigger=trigger)


# Sequences ------------------------------------------------------------------

# State is split at least so far, for clusters that add executors later.
LEAST_STATE_PARTITIONS = 16


@contextmanager
def state_split_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside split their state into one partition per core,
    unless the session asks for fewer.

    Each partition costs a store and a Python task in every micro-batch, however
    few rows it has.  The rows handled at once depend on the state entries only."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(LEAST_STATE_PARTITIONS, default_parallelism(spark)))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stream_order_pay_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and timed-out order creations from the order events read as a
    stream (the timeout output is ``status = 'timeout'``)."""
    out = scratch_path(spark, "stream-pay-timeout")
    events = table_stream(spark, folder, "order_log", ORDERS_SCHEMA)
    results = pay_timeouts(events)
    with state_split_by_cores(spark):
        query = (
            results.writeStream.outputMode("append").format("parquet")
            .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**AVAILABLE_NOW).start()
        )
    run_to_end(query)
    return spark.read.parquet(f"{out}/table")


def stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Order creations and payments matched as two live streams."""
    out = scratch_path(spark, "stream-reconcile")
    orders = table_stream(spark, folder, "order_log", ORDERS_SCHEMA)
    payments = table_stream(spark, folder, "payment_log", PAYMENTS_SCHEMA)
    results = reconcile_stream(orders, payments)
    with state_split_by_cores(spark):
        query = (
            results.writeStream.outputMode("append").format("parquet")
            .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**AVAILABLE_NOW).start()
        )
    run_to_end(query)
    return spark.read.parquet(f"{out}/table")


# Kafka ----------------------------------------------------------------------

BEHAVIOR_SCHEMA = "user_id string, item_id string, category_id string, behavior string, ts timestamp"


def behavior_from_messages(
    messages: DataFrame, *, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse a stream of Kafka-shaped behaviour messages and append the valid
    rows to a table; the checkpoint records the consumed offsets (or files),
    so a restart resumes after the last processed message."""
    from tidemark.sources.kafka import parse_messages

    return ingest_files(parse_messages(messages), output=output, checkpoint=checkpoint, trigger=trigger)


# Joins ----------------------------------------------------------------------


def history_join_stream(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """All (order event, payment) pairs sharing an order id over the whole
    history of two streams: a stream-stream inner join whose state keeps
    every row, so each pair is emitted once, when its later row arrives."""
    o = orders.select("event_id", "order_id", "event_type")
    p = payments.select("payment_id", "order_id", "channel")
    return o.join(p, "order_id").select("event_id", "payment_id", "order_id", "event_type", "channel")


def stream_order_payment_history_join(spark: SparkSession, folder: str) -> DataFrame:
    """The history join of order events and payments run as two streams."""
    out = scratch_path(spark, "stream-history-join")
    pairs = history_join_stream(
        table_stream(spark, folder, "order_log", ORDERS_SCHEMA), table_stream(spark, folder, "payment_log", PAYMENTS_SCHEMA)
    )
    run_to_end(ingest_files(pairs, output=f"{out}/table", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(
        "event_id long, payment_id long, order_id string, event_type string, channel string"
    ).parquet(f"{out}/table")


def interval_join_stream(
    buys: DataFrame,
    views: DataFrame,
    *,
    before: str = "10 minutes",
    after: str = "5 minutes",
    delay: str | None = None,
) -> DataFrame:
    """Each buy paired with the same user's views from ``before`` before to
    ``after`` after it (inclusive).

    By default every row waits for its partners, however late they arrive.
    With a ``delay``, state is dropped once the watermark passes a row's
    range, and rows later than that find no partner.

    Rows meet by user and block of time, so that a row is compared with its
    user's rows of that time only.  A block is as long as a buy's range, which
    therefore lies in two of them; a view lies in one."""
    if delay:
        buys, views = buys.withWatermark("buy_ts", delay), views.withWatermark("view_ts", delay)
    before_us, after_us = duration_micros(before), duration_micros(after)

    def block(ts: str, shift_us: int = 0) -> Column:
        return F.floor((F.unix_micros(ts) + shift_us) / (before_us + after_us))

    blocks = F.sequence(block("buy_ts", -before_us), block("buy_ts", after_us))
    b = buys.select("*", F.explode(blocks).alias("block")).alias("b")
    v = views.select("*", block("view_ts").alias("block")).alias("v")
    cond = F.expr(
        f"b.user_id = v.user_id AND b.block = v.block AND v.view_ts >= b.buy_ts - INTERVAL {before} "
        f"AND v.view_ts <= b.buy_ts + INTERVAL {after}"
    )
    return b.join(v, cond).select("buy_line_id", "view_line_id", "b.user_id", "buy_ts", "view_ts", "view_item_id")


PAIRS_SCHEMA = (
    "buy_line_id long, view_line_id long, user_id string, buy_ts timestamp, view_ts timestamp, view_item_id string"
)


def buys_with_views_stream(
    lines: DataFrame, *, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Buys paired with page views (``interval_join_stream``) as behaviour lines
    arrive, however late, written to ``<output>/pairs``.

    Every row may still find a partner, so all are kept: as Parquet files under
    ``<output>/rows``, since a state entry for each row costs far more than the
    join.  A micro-batch pairs its buys with all views so far and its views with
    the buys before it.  A batch that is repeated overwrites its own folders."""
    schema = "line_id long, user_id string, item_id string, ts timestamp, batch_id long, behavior string"

    def pair(batch: DataFrame, batch_id: int) -> None:
        found = valid_behavior(batch).where(F.col("behavior").isin("buy", "pv")).drop("category_id")
        found.write.mode("overwrite").partitionBy("behavior").parquet(f"{output}/rows/batch_id={batch_id}")
        rows = batch.sparkSession.read.schema(schema).parquet(f"{output}/rows").where(F.col("batch_id") <= batch_id)
        buys = rows.where(F.col("behavior") == "buy").select(
            F.col("line_id").alias("buy_line_id"), "user_id", F.col("ts").alias("buy_ts"), "batch_id"
        )
        views = rows.where(F.col("behavior") == "pv").select(
            F.col("line_id").alias("view_line_id"), "user_id", F.col("ts").alias("view_ts"),
            F.col("item_id").alias("view_item_id"), "batch_id",
        )
        new = F.col("batch_id") == batch_id
        pairs = interval_join_stream(buys.where(new).drop("batch_id"), views.drop("batch_id"))
        if batch_id:
            earlier = interval_join_stream(buys.where(~new).drop("batch_id"), views.where(new).drop("batch_id"))
            pairs = pairs.unionByName(earlier)
        pairs.write.mode("overwrite").parquet(f"{output}/pairs/batch_id={batch_id}")

    return (
        lines.writeStream.foreachBatch(pair)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def stream_order_view_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Buys and page views from the behaviour lines read as a stream, paired
    by user within -10 / +5 minutes."""
    out = scratch_path(spark, "stream-interval-join")
    lines = table_stream(spark, folder, "behavior_lines", LINES_SCHEMA)
    run_to_end(buys_with_views_stream(lines, output=out, checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(f"{PAIRS_SCHEMA}, batch_id long").parquet(f"{out}/pairs").drop("batch_id")


# Processing time ------------------------------------------------------------


def live_user_views(visits: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Visits per user in processing-time windows for live runs: each
    micro-batch stamps its rows with the current time on arrival.  A visit
    delivered again is not counted again."""
    from tidemark.operators.udf import stamp_processing_time

    stamped = stamp_processing_time(dedupe_stream(visits, key="visit_id").drop("proc_ts"), name="proc_ts")
    return stamped.groupBy("user_id", F.window("proc_ts", size).alias("w")).agg(F.count(F.lit(1)).alias("views")).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views"
    )


def rule_filter_stream(
    visits: DataFrame,
    *,
    rules_path: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep streamed visits whose URL equals the control rule in force at
    their time.  The rule table at ``rules_path`` is re-read for every
    micro-batch, so rules published while the stream runs take effect on
    the next batch; each batch overwrites its own output folder."""
    from tidemark.operators.joins import filter_by_rule_in_force

    def apply(batch: DataFrame, batch_id: int) -> None:
        rules = batch.sparkSession.read.schema("rule_id long, url string, ts timestamp").parquet(rules_path)
        kept = filter_by_rule_in_force(
            batch.select("visit_id", "user_id", "url", "ts"), rules, row_ts="ts", row_value="url", rule_ts="ts",
            rule_id="rule_id", rule_value="url", initial="",
        )
        kept.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        dedupe_stream(visits, key="visit_id").writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
