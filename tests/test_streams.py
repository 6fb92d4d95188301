"""Streaming jobs: several micro-batches, stops and restarts."""

import datetime
import random
import re
import tempfile

from pyspark.sql import functions as F

from tidemark.plans import correlation, lateness, sequences, traffic
from tidemark.sinks.commit import deliver_groups, read_committed
from tidemark.sources.kafka import parse_messages
from tidemark.sources.text import read_text_folder, stream_text_folder, write_text_folder
from tidemark.streaming.jobs import (
    AVAILABLE_NOW,
    LINES_SCHEMA,
    ORDERS_SCHEMA,
    PAYMENTS_SCHEMA,
    READINGS_SCHEMA,
    VISITS_SCHEMA,
    buys_with_views_stream,
    dedupe_stream,
    hot_items_stream,
    interval_join_stream,
    ingest_files,
    read_latest_counts,
    run_to_end,
    split_late_stream,
    stream_source,
    stream_split_late,
    user_url_counts_stream,
)
from tidemark.streaming.stateful import pay_timeouts, reconcile_stream


def write_parts(df, order, folder, parts):
    """Append ``df`` to ``folder`` as ``parts`` files in ``order``, one after another."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_exactly_once_groups_survive_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="eo-")
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    first = readings.where(F.col("reading_id") < 6500400000)
    rest = readings.where(F.col("reading_id") >= 6500400000)
    write_parts(first, "reading_id", f"{base}/in", 3)
    stream = stream_source(spark, f"{base}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    run_to_end(deliver_groups(stream, sink=f"{base}/sink", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    write_parts(rest, "reading_id", f"{base}/in", 3)
    stream = stream_source(spark, f"{base}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    run_to_end(deliver_groups(stream, sink=f"{base}/sink", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    out = read_committed(spark, f"{base}/sink", READINGS_SCHEMA)
    assert out.count() == readings.count() == out.select("reading_id").distinct().count()
    spans = sorted(tuple(r) for r in out.groupBy("batch_id").agg(F.min("reading_id"), F.max("reading_id")).collect())
    assert len(spans) == 6
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert sorted(out.drop("batch_id").collect()) == sorted(readings.collect())


def test_dedupe_across_micro_batches_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="dedupe-")
    visits = spark.read.parquet(f"{sf001}/url_visits.parquet")
    half = visits.agg(F.expr("percentile_approx(visit_id, 0.5)")).first()[0]
    write_parts(visits.where(F.col("visit_id") < half), "visit_id", f"{base}/in", 4)
    for run in range(2):
        stream = dedupe_stream(stream_source(spark, f"{base}/in", VISITS_SCHEMA, max_files_per_trigger=1),
                               key="visit_id")
        run_to_end(ingest_files(stream, output=f"{base}/out", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
        if run == 0:
            # the second half arrives after a stop; copies may straddle the two runs
            write_parts(visits.where(F.col("visit_id") >= half), "visit_id", f"{base}/in", 4)
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == visits.select("visit_id").distinct().count() == out.select("visit_id").distinct().count()


def test_user_url_counts_restart_matches_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="counts-")
    visits = spark.read.parquet(f"{sf001}/url_visits.parquet")
    half = visits.agg(F.expr("percentile_approx(visit_id, 0.5)")).first()[0]
    write_parts(visits.where(F.col("visit_id") < half), "visit_id", f"{base}/in", 3)
    for _ in range(2):
        src = stream_source(spark, f"{base}/in", VISITS_SCHEMA, max_files_per_trigger=1)
        run_to_end(user_url_counts_stream(src, output=f"{base}/log", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
        write_parts(visits.where(F.col("visit_id") >= half), "visit_id", f"{base}/in", 2) if _ == 0 else None
    got = {(r.user_id, r.url): r.visits for r in read_latest_counts(spark, f"{base}/log").collect()}
    batch = visits.dropDuplicates(["visit_id"]).where("url IS NOT NULL").groupBy("user_id", "url").count()
    assert got == {(r.user_id, r.url): r["count"] for r in batch.collect()}


def test_text_folder_batch_and_stream(spark, sf001):
    base = tempfile.mkdtemp(prefix="text-")
    lines = spark.read.parquet(f"{sf001}/word_lines.parquet").select("value")
    write_text_folder(lines, f"{base}/a", 3)
    want = sorted(r.value for r in lines.collect())
    assert sorted(r.value for r in read_text_folder(spark, f"{base}/a").collect()) == want
    stream = stream_text_folder(spark, f"{base}/a", max_files_per_trigger=1)
    run_to_end(ingest_files(stream, output=f"{base}/out", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    run_to_end(ingest_files(stream_text_folder(spark, f"{base}/a"), output=f"{base}/out", checkpoint=f"{base}/ck",
                            trigger=AVAILABLE_NOW))
    assert sorted(r.value for r in spark.read.parquet(f"{base}/out").collect()) == want


def test_split_late_stream_routes_every_row(spark, sf001):
    base = tempfile.mkdtemp(prefix="late-")
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    write_parts(readings, "reading_id", f"{base}/in", 5)
    src = stream_source(spark, f"{base}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    run_to_end(split_late_stream(src, seq="reading_id", ts="ts", output=f"{base}/out", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    out = spark.read.parquet(f"{base}/out")
    want = {r.reading_id: r.late for r in lateness.flag_late_readings(spark, sf001).collect()}
    assert out.count() == len(want)
    assert {r.reading_id: r.status == "late" for r in out.collect()} == want and any(want.values())


def test_late_readings_of_a_single_batch(spark, sf001):
    want = {r.reading_id: r.late for r in lateness.flag_late_readings(spark, sf001).collect()}
    got = {r.reading_id: r.status == "late" for r in stream_split_late(spark, sf001).collect()}
    assert got == want


def test_kafka_messages_parse_like_ingest(spark, sf001):
    from tidemark.functions.parse import valid_behavior

    lines = spark.read.parquet(f"{sf001}/behavior_lines.parquet")
    msgs = lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    got = sorted(tuple(r) for r in parse_messages(msgs).collect())
    want = sorted(tuple(r) for r in valid_behavior(lines).drop("line_id").collect())
    assert got == want
    bad = parse_messages(msgs, keep_invalid=True).where("error IS NOT NULL").count()
    assert bad == lines.count() - len(want)


def test_stream_and_batch_agree(spark, sf001):
    """Streams drop rows behind their watermark and leave windows open at the
    end of input, so they agree with the batch jobs on nearly every key."""
    from tidemark.streaming import jobs

    stream = {(r.window_start, r.rank): (r.item_id, r.views) for r in jobs.stream_hot_items(spark, sf001).collect()}
    batch = {(r.window_start, r.rank): (r.item_id, r.views) for r in traffic.hot_items(spark, sf001).collect()}
    assert len(stream) > 0.9 * len(batch)
    assert sum(batch.get(k) == v for k, v in stream.items()) >= 0.9 * len(stream)


def test_order_streams_report_closed_deadlines_as_the_batch_jobs_do(spark, sf001):
    from tidemark.streaming import jobs

    for stream, batch in [
        (jobs.stream_order_pay_timeout, sequences.order_pay_timeout),
        (jobs.stream_reconcile, correlation.order_payment_reconcile),
    ]:
        got, want = stream(spark, sf001), batch(spark, sf001)
        rows, expected = set(got.collect()), set(want.select(got.columns).collect())
        assert rows <= expected and len(rows) >= 0.9 * len(expected)


def test_order_streams_equal_batch_jobs_when_rows_arrive_out_of_order(spark):
    """Made-up orders and payments, dealt over four micro-batches so that most
    orders meet their payments in the wrong order; all stay within the delay."""
    base = tempfile.mkdtemp(prefix="orders-")
    start = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)
    big = 2**53 + 1  # the first whole number that a float cannot hold

    def at(seconds):
        return start + datetime.timedelta(seconds=seconds)

    rng = random.Random(5)
    events = [(big + 2 * i, f"o{i % 40}", rng.choice(["create", "create", "pay", "other"]), at(rng.randrange(90))) for i in range(400)]
    payments = [(big + 2 * i, f"o{i % 40}", "card", 1, at(rng.randrange(90))) for i in range(200)]
    # One row far ahead moves the watermark past every deadline.
    events.append((1, "last", "create", at(10_000)))
    payments.append((2, "last", "card", 1, at(10_000)))
    for name, rows, schema in [("order_log", events, ORDERS_SCHEMA), ("payment_log", payments, PAYMENTS_SCHEMA)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
        for part in range(4):
            some = rows[part:-1:4] + (rows[-1:] if part == 3 else [])
            spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}-parts")

    def streamed(results, name):
        run_to_end(ingest_files(results, output=f"{base}/{name}", checkpoint=f"{base}/{name}-ck", trigger=AVAILABLE_NOW))
        return spark.read.parquet(f"{base}/{name}")

    def parts(name, schema):
        return stream_source(spark, f"{base}/{name}-parts", schema, max_files_per_trigger=1)

    def rows_of(df, columns):
        return sorted(map(str, df.where("order_id != 'last'").select(columns).collect()))

    paid = streamed(pay_timeouts(parts("order_log", ORDERS_SCHEMA), delay="2 minutes"), "paid")
    want = rows_of(sequences.order_pay_timeout(spark, base), paid.columns)
    assert rows_of(paid, paid.columns) == want and any("paid" in r for r in want) and any("'timeout'" in r for r in want)
    both = reconcile_stream(parts("order_log", ORDERS_SCHEMA), parts("payment_log", PAYMENTS_SCHEMA), delay="2 minutes")
    matched = streamed(both, "matched")
    assert rows_of(matched, matched.columns) == rows_of(correlation.order_payment_reconcile(spark, base), matched.columns)


def test_many_orders_share_few_state_entries(spark):
    """Made-up orders, far more than the entries that a stream keeps."""
    base = tempfile.mkdtemp(prefix="many-orders-")
    ids = spark.range(10_000).withColumn("order_id", F.concat(F.lit("o"), "id")).withColumn("ts", F.timestamp_seconds("id"))
    ids.select(F.col("id").alias("event_id"), "order_id", F.lit("create").alias("event_type"), "ts").write.parquet(f"{base}/orders")
    ids.select(
        F.col("id").alias("payment_id"), "order_id", F.lit("card").alias("channel"), F.lit(1).cast("long").alias("amount"), "ts"
    ).write.parquet(f"{base}/payments")
    orders = stream_source(spark, f"{base}/orders", ORDERS_SCHEMA)
    payments = stream_source(spark, f"{base}/payments", PAYMENTS_SCHEMA)
    for name, results in [("paid", pay_timeouts(orders)), ("matched", reconcile_stream(orders, payments))]:
        query = ingest_files(results, output=f"{base}/{name}", checkpoint=f"{base}/{name}-ck", trigger=AVAILABLE_NOW)
        run_to_end(query)
        assert 0 < max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) <= 2048
        assert spark.read.parquet(f"{base}/{name}").count() > 9_900


def state_rows_of(results):
    """The most state entries that a stream has had."""
    base = tempfile.mkdtemp(prefix="entries-")
    query = ingest_files(results, output=f"{base}/out", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW)
    run_to_end(query)
    return max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators)


def test_paid_orders_are_handled_in_large_groups(spark):
    """Made-up orders: a call costs the same for ten rows as for thousands."""
    base = tempfile.mkdtemp(prefix="order-groups-")
    ids = spark.range(10_000).select(F.col("id").alias("event_id"), F.concat(F.lit("o"), "id").alias("order_id"))
    ids.select("*", F.lit("create").alias("event_type"), F.timestamp_seconds("event_id").alias("ts")).write.parquet(f"{base}/in")
    assert 0 < state_rows_of(pay_timeouts(stream_source(spark, f"{base}/in", ORDERS_SCHEMA))) <= 256


def test_matched_orders_are_handled_in_large_groups(spark):
    """Made-up orders, each with a payment."""
    base = tempfile.mkdtemp(prefix="match-groups-")
    ids = spark.range(10_000).select("id", F.concat(F.lit("o"), "id").alias("order_id"), F.timestamp_seconds("id").alias("ts"))
    orders = ids.select(F.col("id").alias("event_id"), "order_id", F.lit("create").alias("event_type"), "ts")
    orders.write.parquet(f"{base}/orders")
    payments = ids.select(
        F.col("id").alias("payment_id"), "order_id", F.lit("card").alias("channel"), F.lit(1).cast("long").alias("amount"), "ts"
    )
    payments.write.parquet(f"{base}/payments")
    both = reconcile_stream(
        stream_source(spark, f"{base}/orders", ORDERS_SCHEMA), stream_source(spark, f"{base}/payments", PAYMENTS_SCHEMA)
    )
    assert 0 < state_rows_of(both) <= 256


def test_order_streams_split_their_state_by_cores(spark):
    """Made-up orders; a session's many shuffle partitions would each cost a store."""
    from tidemark.session import checkpoint_root, matching_paths
    from tidemark.streaming import jobs

    base = tempfile.mkdtemp(prefix="state-split-")
    spark.createDataFrame([(1, "o", "create", datetime.datetime(2026, 3, 2))], ORDERS_SCHEMA).write.parquet(f"{base}/order_log.parquet")
    spark.createDataFrame([(2, "o", "card", 1, datetime.datetime(2026, 3, 2))], PAYMENTS_SCHEMA).write.parquet(f"{base}/payment_log.parquet")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        for job, name in [(jobs.stream_reconcile, "stream-reconcile"), (jobs.stream_order_pay_timeout, "stream-pay-timeout")]:
            stores = f"{checkpoint_root(spark)}/{name}-*/checkpoint/state/0/[0-9]*"
            known = set(matching_paths(spark, stores))
            job(spark, base)
            assert len(set(matching_paths(spark, stores)) - known) == max(16, spark.sparkContext.defaultParallelism)
            assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)


def test_stream_interval_join_equals_batch_without_late_rows(spark, sf001):
    from tidemark.streaming import jobs

    stream = {(r.buy_line_id, r.view_line_id) for r in jobs.stream_order_view_interval_join(spark, sf001).collect()}
    batch = {(r.buy_line_id, r.view_line_id) for r in correlation.order_view_interval_join(spark, sf001).collect()}
    assert stream <= batch
    assert len(stream) >= 0.95 * len(batch)


def test_live_processing_time_windows_count_every_visit_once(spark, sf001):
    from tidemark.streaming.jobs import live_user_views

    base = tempfile.mkdtemp(prefix="live-")
    visits = stream_source(spark, f"{sf001}/url_visits.parque[t]", VISITS_SCHEMA)

    def keep(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")

    query = (live_user_views(visits).writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start())
    run_to_end(query)
    out = spark.read.parquet(f"{base}/out")
    latest = out.groupBy("user_id", "window_start").agg(F.max_by("views", "batch_id").alias("views"))
    delivered = spark.read.parquet(f"{sf001}/url_visits.parquet").select("visit_id")
    assert latest.agg(F.sum("views")).first()[0] == delivered.distinct().count() < delivered.count()


def test_rule_filter_stream_matches_batch_when_rules_are_known(spark, sf001):
    from tidemark.streaming.jobs import rule_filter_stream

    base = tempfile.mkdtemp(prefix="rules-")
    visits = spark.read.parquet(f"{sf001}/url_visits.parquet")
    ids = visits.agg(F.min("visit_id"), F.max("visit_id")).first()
    write_parts(visits, "visit_id", f"{base}/in", 3)
    src = stream_source(spark, f"{base}/in", VISITS_SCHEMA, max_files_per_trigger=1)
    run_to_end(rule_filter_stream(src, rules_path=f"{sf001}/url_rules.parquet", output=f"{base}/out",
                                  checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    got = {r.visit_id for r in spark.read.parquet(f"{base}/out").collect()}
    want = {r.visit_id for r in correlation.url_rule_filter(spark, sf001).collect()}
    assert ids[0] is not None and got == want


def test_live_followups_fire_after_processing_time(spark):
    import time

    from tidemark.streaming.stateful import followups_stream

    base = tempfile.mkdtemp(prefix="followups-")
    made_up = spark.createDataFrame([(i, f"u{i % 3}", "/x", None, None) for i in range(9)], VISITS_SCHEMA)
    made_up.coalesce(1).write.parquet(f"{base}/in")
    src = stream_source(spark, f"{base}/in", VISITS_SCHEMA)

    def keep(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")

    query = (followups_stream(src, delay_s=1).writeStream.foreachBatch(keep)
             .option("checkpointLocation", f"{base}/ck").trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(1)
            try:
                out = spark.read.parquet(f"{base}/out")
            except Exception:
                continue
            if out.where("kind = 'followup'").select("user_id").distinct().count() == 3:
                break
    finally:
        query.stop()
    out = spark.read.parquet(f"{base}/out")
    assert out.where("kind = 'arrival'").count() == 9
    follow = {r.user_id: r.at for r in out.where("kind = 'followup'").collect()}
    arrive = {r.user_id: r.at for r in out.where("kind = 'arrival'").collect()}
    assert set(follow) == {"u0", "u1", "u2"}
    assert all((follow[u] - arrive[u]).total_seconds() >= 1 for u in follow)


def test_approx_visitors_stream_equals_batch(spark, sf001):
    from tidemark.plans.traffic import approx_hourly_visitors, approx_visitors
    from tidemark.streaming.jobs import LINES_SCHEMA

    base = tempfile.mkdtemp(prefix="hll-")
    lines = spark.read.parquet(f"{sf001}/behavior_lines.parquet")
    write_parts(lines, "line_id", f"{base}/in", 4)
    counts = approx_visitors(stream_source(spark, f"{base}/in", LINES_SCHEMA, max_files_per_trigger=1))

    def keep(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start())
    run_to_end(query)
    log = spark.read.parquet(f"{base}/out")
    stream = {r.window_start: r.uv for r in log.groupBy("window_start").agg(F.max_by("uv_approx", "batch_id").alias("uv")).collect()}
    batch = {r.window_start: r.uv_approx for r in approx_hourly_visitors(spark, sf001).collect()}
    assert stream == batch


def test_rows_that_arrive_hours_late_stay_in_the_result(spark):
    """Visits, one micro-batch each; the last came two hours behind the others."""
    base = tempfile.mkdtemp(prefix="late-")
    start = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)
    times = [start, start + datetime.timedelta(hours=1), start, start - datetime.timedelta(hours=2)]
    for visit, ts in zip([1, 2, 1, 3], times):
        row = spark.createDataFrame([(visit, "u", "/", ts, ts)], VISITS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = dedupe_stream(stream_source(spark, f"{base}/in", VISITS_SCHEMA, max_files_per_trigger=1), key="visit_id")
    run_to_end(ingest_files(stream, output=f"{base}/out", checkpoint=f"{base}/ck", trigger=AVAILABLE_NOW))
    assert sorted(r.visit_id for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 3]


def test_late_views_count_in_the_windows_that_are_still_open(spark):
    """Made-up lines: the view of c comes 32 minutes late, after the first six
    of its twelve windows have closed.  No view waits in the stream's state."""
    base = tempfile.mkdtemp(prefix="late-views-")
    for i, views in enumerate([[("a", 0), ("b", 5400)], [("c", 3480), ("a", 20_000)]]):
        lines = [(10 * i + j, f"u,{item},k,pv,{at}") for j, (item, at) in enumerate(views)]
        spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/lines")
    lines = stream_source(spark, f"{base}/lines", LINES_SCHEMA, max_files_per_trigger=1)
    query = hot_items_stream(lines, output=f"{base}/ranks", checkpoint=f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_end(query)
    assert not any(p.stateOperators for p in query.recentProgress)
    ends = spark.read.parquet(f"{base}/ranks").select("item_id", F.unix_seconds("window_end").alias("end"), "views")
    wanted = {("a", 300 * i, 1) for i in range(1, 13)} | {("b", 5400 + 300 * i, 1) for i in range(1, 13)}
    assert {tuple(r) for r in ends.collect()} == wanted | {("c", 5400 + 300 * i, 1) for i in range(6)}


def test_interval_join_compares_rows_of_neighbouring_times_only(spark):
    """Made-up buys and views of one user, some exactly on the ends of the range."""
    times = range(-1800, 5400, 300)
    rows = spark.createDataFrame([(i, "u", t) for i, t in enumerate(times)], "id long, user_id string, s long")
    rows = rows.withColumn("ts", F.timestamp_seconds("s"))
    buys = rows.select(F.col("id").alias("buy_line_id"), "user_id", F.col("ts").alias("buy_ts"))
    views = rows.select(F.col("id").alias("view_line_id"), "user_id", F.col("ts").alias("view_ts"), F.lit("i").alias("view_item_id"))
    pairs = interval_join_stream(buys, views)
    wanted = [(b, v) for b, bt in enumerate(times) for v, vt in enumerate(times) if -600 <= vt - bt <= 300]
    assert sorted(tuple(r) for r in pairs.select("buy_line_id", "view_line_id").collect()) == wanted
    assert re.search(r"Join \[user_id#\d+, block#", pairs._jdf.queryExecution().sparkPlan().toString())


def test_buys_meet_views_of_other_batches_without_state_entries(spark):
    """Made-up lines, one micro-batch each: views come before and after the buy."""
    base = tempfile.mkdtemp(prefix="buys-views-")
    for i, line in enumerate(["u,a,c,pv,400", "u,x,c,buy,1000", "u,b,c,pv,1300", "u,c,c,pv,1301", "v,a,c,pv,1000"]):
        spark.createDataFrame([(i, line)], LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/lines")
    lines = stream_source(spark, f"{base}/lines", LINES_SCHEMA, max_files_per_trigger=1)
    query = buys_with_views_stream(lines, output=f"{base}/out", checkpoint=f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_end(query)
    assert not any(p.stateOperators for p in query.recentProgress)
    pairs = spark.read.parquet(f"{base}/out/pairs").select("buy_line_id", "view_line_id")
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 0), (1, 2)]


def test_text_files_grow_in_number_with_the_tasks(spark):
    base = tempfile.mkdtemp(prefix="text-files-")
    write_text_folder(spark.range(0, 700, 1, 7).select(F.col("id").cast("string").alias("value")), f"{base}/lines")
    lines = read_text_folder(spark, f"{base}/lines")
    assert lines.count() == 700 and len(lines.inputFiles()) == 7
