"""Jobs without a SQL statement, checked against plain sequential Python on
the sf0.01 tables and on the tables with nulls and copies."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import correlation, sequences, traffic


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def us(ts):
    return int(pd.Timestamp(ts).value // 1000)


def reconcile_sequential(folder, timeout_us=5_000_000):
    orders = load(folder, "order_log")
    orders = orders[orders["event_type"] == "create"]
    pays = load(folder, "payment_log")
    rows = [(o, us(t), 0, i, "order") for o, t, i in zip(orders["order_id"], orders["ts"], orders["event_id"])]
    rows += [(o, us(t), 1, i, "payment") for o, t, i in zip(pays["order_id"], pays["ts"], pays["payment_id"])]
    rows.sort()
    out, waiting, current = {}, None, None
    for order_id, t, _, rid, side in rows + [(None, 0, 0, 0, None)]:
        if order_id != current:
            if waiting is not None:
                out[(waiting[2], waiting[1])] = ("unmatched", None, None)
            waiting, current = None, order_id
            if order_id is None:
                break
        if waiting is not None:
            w_t, w_id, w_side = waiting
            if w_side != side and t - w_t <= timeout_us:
                out[(w_side, w_id)] = ("matched", rid, w_side)
                out[(side, rid)] = ("matched", w_id, w_side)
                waiting = None
                continue
            status = "superseded" if w_side == side and t - w_t <= timeout_us else "unmatched"
            out[(w_side, w_id)] = (status, None, None)
        waiting = (t, rid, side)
    return out


def readings_by_sensor(folder):
    r = load(folder, "sensor_readings")
    r = r[r["value"].notna()].copy()
    r["t"] = [us(t) for t in r["ts"]]
    return {k: g.sort_values(["t", "reading_id"]) for k, g in r.groupby("sensor_id")}


def rising_sequential(folder, hold_us=1_000_000):
    out = set()
    for sensor, g in readings_by_sensor(folder).items():
        prev, pending = None, None
        for t, v, rid in zip(g["t"], g["value"], g["reading_id"]):
            prev = v if prev is None else prev
            if pending and pending[0] <= t:
                out.add((sensor, pending[0], pending[1]))
                pending = None
            if v > prev and pending is None:
                pending = (t + hold_us, rid)
            elif v < prev and pending is not None:
                pending = None
            prev = v
        if pending:
            out.add((sensor, pending[0], pending[1]))
    return out


def anchored_sequential(folder, length_us=10_000_000):
    out = set()
    for sensor, g in readings_by_sensor(folder).items():
        start, total, n = None, 0, 0
        for t, v in zip(g["t"], g["value"]):
            if start is None or t >= start + length_us:
                if start is not None:
                    out.add((sensor, start, total, n))
                start, total, n = t, 0, 0
            total += int(v)
            n += 1
        if start is not None:
            out.add((sensor, start, total, n))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reconcile_matches_sequential(spark, folder):
    got = {(r.side, r.id): (r.status, r.partner_id, r.first)
           for r in correlation.order_payment_reconcile(spark, folder).collect()}
    assert got == reconcile_sequential(folder)


@pytest.mark.parametrize("chunk", [1 << 20, 37])
def test_rising_alert_matches_sequential(spark, folder, chunk):
    job = sequences.sensor_rising_alert(spark, folder, rows_per_chunk=chunk)
    got = {(r.sensor_id, us(r.alert_at), r.started_by) for r in job.collect()}
    assert got == rising_sequential(folder)


@pytest.mark.parametrize("chunk", [1 << 20, 37])
def test_anchored_windows_match_sequential(spark, folder, chunk):
    job = sequences.sensor_anchored_windows(spark, folder, rows_per_chunk=chunk)
    got = {(r.sensor_id, us(r.window_start), r.total, r.n) for r in job.collect()}
    assert got == anchored_sequential(folder)


def test_a_sensor_that_never_pauses_is_split(spark):
    """Made-up readings every second or so: windows cross the blocks."""
    import random

    from tidemark.operators.stateful import anchored_windows

    rng = random.Random(9)
    ts = sorted(rng.randrange(0, 600) * 700_000 for _ in range(500))
    rows = [("s", t, rng.randrange(100), t // 17_000_000) for t in ts]
    want, end = {}, None
    for _, t, value, _ in rows:
        if end is None or t >= end:
            start, end = t, t + 10_000_000
        total, n = want.get(start, (0, 0))
        want[start] = (total + value, n + 1)
    frame = spark.createDataFrame(rows, "sensor_id string, ts_us long, value int, block long")
    got = {r.start_us: (r.total, r.n) for r in anchored_windows(frame, 10_000_000).collect()}
    assert got == want


def test_only_busy_sensors_are_split(spark):
    """Made-up readings: a sensor with half of them and many with a few, one of
    them without a name."""
    rows = [("busy", 10 * i) for i in range(800)] + [(f"s{i % 99}" if i % 99 else None, 10 * i) for i in range(800)]
    frame = spark.createDataFrame(rows, "sensor_id string, sec long").select("sensor_id", F.timestamp_seconds("sec").alias("ts"))
    blocks = frame.withColumn("block", sequences.reading_blocks(frame, 200)).select("sensor_id", "block").distinct()
    pieces = {r["sensor_id"]: r["count"] for r in blocks.groupBy("sensor_id").count().collect()}
    assert pieces.pop("busy") > 4
    assert pieces == {None: 1, **{f"s{i}": 1 for i in range(1, 99)}}


def test_visitor_estimates_within_bounds(spark, folder):
    exact = {r.window_start: r.uv for r in traffic.hourly_unique_visitors(spark, folder).collect()}
    bloom = {r.window_start: r.uv_bloom for r in traffic.bloom_hourly_visitors(spark, folder).collect()}
    approx = {r.window_start: r.uv_approx for r in traffic.approx_hourly_visitors(spark, folder).collect()}
    assert set(exact) == set(bloom) == set(approx)
    for w, uv in exact.items():
        assert uv - 0.1 * uv <= bloom[w] <= uv
        assert abs(approx[w] - uv) <= max(1, 0.05 * uv)


def test_bloom_count_equals_sequential_filter(spark):
    """The parallel form counts exactly what a filter fed in order counts."""
    from pyspark.sql import functions as F

    from tidemark.operators.sketches import bloom_bits, bloom_first_seen

    rows = [(i, f"u{(i * 7919) % 300}", i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, user string, g int")
    m, k = 64, 2
    bits = {r.user: r.b for r in df.select("user", bloom_bits(F.col("user"), m, k).alias("b")).distinct().collect()}
    filters, want = {}, set()
    for seq, user, g in rows:
        seen = filters.setdefault(g, set())
        if not all(b in seen for b in bits[user]):
            want.add((g, seq))
        seen.update(bits[user])
    # capacity and error rate chosen so the filter has 64 bits and 2 hashes
    got = {(r.g, r.seq) for r in bloom_first_seen(df, ["g"], "user", "seq", capacity=22, fpp=0.25).collect()}
    from tidemark.operators.sketches import bloom_size

    assert bloom_size(22, 0.25) == (m, k)
    assert got == want
