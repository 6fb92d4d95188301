"""The two-level scan equals a plain sequential scan, for any bucket size."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_BUCKET, SEGMENTS, Running, order_buckets, running, segments, with_position


def brute(rows, key_of, order_of, value_of):
    """Per key in order: inclusive sum/count/max, exclusive max and last."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(key_of(r), []).append(r)
    for group in by_key.values():
        group.sort(key=order_of)
        s, c, m, prev_max, prev = None, 0, None, None, None
        for i, r in enumerate(group):
            v = value_of(r)
            excl_max, excl_last = m, (prev if i else None)
            if v is not None:
                s = v if s is None else s + v
                c += 1
                m = v if m is None else max(m, v)
            out[r[0]] = (s, c, m, excl_max, excl_last, i + 1)
            prev = v
    return out


def scan(spark, rows, keys, rows_per_bucket):
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running(
        df,
        keys=keys,
        order=["seq"],
        aggs=[
            Running("s", "sum", F.col("v")),
            Running("c", "count", F.col("v")),
            Running("m", "max", F.col("v")),
            Running("pm", "max", F.col("v"), exclusive=True),
            Running("pl", "last", F.col("v"), exclusive=True),
            Running("pos", "count", F.lit(1)),
        ],
        rows_per_bucket=rows_per_bucket,
    )
    return {r["seq"]: (r["s"], r["c"], r["m"], r["pm"], r["pl"], r["pos"]) for r in out.collect()}


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, bucket=st.integers(1, 7), gaps=st.integers(1, 50))
def test_keyed_scan_matches_sequential(spark, rows, bucket, gaps):
    rnd = random.Random(len(rows) * 31 + bucket)
    seqs = sorted(rnd.sample(range(10_000), len(rows)))
    data = [(s * gaps, k, v) for s, (k, v) in zip(seqs, rows)]
    assert scan(spark, data, ["k"], bucket) == brute(data, lambda r: r[1], lambda r: r[0], lambda r: r[2])


def test_global_scan_over_many_buckets(spark):
    rnd = random.Random(5)
    data = [(i * 3 + rnd.randint(0, 2), "x", rnd.choice([None, rnd.randint(0, 999)])) for i in range(500)]
    assert scan(spark, data, [], 13) == brute(data, lambda r: 0, lambda r: r[0], lambda r: r[2])


def test_position_and_segments(spark):
    rows = [(1, "s", 0.0), (2, "s", 0.5), (3, "s", 2.0), (4, "s", 2.9), (5, "t", 0.0), (6, "s", 10.0)]
    df = spark.createDataFrame(rows, "id long, k string, sec double").withColumn(
        "ts", F.timestamp_micros((F.col("sec") * 1_000_000).cast("long"))
    )
    pos = {r["id"]: r["pos"] for r in with_position(df, keys=["k"], order=["ts", "id"], rows_per_bucket=2).collect()}
    assert pos == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 6: 5}
    seg = segments(df, keys=["k"], order=["ts", "id"], ts="ts", gap_at_least="1 SECOND", rows_per_bucket=2)
    got = {r["id"]: r["segment"] for r in seg.collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1, 6: 3}


def test_stray_values_leave_buckets_bounded(spark):
    rows = spark.range(7000).select((F.col("id") + 10**12).alias("at")).unionByName(
        spark.createDataFrame([(0,), (5 * 10**15,), (None,)], "at long")
    )
    for per_bucket in (DEFAULT_ROWS_PER_BUCKET, 500, 20):
        bucketed = rows.withColumn("bucket", order_buckets(rows, "at", per_bucket)).where("at is not null")
        found = bucketed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("at").alias("a"), F.max("at").alias("b"))
        found = found.orderBy("bucket").collect()
        assert all(x.b < y.a for x, y in zip(found, found[1:]))
        # A stray value costs its segment its even split, not the others theirs.
        assert max(r.n for r in found) <= 7000 / 16 * 1.3
        assert sorted(r.n for r in found)[len(found) // 2] <= max(per_bucket, 7000 / SEGMENTS) * 1.3
