"""The user-function helpers keep their results when a key is spread over
many tasks."""

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.udf import Accumulator, accumulate, co_process, stamp_processing_time, union_all, window_apply


def test_accumulator_merges_partial_states_of_a_hot_key(spark):
    rows = [("hot", i) for i in range(1000)] + [("cold", 5), ("cold", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(13)
    acc = Accumulator(
        zero=lambda: [0, 0],
        add=lambda s, b: [s[0] + int(b["v"].count()), s[1] + int(b["v"].sum())],
        merge=lambda a, b: [a[0] + b[0], a[1] + b[1]],
        result=lambda s: {"n": s[0], "total": s[1]},
    )
    got = {r.k: (r.n, r.total) for r in accumulate(df, ["k"], acc, "k string, n long, total long").collect()}
    assert got == {"hot": (1000, sum(range(1000))), "cold": (1, 5)}


def test_union_keeps_duplicates_and_clock_is_injectable(spark):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    merged = union_all(a, a, a)
    assert merged.count() == 3
    stamped = stamp_processing_time(merged, clock=F.lit("2026-03-02 00:00:00").cast("timestamp"))
    assert {r.proc_ts for r in stamped.collect()} == {pd.Timestamp("2026-03-02").to_pydatetime()}


def test_co_process_gives_each_of_many_keys_both_sides(spark):
    """Rows stay exact next to nulls, and keys of one side only are served."""
    big = 2**53 + 1
    left = spark.range(50_000).select(F.col("id").alias("k"), (F.col("id") + big).alias("v"))
    right = spark.range(25_000, 75_000).select(F.lit(None).cast("string").alias("w"), F.col("id").alias("k"))

    def sizes(key, lefts, rights):
        return [(key, lefts[0][0] if lefts else None, len(lefts), len(rights))]

    got = co_process(left, right, "k", sizes, "k long, v long, lefts long, rights long")
    assert got.count() == 75_000
    assert got.where("v = k + 9007199254740993").groupBy("lefts", "rights").count().count() == 2
    assert {tuple(r) for r in got.where("k in (0, 30000, 74999)").collect()} == {(0, big, 1, 0), (30_000, big + 30_000, 1, 1), (74_999, None, 0, 1)}


def test_window_apply_serves_many_short_windows(spark):
    """Every key has one row in each of two windows, and one key is null."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") >= 2, (F.col("id") / 2).cast("long")).alias("k"),
        F.timestamp_seconds(F.col("id") % 2 * 5).alias("ts"),
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("v"),
    )
    got = window_apply(rows, ["k"], "ts", "5 seconds", lambda window: [tuple(v for (v,) in window)], "v long")
    assert got.columns == ["k", "window_start", "window_end", "v"] and got.count() == 60_000
    start = F.unix_seconds("window_start")
    found = got.where("k is null or k = 29999").select("k", start, F.unix_seconds("window_end"), "v").collect()
    assert {tuple(r) for r in found} == {(None, 0, 5, 0), (None, 5, 10, None), (29_999, 0, 5, 59_998), (29_999, 5, 10, None)}
