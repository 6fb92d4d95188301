"""Sliding counts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.windows import window_count
from tidemark.plans import traffic


def test_sliding_counts_of_sparse_and_null_keys(spark):
    """Each row counts in all of its windows, across pauses of any length."""
    rows = [("a", s) for s in (0, 1, 7, 8, 30, 31, 90)] + [(None, -4), (None, 5)]
    df = spark.createDataFrame(rows, "k string, s long").withColumn("ts", F.timestamp_seconds("s"))
    got = window_count(df, ["k"], "ts", "12 seconds", "3 seconds").select("k", F.unix_seconds("window_start"), "n").collect()
    wanted = {}
    for k, s in rows:
        for start in range(s // 3 * 3 - 9, s + 1, 3):
            wanted[k, start] = wanted.get((k, start), 0) + 1
    assert len(got) == len(wanted) and {tuple(r) for r in got} == {(*key, n) for key, n in wanted.items()}


@pytest.mark.parametrize("job", [traffic.hot_items, traffic.sql_hot_items])
def test_only_panes_are_aggregated(spark, job):
    """Windows outnumber panes twelve to one, so none may enter a hash table."""
    folder = tempfile.mkdtemp(prefix="views-")
    spark.createDataFrame([(1, "u,i,c,pv,0")], "line_id long, value string").write.parquet(f"{folder}/behavior_lines.parquet")
    plan = job(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2
