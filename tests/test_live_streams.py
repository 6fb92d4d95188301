"""Streams cut into many micro-batches and stopped before they are closed give
the results of the batch jobs."""

import tempfile
import tracemalloc
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import STREAM_SQL, assert_same
from tests.tables import at
from tidemark.streaming.jobs import AVAILABLE_NOW, READINGS_SCHEMA, run_to_end, stream_source
from tidemark.streaming.late_windows import late_windows_stream, read_late_windows


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def in_parts(spark, folder, name, schema, parts=4):
    """The table as a stream that brings its rows in order, a part at a time."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet")
    order, path = rows.columns[0], tempfile.mkdtemp(prefix="parts-")
    edges = rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    part = sum((F.when(F.col(order) > e, 1).otherwise(0) for e in edges), F.lit(0))
    for i in range(parts):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(path)
    return stream_source(spark, path, schema, max_files_per_trigger=1)


def counted(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("parts", [2, 5])
def test_late_windows_equal_sql(spark, small, parts):
    out = tempfile.mkdtemp(prefix="late-")
    readings = in_parts(spark, small, "sensor_readings", READINGS_SCHEMA, parts)
    run_to_end(late_windows_stream(readings, output=f"{out}/fired", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    found = read_late_windows(spark, f"{out}/fired")
    assert found.select("kind").distinct().count() == 3
    assert_same(found, small, (STREAM_SQL / "late_sensor_windows.sql").read_text())
