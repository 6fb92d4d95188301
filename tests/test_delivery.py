"""Redistribution, sources and sinks."""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.tables import at, folder_with
from tidemark.plans import delivery, ingest, lateness
from tidemark.operators.rowfn import map_with_resource
from tidemark.sinks.files import write_split
from tidemark.sinks.kv import hash_upsert
from tidemark.sources.partitioned import read_partitioned


def test_round_robin_is_balanced_under_skew(spark):
    lines = [(i, "4417203" if i % 3 else f"line {i}") for i in range(1003)]
    folder = folder_with(spark, behavior_lines=lines)
    out = ingest.rebalance_rows(spark, folder, tasks=8)
    counts = sorted(r[1] for r in out.groupBy("task").count().collect())
    assert counts[0] >= 1003 // 8 and counts[-1] <= 1003 // 8 + 1 and len(counts) == 8
    assert sorted((r.line_id, r.value) for r in out.collect()) == lines
    held = out.select("task", F.spark_partition_id().alias("p")).where(F.col("task") != F.col("p")).count()
    assert held == 0


def test_random_spread_is_repeatable(spark):
    folder = folder_with(spark, behavior_lines=[(i, "x") for i in range(500)])
    a = {r.line_id: r.task for r in ingest.rebalance_rows(spark, folder, mode="random").collect()}
    b = {r.line_id: r.task for r in ingest.rebalance_rows(spark, folder, mode="random").collect()}
    assert a == b and set(a.values()) == set(range(8))


def test_broadcast_copy_gives_every_target_all_rules(spark):
    folder = folder_with(spark, url_rules=[(1, "/a", at(1)), (2, "", at(1)), (3, "/A", at(2))])
    out = ingest.broadcast_copy(spark, folder)
    got = sorted((r.target, r.rule_id) for r in out.collect())
    assert got == [(t, r) for t in range(4) for r in (1, 2, 3)]


def test_partitioned_source_hooks_run_once_per_partition(spark):
    marks = tempfile.mkdtemp(prefix="hooks-")
    folder = folder_with(spark, key_lines=[(i, f"gate-{i % 3} {i}") for i in range(101)] + [(500, ""), (501, "  ")])

    def open_hook(index):
        open(os.path.join(marks, f"open-{index}-{uuid.uuid4().hex}"), "w").close()
        return index

    def close_hook(index):
        open(os.path.join(marks, f"close-{index}-{uuid.uuid4().hex}"), "w").close()

    for p in (1, 3, 4):
        df = read_partitioned(spark, f"{folder}/key_lines.parquet", p, open_hook, close_hook)
        rows = df.collect()
        assert sorted((r.line_id, r.value) for r in rows) == sorted(
            [(i, f"gate-{i % 3} {i}") for i in range(101)] + [(500, ""), (501, "  ")]
        )
        assert {r.partition for r in rows} <= set(range(p))
    names = os.listdir(marks)
    opens = [n for n in names if n.startswith("open-")]
    closes = [n for n in names if n.startswith("close-")]
    assert len(opens) == len(closes) == 1 + 3 + 4


class FileHash:
    """A made-up key-value client for the test: appends HSET calls to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a")

    def hset(self, name, mapping):
        self.handle.write(json.dumps({"hash": name, "fields": mapping}) + "\n")

    def close(self):
        self.handle.close()


def test_hash_upsert_through_client(spark):
    store = tempfile.mkdtemp(prefix="hash-")
    updates = spark.createDataFrame(
        [(1, "cfg", 1), (2, "cfg", 2), (3, "k", None), (4, "k2", -7), (5, "cfg", None)],
        "update_id long, k string, v int",
    )
    for _ in range(2):
        hash_upsert(updates, hash_name="kv", client_factory=lambda: FileHash(store), batch_size=1)
    state = {}
    for name in sorted(os.listdir(store)):
        with open(os.path.join(store, name)) as f:
            for line in f:
                call = json.loads(line)
                assert call["hash"] == "kv"
                state.update(call["fields"])
    assert state == {"cfg": "2", "k2": "-7"}


def test_split_and_labelled_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="split-")
    readings = lateness.split_late_readings(spark, sf001)
    folders = write_split(readings, status="status", path=f"{out}/routed")
    main = spark.read.parquet(folders["main"]).count()
    late = spark.read.parquet(folders["late"]).count()
    assert main + late == readings.count() and late > 0
    labelled = delivery.labelled_output(spark, sf001)
    assert labelled.where(F.col("label") != "spend").count() == 0
    assert labelled.count() == spark.read.parquet(f"{sf001}/spend_log.parquet").count()


def test_ingest_quarantine_covers_every_line(spark, sf001):
    out = ingest.behavior_csv_ingest(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/behavior_lines.parquet")
    assert out.count() == lines.count() == out.select("line_id").distinct().count()


def test_teardown_runs_after_a_failed_task(spark):
    marks = tempfile.mkdtemp(prefix="teardown-")

    def fail(batch, mark, task):
        raise ValueError("made up for the test")

    def mark(name):
        open(os.path.join(marks, f"{name}-{uuid.uuid4().hex}"), "w").close()

    rows = map_with_resource(
        spark.range(10).repartition(1), fail, schema="id long", setup=lambda task: mark("open"), teardown=lambda _: mark("close")
    )
    with pytest.raises(Exception, match="made up for the test"):
        rows.collect()
    names = [n.split("-")[0] for n in os.listdir(marks)]
    assert names.count("open") == names.count("close") > 0
