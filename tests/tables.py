"""Small hand-made tables written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime
import tempfile

SCHEMAS = {
    "behavior_lines": "line_id long, value string",
    "key_lines": "line_id long, value string",
    "word_lines": "line_id long, value string",
    "url_visits": "visit_id long, user_id string, url string, ts timestamp, proc_ts timestamp",
    "url_rules": "rule_id long, url string, ts timestamp",
    "spend_log": "spend_id long, user_id string, amount long, proc_ts timestamp",
    "login_log": "login_id long, user_id string, event_type string, ts timestamp",
    "order_log": "event_id long, order_id string, event_type string, ts timestamp",
    "payment_log": "payment_id long, order_id string, channel string, amount long, ts timestamp",
    "sensor_readings": "reading_id long, sensor_id string, value int, ts timestamp, marker timestamp",
    "kv_updates": "update_id long, k string, v int, ts timestamp",
}

# A fixed base instant keeps the made-up times away from the epoch.
BASE = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return BASE + datetime.timedelta(seconds=seconds)


def folder_with(spark, **tables) -> str:
    """Write each ``name=[rows]`` as ``<folder>/<name>.parquet``."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
