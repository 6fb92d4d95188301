"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "behavior_lines", "key_lines", "word_lines", "url_visits", "url_rules", "spend_log",
    "login_log", "order_log", "payment_log", "sensor_readings", "kv_updates",
]
ROOT = Path(__file__).resolve().parents[1]
PLAN_SQL = ROOT / "tidemark" / "plans" / "sql"
STREAM_SQL = ROOT / "tidemark" / "streaming" / "sql"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if (Path(folder) / f"{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return [tuple(norm(x) for x in r) for r in rows], cols


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    got = spark_rows(df)
    want, cols = duck_rows(folder, sql)
    assert list(df.columns) == cols
    cg, cw = Counter(got), Counter(want)
    assert cg == cw, f"only spark: {list((cg - cw).items())[:3]} only duckdb: {list((cw - cg).items())[:3]}"
