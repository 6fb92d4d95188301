"""User-function surface: merged streams, processing-time stamps, table
functions, accumulators, window functions and co-processing of two keyed
inputs.

Each helper wraps the Spark extension point a user would reach for and adds
only what keeps it distributed: accumulators merge partial states (one per
task and key) instead of collecting a key's rows, window functions see one
window of one key at a time, and co-processing sees one key of both inputs.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import window_of

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_ROWS = 10_000  # rows that a task hands back at once


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-typed frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def stamp_processing_time(df: DataFrame, name: str = "proc_ts", clock: Column | None = None) -> DataFrame:
    """Append the processing time: ``current_timestamp()`` (one value per
    query or micro-batch) unless a recorded ``clock`` column is given for
    replays."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def table_function(df: DataFrame, function: Any, args: list[str], keep: list[str], name: str = "table_fn") -> DataFrame:
    """Apply a Python user-defined table function (``@udtf`` class) to every
    row and join its zero or more output rows laterally to ``keep``."""
    spark = df.sparkSession
    spark.udtf.register(name, function)
    view = f"__{name}_input_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    arg_list = ", ".join(f"t.`{a}`" for a in args)
    keep_list = ", ".join(f"t.`{k}`" for k in keep)
    return spark.sql(f"SELECT {keep_list}, f.* FROM {view} t, LATERAL {name}({arg_list}) f")


@dataclass(frozen=True)
class Accumulator:
    """A user-defined aggregate: ``zero() -> state``, ``add(state, rows)``
    folds a pandas batch of one key into the state, ``merge(a, b)`` combines
    two states (it must be associative) and ``result(state)`` gives the
    output row as a dict.  States must be JSON-serialisable."""

    zero: Callable[[], Any]
    add: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], dict]


def accumulate(df: DataFrame, keys: list[str], acc: Accumulator, schema: str) -> DataFrame:
    """Aggregate ``df`` per ``keys`` with a user accumulator.

    Each task folds its rows into one partial state per key
    (``mapInPandas``); the partial states, at most one per task and key, are
    then merged per key (``applyInPandas``).  No task ever holds a key's
    rows, so a hot key costs one small state per task."""
    key_types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                states[key] = acc.add(states.get(key, acc.zero()), rows)
        out = [(*k, json.dumps(s)) for k, s in states.items()]
        yield pd.DataFrame(out, columns=[*keys, "__state"])

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        state = reduce(acc.merge, (json.loads(s) for s in rows["__state"]), acc.zero())
        head = {k: rows[k].iloc[0] for k in keys}
        return pd.DataFrame([{**head, **acc.result(state)}])

    partials = df.mapInPandas(partial, schema=f"{key_types}, __state string")
    return partials.groupBy(*keys).applyInPandas(final, schema=schema)


def _over_keys(df: DataFrame, n: int, fn: Callable[[tuple, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``fn(key, rows)`` over the rows of each key, the first ``n``
    columns, in the order of the remaining ones that ``df`` is sorted by.

    A task reads its rows as one sorted stream and cuts it where the key
    changes, so a key costs no more than its rows and is never held whole
    here."""
    kinds = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        groups = groupby(rows, key=lambda row: row[:n])
        results = (result for key, group in groups for result in fn(key, (row[n:] for row in group)))
        while some := list(islice(results, OUTPUT_ROWS)):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*some), kinds.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    return df.mapInArrow(run, schema=schema)


def window_apply(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: str,
    fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    slide: str | None = None,
) -> DataFrame:
    """Run ``fn`` over all rows of each key and window.

    ``fn`` takes the rows as tuples of the columns other than ``keys`` and
    ``ts`` and returns rows of ``schema``, which follow the keys,
    ``window_start`` and ``window_end`` in the result."""
    w = window_of(ts, size, slide)
    values = [c for c in df.columns if c not in (*keys, ts)]
    # Times travel as whole microseconds, which Python reads faster.
    bounds = [F.unix_micros(F.col(f"__w.{edge}")).alias(f"__{edge}") for edge in ("start", "end")]
    framed = df.withColumn("__w", w).select(*keys, *bounds, *values)
    whole = [*keys, "__start", "__end"]
    key_types = ", ".join(f"`{k}` {framed.schema[k].dataType.simpleString()}" for k in whole)
    ordered = framed.repartition(*whole).sortWithinPartitions(*whole)
    found = _over_keys(ordered, len(whole), lambda key, rows: ((*key, *out) for out in fn(rows)), f"{key_types}, {schema}")
    window = [F.timestamp_micros(f"__{edge}").alias(f"window_{edge}") for edge in ("start", "end")]
    return found.select(*keys, *window, *found.columns[len(whole) :])


def co_process(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fn: Callable[[Any, list[tuple], list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``fn(key, left_rows, right_rows)`` per key over two differently
    typed inputs that share the key.

    Rows are tuples of the columns other than the key; ``fn`` returns rows of
    ``schema``."""
    sides = []
    for side, df in enumerate((left, right)):
        values = [F.col(c).alias(f"__{side}_{i}") for i, c in enumerate(c for c in df.columns if c != key)]
        sides.append(df.select(key, F.lit(side).alias("__side"), *values))
    n_left = len(left.columns) - 1
    ordered = sides[0].unionByName(sides[1], allowMissingColumns=True).repartition(key).sortWithinPartitions(key, "__side")

    def both(name: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        held: tuple[list, list] = ([], [])
        for side, *values in rows:
            held[side].append(tuple(values[n_left:] if side else values[:n_left]))
        return fn(name[0], *held)

    return _over_keys(ordered, 1, both, schema)
