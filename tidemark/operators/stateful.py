"""Sequential per-key logic (timers, state machines) that column expressions
cannot state.

The input is first cut into *segments*: runs of a key's rows between pauses
long enough to reset the state (see ``tidemark.operators.scan.segments``).
Segments are independent, so they are processed in parallel with
``applyInPandas``: each call sees one segment's rows, sorted, as one Arrow
batch, and a hot key is spread over as many tasks as it has pauses.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def per_segment(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` on each group of ``keys`` with its rows sorted by ``order``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema=schema)


def rising_alerts(pdf: pd.DataFrame, hold_us: int) -> pd.DataFrame:
    """Deadlines of one segment of readings (sorted by time, then id).

    Columns in: ``sensor_id``, ``ts_us``, ``value``, ``reading_id``,
    ``prev_value`` (the value before the segment, null for a sensor's first
    reading) and optionally ``next_us`` (time of the reading after the
    segment, null at the end of input).  A rise with nothing pending starts a
    deadline ``hold_us`` later; a fall cancels it; a deadline at or before a
    reading's time fires before that reading is handled.  A deadline still
    pending at the segment's end fires unless the next reading comes before
    it (segments end where that reading falls and cancels it).
    """
    first_prev = pdf["prev_value"].iloc[0]
    prev = pdf["value"].iloc[0] if pd.isna(first_prev) else first_prev
    pending = started = None
    fired_at, started_by = [], []
    for ts, value, rid in zip(pdf["ts_us"].tolist(), pdf["value"].tolist(), pdf["reading_id"].tolist()):
        if pending is not None and pending <= ts:
            fired_at.append(pending)
            started_by.append(started)
            pending = None
        if value > prev and pending is None:
            pending, started = ts + hold_us, rid
        elif value < prev and pending is not None:
            pending = None
        prev = value
    next_us = pdf["next_us"].iloc[-1] if "next_us" in pdf.columns else None
    if pending is not None and (pd.isna(next_us) or pending <= next_us):
        fired_at.append(pending)
        started_by.append(started)
    return pd.DataFrame(
        {"sensor_id": pdf["sensor_id"].iloc[0], "alert_us": fired_at, "started_by": started_by},
        columns=["sensor_id", "alert_us", "started_by"],
    ).astype({"alert_us": "int64", "started_by": "int64"})


def _following_windows(ts: np.ndarray, length_us: int) -> np.ndarray:
    """For each reading, the one that opens the next window if this one opens
    a window; past the end if none does."""
    return np.searchsorted(ts, ts + length_us)


def _window_passage(rows: pd.DataFrame, length_us: int) -> pd.DataFrame:
    """How a block of one sensor's readings passes an open window on: for each
    reading that can open the block's first window, the start of its last."""
    ts = np.sort(rows["ts_us"].to_numpy())
    following = _following_windows(ts, length_us)
    last = np.where(following < len(ts), following, np.arange(len(ts)))
    while (last != last[last]).any():  # each round follows twice as many windows
        last = last[last]
    first = ts[: following[0] + 1]
    block = rows[["sensor_id", "block"]].head(1).copy()
    return block.assign(first=[first.tolist()], last=[ts[last[: len(first)]].tolist()])


def _open_on_entry(blocks: pd.DataFrame, length_us: int) -> pd.DataFrame:
    """The start of the window that is open when each block of a sensor
    begins, null for none."""
    blocks = blocks.sort_values("block")
    opened, found = None, []
    for first, last in zip(blocks["first"], blocks["last"]):
        found.append(opened)
        place = 0 if opened is None else int(np.searchsorted(first, opened + length_us))
        opened = opened if place == len(first) else int(last[place])
    return blocks[["sensor_id", "block"]].assign(open_us=pd.array(found, "Int64"))


def _block_windows(rows: pd.DataFrame, entry: pd.DataFrame, length_us: int) -> pd.DataFrame:
    """Sum and number of a block's readings in each window."""
    rows = rows.sort_values("ts_us")
    ts, values = rows["ts_us"].to_numpy(), rows["value"].to_numpy().astype(np.int64)
    opened = entry["open_us"].iloc[0] if len(entry) else None
    starts, edges = ([], []) if pd.isna(opened) else ([int(opened)], [0])
    following = _following_windows(ts, length_us)
    at = 0 if pd.isna(opened) else int(np.searchsorted(ts, opened + length_us))
    if at == 0:
        starts, edges = [], []
    while at < len(ts):
        starts.append(int(ts[at]))
        edges.append(at)
        at = int(following[at])
    counts = np.diff([*edges, len(ts)])
    sums = np.add.reduceat(values, edges)
    return pd.DataFrame({"sensor_id": rows["sensor_id"].iloc[0], "start_us": starts, "total": sums, "n": counts})


def anchored_windows(readings: DataFrame, length_us: int) -> DataFrame:
    """``sensor_id``, ``start_us``, ``total`` and ``n`` of the windows that a
    sensor's first reading outside a window opens.

    ``readings`` holds ``sensor_id``, ``ts_us``, ``value`` and ``block``, which
    rises with time, or is null for a sensor that is taken whole.  Where a window begins depends on all windows before it,
    so each block of a cut sensor is first reduced to what it makes of a window open on entry.
    These few numbers are followed from block to block, and then all blocks are
    counted at once; a sensor that never pauses is spread like any other."""
    blocks = readings.groupBy("sensor_id", "block")
    passages = readings.where("block is not null").groupBy("sensor_id", "block").applyInPandas(
        lambda rows: _window_passage(rows, length_us), "sensor_id string, block long, first array<long>, last array<long>"
    )
    entries = passages.groupBy("sensor_id").applyInPandas(
        lambda rows: _open_on_entry(rows, length_us), "sensor_id string, block long, open_us long"
    )
    parts = blocks.cogroup(entries.groupBy("sensor_id", "block")).applyInPandas(
        lambda rows, entry: _block_windows(rows, entry, length_us), "sensor_id string, start_us long, total long, n long"
    )
    return parts.groupBy("sensor_id", "start_us").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
