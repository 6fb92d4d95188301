"""Event-time windows: tumbling, sliding (hopping), offset and session.

All windows are ``[start, end)`` and aligned to 1970-01-01 UTC plus an
optional offset.  Spark's ``window`` expands each row into the windows it
falls in (an ``Expand`` inside the scan stage), so counting per window is a
normal partial-then-final hash aggregation: a hot key is combined map-side
before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Microseconds per unit of the duration strings used for windows.
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """Microseconds of a duration such as '5 minutes' or '1.5 seconds'."""
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNIT_MICROS:
        raise ValueError(f"unsupported duration {text!r}")
    return round(float(m.group(1)) * _UNIT_MICROS[m.group(2)])


def window_of(ts: str | Column, size: str, slide: str | None = None, offset: str | None = None) -> Column:
    """The ``struct<start, end>`` window(s) of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if slide is None and offset is None:
        return F.window(col, size)
    return F.window(col, size, slide or size, offset or "0 seconds")


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None, offset: str | None = None) -> DataFrame:
    """One row per (row, window it falls in) with ``window_start`` and
    ``window_end`` columns."""
    w = window_of(ts, size, slide, offset)
    return df.withColumn("__w", w).withColumns(
        {"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}
    ).drop("__w")


def pane_of(ts: str, slide_us: int) -> Column:
    """Start of the slide-long pane that a timestamp falls in, in microseconds."""
    us = F.unix_micros(F.col(ts))
    return us - F.pmod(us, F.lit(slide_us))


def count_over_panes(panes: DataFrame, keys: list[str], size_us: int, slide_us: int, name: str) -> DataFrame:
    """Sliding counts from one row (``keys``, ``__pane``, ``__n``) for each
    key and non-empty pane.

    A window is found at the last of its panes that has rows, as the sum of
    the panes up to there.  Panes are sorted by key and time, so only they are
    shuffled, and the windows, of which there are many more, are never held."""
    k = size_us // slide_us
    w = Window.partitionBy(*keys).orderBy("__pane")
    pane, following = F.col("__pane"), F.lead("__pane").over(w)
    found = []
    for ahead in range(k):
        back = (k - 1 - ahead) * slide_us
        total = F.sum("__n").over(w.rangeBetween(-back, 0))
        is_last = F.coalesce(following > pane + ahead * slide_us, F.lit(True))
        found.append(F.when(is_last, F.struct((pane - back).alias("start"), total.alias("n"))))
    windows = panes.select(*keys, F.array(*found).alias("__found")).select(*keys, F.explode("__found").alias("__w"))
    return windows.where("__w is not null").select(
        *keys,
        F.timestamp_micros("__w.start").alias("window_start"),
        F.timestamp_micros(F.col("__w.start") + F.lit(size_us)).alias("window_end"),
        F.col("__w.n").alias(name),
    )


def sliding_count_by_panes(df: DataFrame, keys: list[str], ts: str, size_us: int, slide_us: int, name: str) -> DataFrame:
    """Rows per key and sliding window, counted through panes.

    When the slide divides the size, every window is a union of
    ``size / slide`` consecutive slide-long panes.  Rows are counted per
    (key, pane) first, a tumbling aggregation with no row expansion, so a hot
    key collapses to one row per pane before any shuffle.
    """
    panes = df.groupBy(*keys, pane_of(ts, slide_us).alias("__pane")).agg(F.count(F.lit(1)).alias("__n"))
    return count_over_panes(panes, keys, size_us, slide_us, name)


def window_count(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: str,
    slide: str | None = None,
    offset: str | None = None,
    name: str = "n",
    distinct: str | None = None,
) -> DataFrame:
    """Rows (or distinct values of ``distinct``) per key and window.

    Sliding windows whose slide divides the size are counted through panes
    (``sliding_count_by_panes``); other windows use Spark's ``window``."""
    if slide and not offset and not distinct:
        size_us, slide_us = duration_micros(size), duration_micros(slide)
        if size_us != slide_us and size_us % slide_us == 0:
            return sliding_count_by_panes(df, keys, ts, size_us, slide_us, name)
    w = window_of(ts, size, slide, offset)
    agg = F.count_distinct(F.col(distinct)) if distinct else F.count(F.lit(1))
    return (
        df.groupBy(*keys, w.alias("__w"))
        .agg(agg.alias(name))
        .select(*keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), name)
    )


def sessions(df: DataFrame, keys: list[str], order: list[str], ts: str, gap: str) -> DataFrame:
    """Number each key's sessions: a new session starts where the pause
    since the previous row exceeds ``gap``; rows exactly ``gap`` apart share
    one.  Adds ``session`` (and ``prev_ts``).

    Built on the two-level ordered scan rather than ``session_window``:
    Spark's session window merges a key's raw rows in one task, which a key
    holding a large share of the data cannot afford, while the scan spreads
    every key over bounded buckets and the session aggregates that follow
    are ordinary partial/final hash aggregations."""
    from tidemark.operators.scan import segments

    return segments(df, keys=keys, order=order, ts=ts, gap_over=gap.upper(), name="session")


def session_count(df: DataFrame, keys: list[str], order: list[str], ts: str, gap: str, name: str = "n") -> DataFrame:
    """Sessions per key with their bounds (first row, last row plus the gap)
    and row counts."""
    numbered = sessions(df, keys, order, ts, gap)
    return (
        numbered.groupBy(*keys, "session")
        .agg(F.min(ts).alias("session_start"), F.max(ts).alias("__last"), F.count(F.lit(1)).alias(name))
        .select(
            *keys, "session_start", (F.col("__last") + F.expr(f"INTERVAL {gap}")).alias("session_end"), name
        )
    )
