"""Watermarks replayed in arrival order, and the late-data decisions built
on them.

The watermark a row meets is a function of the rows that arrived before it:
the largest event time seen so far minus the tolerated disorder (or the
largest producer marker seen so far).  Replaying it from an explicit
arrival column makes every decision exact and repeatable; it is a global
exclusive running maximum, computed with the two-level scan so no task
holds the whole order.

Conventions: a row is late when ``ts < watermark`` (equal is on time); a
window ``[start, end)`` has fired once ``watermark >= end - 1 ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, running


def millis(ms: int) -> Column:
    """A day-time interval of ``ms`` milliseconds."""
    return F.expr(f"INTERVAL {ms / 1000:.3f} SECOND")


def one_ms() -> Column:
    return millis(1)


def with_replay_watermark(
    df: DataFrame, *, seq: str, ts: str, delay_ms: int, name: str = "watermark", keys: list[str] | None = None
) -> DataFrame:
    """Add the bounded-disorder watermark: the largest ``ts`` among rows with
    smaller ``seq`` minus ``delay_ms`` minus 1 ms (null for the first row)."""
    out = running(df, keys=keys or [], order=[seq], aggs=[Running("__max_ts", "max", F.col(ts), exclusive=True)])
    return out.withColumn(name, F.col("__max_ts") - millis(delay_ms + 1)).drop("__max_ts")


def with_marker_watermark(df: DataFrame, *, seq: str, marker: str, name: str = "watermark") -> DataFrame:
    """Add the producer-declared watermark: the largest non-null ``marker``
    among rows with smaller ``seq``; a marker never lowers it and a row's
    own marker applies only to later rows."""
    out = running(df, keys=[], order=[seq], aggs=[Running(name, "max", F.col(marker), exclusive=True)])
    return out


def is_late(ts: str, watermark: str = "watermark") -> Column:
    """``ts < watermark``; false while there is no watermark."""
    return F.coalesce(F.col(ts) < F.col(watermark), F.lit(False))


def window_closed(window_end: Column, watermark: str = "watermark") -> Column:
    """Whether a window had fired when the row arrived: ``end - 1 ms <= wm``."""
    return F.coalesce(window_end - one_ms() <= F.col(watermark), F.lit(False))
