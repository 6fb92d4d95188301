"""Running aggregates over an explicit order, without one-task windows.

A running result in arrival order (a watermark, a cumulative sum, a row's
position within its key) is a prefix scan.  Written as one
``Window.partitionBy(key).orderBy(seq)`` it puts a whole key (or, with no
key, the whole table) into a single task, which fails for a hot key that
holds a third of the data.  This module computes the same result in two
levels:

1. Rows are cut into *order buckets*: contiguous ranges of the first order
   column, cut at its quantiles so a bucket holds about ``rows_per_bucket``
   rows in total.  Every (key, bucket) group is therefore bounded no matter
   how skewed the key is.
2. Each (key, bucket) is reduced to one row of partial aggregates (a
   map-side-combined ``groupBy``); an exclusive prefix over those small rows,
   per key and ordered by bucket, gives the carry into every bucket.
3. The carry is joined back on (key, bucket) and a window partitioned by
   (key, bucket) finishes the scan; the join's hash partitioning is reused
   by the window, so the large input shuffles once.

Only the bucket table (one row per non-empty key and bucket) is windowed
per key; with no key it has one row per bucket, a few per million input
rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidemark.session import default_parallelism

DEFAULT_ROWS_PER_BUCKET = 1 << 20
SEGMENTS = 64

_KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``sum``, ``count`` (non-null values), ``max``, ``min`` or
    ``last`` (value of the previous row; only meaningful with
    ``exclusive=True``).  ``exclusive`` leaves the current row out, giving
    the aggregate over rows strictly before it.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")


def _numeric(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("long")


def order_buckets(
    df: DataFrame, by: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, at_least: int | None = None
) -> Column:
    """A bucket number that rises with ``by``.

    The range of ``by`` is cut at quantiles into up to ``SEGMENTS`` segments of
    about equally many rows, and each segment into equal ranges, so that a
    bucket holds about ``rows_per_bucket`` rows (the memory bound of one window
    task).  A stray value far from the others widens only its own segment.
    There are ``at_least`` so many buckets, by default two per core so small
    inputs still scan in parallel.  Rows that share a value share a bucket.  Runs one small
    aggregate job over one column.
    """
    num = _numeric(df, by)
    shares = [i / SEGMENTS for i in range(1, SEGMENTS)]
    cuts = F.percentile_approx(num, shares, 20 * SEGMENTS)
    lo, hi, n, cuts = df.agg(F.min(num), F.max(num), F.count(num), cuts).first()
    if not n:
        return F.lit(0).cast("long")
    buckets = max(1, math.ceil(n / rows_per_bucket), min(n, at_least or 2 * default_parallelism(df.sparkSession)))
    step = max(1, SEGMENTS // buckets)
    edges = [*sorted({lo, *cuts[step - 1 :: step]}), hi + 1]
    parts = math.ceil(buckets / SEGMENTS)
    widths = [max(1, math.ceil((b - a) / parts)) for a, b in zip(edges, edges[1:])]

    def segment(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        return F.when(num < edges[middle], segment(first, middle - 1)).otherwise(segment(middle, last))

    at = segment(0, len(widths) - 1)
    if parts == 1:
        return F.when(num.isNotNull(), at.cast("long"))
    start, width = (F.get(F.lit(values).cast("array<bigint>"), at) for values in (edges[:-1], widths))
    return at * F.lit(parts).cast("long") + F.call_function("div", num - start, width)


def crowded(df: DataFrame, key: str, more_than: int, groups: int = 1024) -> Column:
    """Whether a row's ``key`` may have over ``more_than`` rows.

    Keys are dealt into ``groups`` by their hash, and a group is crowded if one
    of its keys is.  So what is held of the keys stays as small however many
    there are.  Runs one small aggregate job over one column."""
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    found = df.groupBy(key).count().where(F.col("count") > more_than).select(group.alias("group")).distinct().collect()
    return group.isin([row["group"] for row in found])


def running(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    aggs: list[Running],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Column | None = None,
) -> DataFrame:
    """Append the running aggregates ``aggs`` to every row of ``df``.

    Rows are scanned per ``keys`` (none means one global order) in ``order``;
    the first order column also defines the buckets, so it must be the
    leading sort key (a long or a timestamp).  ``order`` must make rows
    unique within a key for the result to be deterministic.  Chained scans
    over the same rows pass the ``buckets`` of the first one (from
    ``order_buckets``) so the bucket bounds are computed once, on the input,
    instead of re-running earlier scans to measure them.
    """
    bucket = "__bucket"
    vals = [f"__v{i}" for i in range(len(aggs))]
    chosen = buckets if buckets is not None else order_buckets(df, order[0], rows_per_bucket)
    base = df.withColumn(bucket, chosen)
    base = base.withColumns({v: a.expr for v, a in zip(vals, aggs)})
    order_struct = F.struct(*[F.col(c) for c in order])

    # Level 1: one row of partials per (key, bucket).
    partial_exprs = []
    for v, a in zip(vals, aggs):
        c = F.col(v)
        if a.kind == "sum":
            partial_exprs.append(F.sum(c).alias(v))
        elif a.kind == "count":
            partial_exprs.append(F.count(c).alias(v))
        elif a.kind == "max":
            partial_exprs.append(F.max(c).alias(v))
        elif a.kind == "min":
            partial_exprs.append(F.min(c).alias(v))
        else:
            partial_exprs.append(F.max_by(c, order_struct).alias(v))
    parts = base.groupBy(*keys, bucket).agg(*partial_exprs)

    # Level 2: exclusive prefix of the partials, per key, over buckets.
    wb = Window.partitionBy(*keys).orderBy(bucket)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = []
    for v, a in zip(vals, aggs):
        c = F.col(v)
        if a.kind in ("sum", "count"):
            carry_exprs.append(F.sum(c).over(wb_before).alias(f"{v}_carry"))
        elif a.kind == "max":
            carry_exprs.append(F.max(c).over(wb_before).alias(f"{v}_carry"))
        elif a.kind == "min":
            carry_exprs.append(F.min(c).over(wb_before).alias(f"{v}_carry"))
        else:
            carry_exprs.append(F.lag(c, 1).over(wb).alias(f"{v}_carry"))
    # Renamed join keys keep the self-join unambiguous.
    renamed = {c: f"__key{i}" for i, c in enumerate([*keys, bucket])}
    carry = parts.select(*[F.col(c).alias(r) for c, r in renamed.items()], *carry_exprs)

    # Level 3: join the carry back and finish inside each (key, bucket).
    cond = None
    for c, r in renamed.items():
        term = base[c].eqNullSafe(carry[r])
        cond = term if cond is None else cond & term
    joined = base.join(carry, on=cond, how="inner").drop(*renamed.values())
    wr = Window.partitionBy(*keys, bucket).orderBy(*order)
    w_incl = wr.rowsBetween(Window.unboundedPreceding, 0)
    w_excl = wr.rowsBetween(Window.unboundedPreceding, -1)
    out = {}
    for v, a in zip(vals, aggs):
        c, carry_c = F.col(v), F.col(f"{v}_carry")
        w = w_excl if a.exclusive else w_incl
        if a.kind == "sum":
            local = F.sum(c).over(w)
            out[a.name] = F.when(local.isNull() & carry_c.isNull(), F.lit(None)).otherwise(
                F.coalesce(local, F.lit(0)) + F.coalesce(carry_c, F.lit(0))
            )
        elif a.kind == "count":
            out[a.name] = F.coalesce(F.count(c).over(w), F.lit(0)) + F.coalesce(carry_c, F.lit(0))
        elif a.kind == "max":
            out[a.name] = F.greatest(F.max(c).over(w), carry_c)
        elif a.kind == "min":
            out[a.name] = F.least(F.min(c).over(w), carry_c)
        elif a.exclusive:
            first_in_bucket = F.row_number().over(wr) == 1
            out[a.name] = F.when(first_in_bucket, carry_c).otherwise(F.lag(c, 1).over(wr))
        else:
            out[a.name] = c
    return joined.withColumns(out).drop(bucket, *vals, *[f"{v}_carry" for v in vals])


def with_position(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    name: str = "pos",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based position of each row within its key in ``order``.

    With a position, "the row k places before" is an equi-join on
    (key, position - k), which hash-partitions evenly however hot a key is.
    """
    return running(
        df, keys=keys, order=order, aggs=[Running(name, "count", F.lit(1))], rows_per_bucket=rows_per_bucket
    )


def segments(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    ts: str,
    gap_at_least: str | None = None,
    gap_over: str | None = None,
    name: str = "segment",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Number the runs of rows per key that are separated by a pause.

    A new segment starts at a key's first row and wherever the time since
    the previous row is at least ``gap_at_least`` (or more than
    ``gap_over``), given as interval strings such as '30 MINUTES'.  ``order``
    must start with ``ts``.  Sessions are segments with ``gap_over``; logic
    whose state a pause resets can run per (key, segment).  Adds ``prev_ts``.
    """
    if (gap_at_least is None) == (gap_over is None):
        raise ValueError("give exactly one of gap_at_least and gap_over")
    buckets = order_buckets(df, order[0], rows_per_bucket)
    with_prev = running(
        df,
        keys=keys,
        order=order,
        aggs=[Running("prev_ts", "max", F.col(ts), exclusive=True)],
        buckets=buckets,
    )
    if gap_at_least is not None:
        far = F.col(ts) >= F.col("prev_ts") + F.expr(f"INTERVAL {gap_at_least}")
    else:
        far = F.col(ts) > F.col("prev_ts") + F.expr(f"INTERVAL {gap_over}")
    starts = F.col("prev_ts").isNull() | far
    return running(
        with_prev,
        keys=keys,
        order=order,
        aggs=[Running(name, "sum", F.when(starts, 1).otherwise(0).cast("long"))],
        buckets=buckets,
    )


def reset_chunks(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    ts: str,
    gap_at_least: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_BUCKET,
    carry: list[Running] | None = None,
    reset_also: Column | None = None,
    next_ts: bool = False,
    name: str = "chunk",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Cut each key's rows into chunks of about ``rows_per_chunk`` rows that
    start at *reset points*: a key's first row, a row at least
    ``gap_at_least`` after the previous one, or a row where ``reset_also``
    (which may use the ``carry`` columns) holds.

    Sequential per-key logic whose state is known at such points can then
    run per (key, chunk) in parallel, each chunk starting from a known
    state; a hot key becomes many chunks.  ``carry`` adds running aggregates
    of the first scan (for example the previous row's value); ``next_ts``
    adds ``next_ts`` (the time of the key's next row, from a scan in reverse
    order) so a chunk can settle what its successor's first row decides.
    Adds ``prev_ts``, ``pos`` and ``name``.
    """
    buckets = order_buckets(df, order[0], rows_per_bucket)
    first = running(
        df,
        keys=keys,
        order=order,
        aggs=[
            Running("prev_ts", "max", F.col(ts), exclusive=True),
            Running("pos", "count", F.lit(1)),
            *(carry or []),
        ],
        buckets=buckets,
    )
    if next_ts:
        reverse = first.withColumns({f"__rev{i}": -_numeric(first, c) for i, c in enumerate(order)})
        first = running(
            reverse,
            keys=keys,
            order=[f"__rev{i}" for i in range(len(order))],
            aggs=[Running("next_ts", "last", F.col(ts), exclusive=True)],
            buckets=-buckets,
        ).drop(*[f"__rev{i}" for i in range(len(order))])
    starts = F.col("prev_ts").isNull() | (F.col(ts) >= F.col("prev_ts") + F.expr(f"INTERVAL {gap_at_least}"))
    if reset_also is not None:
        starts = starts | F.coalesce(reset_also, F.lit(False))
    second = running(
        first,
        keys=keys,
        order=order,
        aggs=[Running("__reset_pos", "max", F.when(starts, F.col("pos")))],
        buckets=buckets,
    )
    return second.withColumn(name, F.floor((F.col("__reset_pos") - 1) / F.lit(rows_per_chunk)).cast("long")).drop(
        "__reset_pos"
    )
