"""Stream-correlation joins expressed as Spark joins.

* ``interval_join``: equi-join plus a time range.  The key is extended with
  a time bucket so a very active key is spread over many partitions
  instead of one.
* ``filter_by_rule_in_force``: keep rows matching the control rule in force
  at their time (an as-of join).  A rule table of checked size is broadcast
  as ``[from, to)`` ranges; a larger one is merged with the rows into one
  ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, running

# Rule tables up to this many bytes are broadcast; larger ones take the scan.
BROADCAST_RULES_BYTES = 64 << 20
RULE_BYTES = 64  # of a broadcast rule besides its value


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts +
    upper`` (both ends inclusive).

    Right rows are bucketed by ``right_ts``; each left row is replicated to
    the buckets its range touches.  With the default bucket, the range width,
    a left row meets at most two buckets.  Column names of the two sides
    must not clash except for ``key``.
    """
    width = bucket_ms or max(1, upper_ms - lower_ms)
    r = right.withColumn("__b", F.floor(F.unix_millis(right_ts) / width))
    lo = F.floor((F.unix_millis(left_ts) + lower_ms) / width)
    hi = F.floor((F.unix_millis(left_ts) + upper_ms) / width)
    l = left.withColumn("__b", F.explode(F.sequence(lo, hi)))
    cond = (
        (l[key] == r[key])
        & (l["__b"] == r["__b"])
        & (r[right_ts] >= l[left_ts] + F.expr(f"INTERVAL {lower_ms / 1000:.3f} SECOND"))
        & (r[right_ts] <= l[left_ts] + F.expr(f"INTERVAL {upper_ms / 1000:.3f} SECOND"))
    )
    return l.join(r, cond, "inner").drop(l["__b"]).drop(r["__b"]).drop(r[key])


def rule_ranges(rules: DataFrame, *, ts: str, rule_id: str, value: str) -> DataFrame:
    """Validity ranges ``[valid_from, valid_to)`` of rules ordered by
    (ts, rule_id); the last range is open (null ``valid_to``).  A rule
    followed by another at the same ts has an empty range and is dropped.

    One window over the whole rule table: callers bound its size first.
    """
    w = Window.orderBy(ts, rule_id)
    ranged = rules.select(
        F.col(rule_id).cast("long").alias("rule_id"),
        F.col(value).alias("rule_value"),
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
    )
    return ranged.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def filter_by_rule_in_force(
    rows: DataFrame,
    rules: DataFrame,
    *,
    row_ts: str,
    row_value: str,
    rule_ts: str,
    rule_id: str,
    rule_value: str,
    initial: str,
    broadcast_bytes: int = BROADCAST_RULES_BYTES,
) -> DataFrame:
    """Keep the rows whose ``row_value`` equals the value of the rule in force
    at ``row_ts`` (the rule with the largest (ts, rule_id) among those with
    ``ts <= row_ts``; before any rule the value is ``initial``), and append
    that rule's ``rule_id`` (null before the first rule).  Null values never
    match.

    A rule table of at most ``broadcast_bytes`` is turned into validity
    ranges, split by day and broadcast; the join is then a hash join on
    (value, day) with a range check, and the rows are not shuffled.  Larger
    rule tables use an ordered scan over rows and rules together.
    """
    text = F.coalesce(F.sum(F.octet_length(rule_value)), F.lit(0))
    n_rules, value_bytes = rules.agg(F.count("*"), text).first()
    if value_bytes + RULE_BYTES * n_rules > broadcast_bytes:
        return _filter_by_scan(rows, rules, row_ts=row_ts, row_value=row_value, rule_ts=rule_ts,
                               rule_id=rule_id, rule_value=rule_value, initial=initial)
    if n_rules == 0:
        return rows.where(F.col(row_value) == F.lit(initial)).withColumn("rule_id", F.lit(None).cast("long"))

    ranges = rule_ranges(rules, ts=rule_ts, rule_id=rule_id, value=rule_value)
    bounds = rules.agg(F.min(rule_ts).alias("first"), F.max(rule_ts).alias("last")).first()
    first_ts, last_ts = bounds["first"], bounds["last"]
    day = 86_400_000_000
    before_first, from_last = -1, -2

    initial_range = ranges.sparkSession.createDataFrame(
        [(None, initial, None, first_ts, before_first)],
        "rule_id long, rule_value string, valid_from timestamp, valid_to timestamp, __b long",
    )
    open_range = ranges.where(F.col("valid_to").isNull()).withColumn("__b", F.lit(from_last).cast("long"))
    closed = ranges.where(F.col("valid_to").isNotNull()).withColumn(
        "__b",
        F.explode(
            F.sequence(
                F.floor(F.unix_micros("valid_from") / day).cast("long"),
                F.floor((F.unix_micros("valid_to") - 1) / day).cast("long"),
            )
        ),
    )
    table = F.broadcast(initial_range.unionByName(open_range).unionByName(closed))

    t = F.col(row_ts)
    row_bucket = (
        F.when(t < F.lit(first_ts), F.lit(before_first))
        .when(t >= F.lit(last_ts), F.lit(from_last))
        .otherwise(F.floor(F.unix_micros(row_ts) / day))
        .cast("long")
    )
    keyed = rows.withColumn("__rb", row_bucket)
    cond = (
        (keyed[row_value] == table["rule_value"])
        & (keyed["__rb"] == table["__b"])
        & (table["valid_from"].isNull() | (t >= table["valid_from"]))
        & (table["valid_to"].isNull() | (t < table["valid_to"]))
    )
    return keyed.join(table, cond, "inner").select(*[keyed[c] for c in rows.columns], table["rule_id"])


def _filter_by_scan(
    rows: DataFrame,
    rules: DataFrame,
    *,
    row_ts: str,
    row_value: str,
    rule_ts: str,
    rule_id: str,
    rule_value: str,
    initial: str,
) -> DataFrame:
    """Rule lookup for rule tables of any size: rules and rows are merged
    into one order (rules first at equal times) and the latest rule is
    carried forward by a running maximum over (ts, rule_id)."""
    row_cols = rows.columns
    rule_type = "struct<ts:timestamp,id:long,value:string>"
    row_type = rows.select(F.struct(*row_cols)).schema[0].dataType
    tagged_rows = rows.select(
        F.col(row_ts).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(rule_type).alias("__rule"),
        F.struct(*[F.col(c) for c in row_cols]).alias("__row"),
    )
    tagged_rules = rules.select(
        F.col(rule_ts).alias("__t"),
        F.lit(0).alias("__kind"),
        F.struct(
            F.col(rule_ts).alias("ts"),
            F.col(rule_id).cast("long").alias("id"),
            F.col(rule_value).cast("string").alias("value"),
        ).alias("__rule"),
        F.lit(None).cast(row_type).alias("__row"),
    )
    merged = tagged_rows.unionByName(tagged_rules).withColumn(
        "__id", F.coalesce(F.col("__rule.id"), F.xxhash64("__row"))
    )
    scanned = running(
        merged, keys=[], order=["__t", "__kind", "__id"], aggs=[Running("__latest", "max", F.col("__rule"))]
    )
    watched = F.coalesce(F.col("__latest.value"), F.lit(initial))
    return scanned.where((F.col("__kind") == 1) & (F.col(f"__row.{row_value}") == watched)).select(
        "__row.*", F.col("__latest.id").alias("rule_id")
    )
