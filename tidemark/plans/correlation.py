"""Stream correlation: interval, history and window joins, control-rule
filtering, order/payment reconciliation and merged-stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import valid_behavior
from tidemark.operators.joins import filter_by_rule_in_force, interval_join
from tidemark.operators.lateness import millis
from tidemark.operators.scan import Running, order_buckets, running
from tidemark.plans.traffic import distinct_visits
from tidemark.session import materialize, table
from tidemark.sinks.files import deliver_split


def order_view_interval_join(
    spark: SparkSession, folder: str, before_ms: int = 600_000, after_ms: int = 300_000
) -> DataFrame:
    """Each purchase paired with the same user's page views from
    ``before_ms`` before to ``after_ms`` after it, both ends included."""
    lines = valid_behavior(table(spark, folder, "behavior_lines")).select("line_id", "user_id", "item_id", "behavior", "ts")
    buys = lines.where(F.col("behavior") == "buy").select(
        F.col("line_id").alias("buy_line_id"), "user_id", F.col("ts").alias("buy_ts")
    )
    views = lines.where(F.col("behavior") == "pv").select(
        F.col("line_id").alias("view_line_id"),
        "user_id",
        F.col("ts").alias("view_ts"),
        F.col("item_id").alias("view_item_id"),
    )
    pairs = interval_join(
        buys, views, key="user_id", left_ts="buy_ts", right_ts="view_ts", lower_ms=-before_ms, upper_ms=after_ms
    )
    return pairs.select("buy_line_id", "view_line_id", "user_id", "buy_ts", "view_ts", "view_item_id")


def order_payment_history_join(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of order events and payments sharing an order id, over the
    whole history of both tables (many-to-many)."""
    orders = table(spark, folder, "order_log").select("event_id", "order_id", "event_type")
    payments = table(spark, folder, "payment_log").select("payment_id", "order_id", "channel")
    return orders.join(payments, "order_id").select("event_id", "payment_id", "order_id", "event_type", "channel")


def order_payment_window_join(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Order creations and payments with the same order id in the same
    tumbling window."""
    creates = (
        table(spark, folder, "order_log")
        .where(F.col("event_type") == "create")
        .select("event_id", "order_id", F.col("ts").alias("order_ts"), F.window("ts", size).alias("w"))
    )
    payments = table(spark, folder, "payment_log").select(
        "payment_id", "order_id", F.col("ts").alias("payment_ts"), F.window("ts", size).alias("w")
    )
    return creates.join(payments, ["order_id", "w"]).select(
        "event_id",
        "payment_id",
        "order_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_ts",
        "payment_ts",
    )


def url_rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose URL equals the control rule in force at the visit's
    time (the empty string before the first rule)."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "url", "ts"))
    rules = table(spark, folder, "url_rules").select("rule_id", "url", "ts")
    return filter_by_rule_in_force(
        visits, rules, row_ts="ts", row_value="url", rule_ts="ts", rule_id="rule_id", rule_value="url", initial=""
    )


def visit_spend_union_progress(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Visits and spends merged in arrival order (proc_ts, spends first, id),
    each row with the combined watermark: the smaller of the two sources'
    watermarks (largest event time so far minus delay minus 1 ms) over the
    rows before it; null until both sources have had a row."""
    visits = table(spark, folder, "url_visits").select(
        F.lit("visit").alias("source"), F.lit(1).alias("src"), F.col("visit_id").alias("id"),
        F.col("ts").alias("event_ts"), "proc_ts",
    )
    spends = table(spark, folder, "spend_log").select(
        F.lit("spend").alias("source"), F.lit(0).alias("src"), F.col("spend_id").alias("id"),
        F.col("proc_ts").alias("event_ts"), "proc_ts",
    )
    merged = spends.unionByName(visits)
    scanned = running(
        merged,
        keys=[],
        order=["proc_ts", "src", "id"],
        aggs=[
            Running("visit_max", "max", F.when(F.col("src") == 1, F.col("event_ts")), exclusive=True),
            Running("spend_max", "max", F.when(F.col("src") == 0, F.col("event_ts")), exclusive=True),
        ],
    )
    both = F.col("visit_max").isNotNull() & F.col("spend_max").isNotNull()
    wm = F.when(both, F.least("visit_max", "spend_max") - millis(delay_ms + 1))
    return scanned.select("source", "id", "event_ts", wm.alias("watermark"))


def order_payment_reconcile(spark: SparkSession, folder: str, timeout_s: int = 5) -> DataFrame:
    """One-to-one matching of order creations and payments by order id.

    Per order id, both sides in order of (ts, orders first, id); at most one
    row waits.  A row matches the waiting row when that row is of the other
    side and at most ``timeout_s`` older; otherwise the waiting row is
    'superseded' (same side, within the timeout) or 'unmatched', and the new
    row waits.  Rows still waiting at the end are 'unmatched'.

    Greedy pairing has a closed form: with ``c`` = "this row could pair with
    the previous one", a row matches its predecessor exactly when ``c``
    holds and its position in the current run of consecutive ``c`` is odd.
    Positions, the previous row and the start of each run come from ordered
    scans; the next row is an equi-join on (order, position + 1).  Nothing
    is grouped by order id alone, so no order can overload a task.

    Each status is written to an output of its own; the result is all of
    them, read back.
    """
    orders = (
        table(spark, folder, "order_log")
        .where(F.col("event_type") == "create")
        .select(F.lit("order").alias("side"), F.lit(0).alias("side_rank"), F.col("event_id").alias("id"), "order_id", "ts")
    )
    payments = table(spark, folder, "payment_log").select(
        F.lit("payment").alias("side"), F.lit(1).alias("side_rank"), F.col("payment_id").alias("id"), "order_id", "ts"
    )
    rows = orders.unionByName(payments)
    order = ["ts", "side_rank", "id"]
    buckets = order_buckets(rows, "ts")
    within = F.expr(f"INTERVAL {timeout_s} SECOND")
    first_pass = running(
        rows,
        keys=["order_id"],
        order=order,
        aggs=[
            Running("pos", "count", F.lit(1)),
            Running("prev_side", "last", F.col("side"), exclusive=True),
            Running("prev_ts", "last", F.col("ts"), exclusive=True),
            Running("prev_id", "last", F.col("id"), exclusive=True),
        ],
        buckets=buckets,
    ).withColumn(
        "can_pair",
        F.coalesce((F.col("prev_side") != F.col("side")) & (F.col("ts") - F.col("prev_ts") <= within), F.lit(False)),
    )
    second_pass = running(
        first_pass,
        keys=["order_id"],
        order=order,
        aggs=[Running("run_start", "max", F.when(~F.col("can_pair"), F.col("pos")))],
        buckets=buckets,
    )
    scored = materialize(
        second_pass.withColumn("pairs_prev", F.col("can_pair") & (((F.col("pos") - F.col("run_start")) % 2) == 1))
    )
    following = scored.select(
        F.col("order_id").alias("__order"),
        (F.col("pos") - 1).alias("__pos"),
        F.col("side").alias("next_side"),
        F.col("ts").alias("next_ts"),
        F.col("id").alias("next_id"),
        F.col("pairs_prev").alias("next_pairs_prev"),
    )
    both = scored.join(
        following, (scored["order_id"] == following["__order"]) & (scored["pos"] == following["__pos"]), "left"
    )
    pairs_next = F.coalesce(F.col("next_pairs_prev"), F.lit(False))
    superseded = (
        F.col("next_side").isNotNull()
        & (F.col("next_side") == F.col("side"))
        & (F.col("next_ts") - F.col("ts") <= within)
    )
    status = (
        F.when(F.col("pairs_prev") | pairs_next, F.lit("matched"))
        .when(superseded, F.lit("superseded"))
        .otherwise(F.lit("unmatched"))
    )
    partner = F.when(F.col("pairs_prev"), F.col("prev_id")).when(pairs_next, F.col("next_id"))
    first = F.when(F.col("pairs_prev"), F.col("prev_side")).when(pairs_next, F.col("side"))
    settled = both.select(
        "side", "id", "order_id", status.alias("status"), partner.cast("long").alias("partner_id"), first.alias("first")
    )
    return deliver_split(settled, status="status", name="reconciled")
