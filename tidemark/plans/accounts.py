"""Accounts and orders: taken-over accounts, settlement of payments and the
history of every order's status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join
from tidemark.operators.scan import Running, order_buckets, running
from tidemark.plans.sequences import failure_runs, login_attempts
from tidemark.session import materialize, table


def account_takeovers(spark: SparkSession, folder: str, fails: int = 3, spend_hours: int = 1) -> DataFrame:
    """Logins that succeeded directly after ``fails`` or more failures in a
    row, and what was spent on the account in the ``spend_hours`` after."""
    attempts = login_attempts(spark, folder)
    followed = running(
        failure_runs(attempts),
        keys=["user_id"],
        order=["ts", "login_id"],
        aggs=[
            Running("run", "last", F.col("fails"), exclusive=True),
            Running("attack_start", "max", F.when(F.col("fails") == 1, F.col("ts")), exclusive=True),
        ],
        buckets=order_buckets(attempts, "ts"),
    )
    taken = materialize(
        followed.where((F.col("event_type") == "success") & (F.col("run") >= fails)).select(
            "login_id", "user_id", "ts", F.col("run").alias("fails"), "attack_start"
        )
    )
    spends = table(spark, folder, "spend_log").select("user_id", "amount", "proc_ts")
    spent = (
        interval_join(
            taken.select("login_id", "user_id", "ts"), spends, key="user_id", left_ts="ts", right_ts="proc_ts",
            lower_ms=0, upper_ms=spend_hours * 3_600_000,
        )
        .groupBy("login_id")
        .agg(F.count(F.lit(1)).alias("spends"), F.sum("amount").alias("spent"))
    )
    return taken.join(spent, "login_id", "left").select(*taken.columns, F.coalesce("spends", F.lit(0)).alias("spends"), "spent")


def daily_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per day, channel and outcome ('settled', 'repeated',
    'no_order'), and the orders of each day that were never paid.

    Both tables are reduced to one row per order id, its creation and first
    payment, which each payment then meets in an equi-join."""
    payments = table(spark, folder, "payment_log").select("payment_id", "order_id", "channel", "amount", "ts")
    creates = table(spark, folder, "order_log").where(F.col("event_type") == "create")
    orders = (
        creates.select("order_id", F.col("ts").alias("created"))
        .unionByName(payments.select("order_id", F.struct("ts", "payment_id").alias("payment")), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.min("created").alias("created"), F.min("payment").alias("first"))
    )
    outcome = (
        F.when(F.col("created").isNull(), "no_order")
        .when(F.col("payment_id") == F.col("first.payment_id"), "settled")
        .otherwise("repeated")
    )
    paid = payments.join(orders, "order_id").select(
        F.to_date("ts").alias("day"), "channel", outcome.alias("outcome"), "amount"
    )
    unpaid = orders.where(F.col("first").isNull()).select(
        F.to_date("created").alias("day"),
        F.lit(None).cast("string").alias("channel"),
        F.lit("unpaid").alias("outcome"),
        F.lit(None).cast("long").alias("amount"),
    )
    return paid.unionByName(unpaid).groupBy("day", "channel", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's status as periods ``[valid_from, valid_to)``; the last is
    open.  Of events at the same time the latest by id counts, and an event
    that repeats the status continues its period.

    The status before and the start of the next period come from ordered
    scans, forwards and backwards."""
    log = table(spark, folder, "order_log").select("order_id", "ts", "event_type", "event_id")
    buckets = order_buckets(log, "ts")
    events = log.groupBy("order_id", "ts").agg(
        F.max_by("event_type", "event_id").alias("status"), F.max("event_id").alias("event_id")
    )
    placed = running(
        events,
        keys=["order_id"],
        order=["ts"],
        aggs=[Running("before", "last", F.col("status"), exclusive=True)],
        buckets=buckets,
    )
    starts = placed.where(~F.col("status").eqNullSafe(F.col("before"))).withColumn("back", -F.unix_micros("ts"))
    periods = running(
        starts,
        keys=["order_id"],
        order=["back"],
        aggs=[Running("valid_to", "last", F.col("ts"), exclusive=True)],
        buckets=-buckets,
    )
    return periods.select("order_id", F.col("ts").alias("valid_from"), "valid_to", "status", "event_id")
