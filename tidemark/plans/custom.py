"""Jobs written through the user-function surface: a merged activity
stream, a table function, a user accumulator, a window function and
co-processing of orders with payments."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tidemark.operators.udf import Accumulator, accumulate, co_process, table_function, union_all, window_apply
from tidemark.plans.traffic import distinct_visits
from tidemark.session import table

# User functions of this module run inside Python workers; ship them by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def user_activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, spends and login attempts of every user merged into one event
    stream (kind, id, user, event time); redelivered copies stay."""
    visits = table(spark, folder, "url_visits").select(
        F.lit("visit").alias("kind"), F.col("visit_id").alias("id"), "user_id", F.col("ts").alias("event_ts")
    )
    spends = table(spark, folder, "spend_log").select(
        F.lit("spend").alias("kind"), F.col("spend_id").alias("id"), "user_id", F.col("proc_ts").alias("event_ts")
    )
    logins = table(spark, folder, "login_log").select(
        F.lit("login").alias("kind"), F.col("login_id").alias("id"), "user_id", F.col("ts").alias("event_ts")
    )
    return union_all(visits, spends, logins)


@udtf(returnType="pos int, segment string")
class PathSegments:
    """Non-empty '/'-separated segments of a URL's path (before any '?')."""

    def eval(self, url: str | None):
        if url is None:
            return
        path = url.split("?", 1)[0]
        for i, part in enumerate(p for p in path.split("/") if p):
            yield i, part


def url_path_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty path segment of every visit's URL, from a
    user-defined table function."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "url"))
    return table_function(visits, PathSegments, args=["url"], keep=["visit_id"], name="path_segments")


def _spend_zero():
    return [0, 0]


def _spend_add(state, rows: pd.DataFrame):
    return [state[0] + int(rows["known"].sum()), state[1] + int(rows["amount"].sum())]


def _spend_merge(a, b):
    return [a[0] + b[0], a[1] + b[1]]


def _spend_result(state):
    n, total = state
    return {"n": n, "total": total, "mean": (total / n) if n else None}


SPEND_STATS = Accumulator(zero=_spend_zero, add=_spend_add, merge=_spend_merge, result=_spend_result)


def user_spend_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: count, total and mean of non-null spends, through a
    user-defined accumulator merged from per-task partial states."""
    # Amounts stay whole numbers: next to a null, pandas would turn them into floats.
    amount = F.coalesce("amount", F.lit(0)).alias("amount")
    spend = table(spark, folder, "spend_log").select("user_id", amount, F.col("amount").isNotNull().alias("known"))
    return accumulate(spend, ["user_id"], SPEND_STATS, schema="user_id string, n long, total long, mean double")


def _value_range(rows: Iterator[tuple]) -> list[tuple]:
    n, low, high = 0, None, None
    for (value,) in rows:
        n += 1
        if value is not None:
            low = value if low is None else min(low, value)
            high = value if high is None else max(high, value)
    return [(n, None if low is None else high - low)]


def sensor_window_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and five-second window: readings and the spread of their
    values (max - min), from a user function over the window's rows."""
    readings = table(spark, folder, "sensor_readings").select("sensor_id", "value", "ts")
    return window_apply(readings, ["sensor_id"], "ts", "5 seconds", _value_range, schema="n long, value_range long")


def _order_totals(order_id: str, orders: list[tuple], payments: list[tuple]) -> list[tuple]:
    paid = [sum(column) for column in zip(*payments)] or [0, 0]
    return [(order_id, sum(creates for (creates,) in orders), *paid)]


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id, order events and payments processed together by one
    user function: creations, payments and the total paid.  Each side is
    reduced to one row per order id first, so no order id can crowd a task."""
    created = F.count(F.when(F.col("event_type") == "create", 1)).alias("creates")
    paid = F.coalesce(F.sum("amount"), F.lit(0)).alias("paid_amount")
    orders = table(spark, folder, "order_log").groupBy("order_id").agg(created)
    payments = table(spark, folder, "payment_log").groupBy("order_id").agg(F.count("*").alias("payments"), paid)
    return co_process(
        orders, payments, "order_id", _order_totals,
        schema="order_id string, creates long, payments long, paid_amount long",
    )
