"""Keyed stateful stream operators built on ``applyInPandasWithState``.

The payment-timeout and reconciliation operators hold each order's rows until
the watermark passes them and then apply them in the order of their event
times, as the batch jobs do, so rows may arrive in any order within the
allowed delay.  State holds those rows and at most one row of each order that
waits for a partner; an event-time timeout wakes them when the next is due.
The follow-up operator keeps a user's pending due times and wakes the user
with a processing-time timeout.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAY_OUTPUT = (
    "order_id string, create_id long, create_us long, status string, pay_id long, pay_us long, timeout_us long"
)
# Kinds of order events; all others count as 0.
CREATE, PAY = 1, 2
RECONCILE_OUTPUT = "order_id string, side string, id long, status string, partner_id long, first string"


def _timestamp(col: str) -> F.Column:
    return F.timestamp_micros(F.col(col))


# Orders share a state entry and are handled together, in columns: starting a
# Python function for each order costs far more than its few rows.  A checkpoint
# depends on this number.
ENTRIES = 256
# The rows held back and the row of each order that waits for a partner, as an Arrow stream.
HELD_STATE = "rows binary"
Settle = Callable[[pd.DataFrame], tuple[pd.DataFrame, pd.Series]]


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _in_time_order(rows: DataFrame, *, bound_us: int, settle: Settle, output: str) -> DataFrame:
    """Apply ``settle`` to each order's rows by (``ts_us``, ``rank``, ``id``)
    once the watermark has passed them.

    ``settle(rows)`` takes the due rows of many orders, each order's together
    and in order, led by its row that waited, if any.  ``last`` marks an order's
    last row, ``expired`` the rows that the watermark has left ``bound_us``
    behind, and ``next_...`` hold the columns of the row that follows.  It
    returns the output rows and which rows wait from then on.  Rows without an
    event time have no place in the order and are left out."""
    columns = [field.split()[0] for field in output.split(", ")]
    whole = {field.split()[0]: "Int64" for field in output.split(", ") if field.endswith(" long")}

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        if not state.hasTimedOut:
            parts.extend(batches)
        held = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
        passed_us = max(0, state.getCurrentWatermarkMs()) * 1000
        is_due = (held["ts_us"] <= passed_us).to_numpy()
        due, kept = held[is_due], held[~is_due]
        out = None
        if len(due):
            order = pd.factorize(due["order_id"])[0]
            place = np.lexsort((due["id"], due["rank"], due["ts_us"], ~due["waits"], order))
            due, order = due.iloc[place].reset_index(drop=True), order[place]
            following = due[["ts_us", "id", "kind"]].shift(-1, fill_value=0).add_prefix("next_")
            last = np.append(order[1:] != order[:-1], True)
            out, waits = settle(due.assign(last=last, expired=due["ts_us"] + bound_us <= passed_us, **following))
            kept = pd.concat([kept, due[waits].assign(waits=True)], ignore_index=True)
        if len(kept):
            state.update((_packed(kept),))
            wake_us = int((kept["ts_us"] + kept["waits"] * bound_us).min())
            # A timeout fires once the watermark is past it.
            state.setTimeoutTimestamp(-(-wake_us // 1000) - 1)
        else:
            state.remove()
        if out is not None and len(out):
            yield out.reindex(columns=columns).astype(whole)

    entry = F.pmod(F.xxhash64("order_id"), F.lit(ENTRIES)).alias("entry")
    rows = rows.where("ts_us is not null").select("*", F.lit(False).alias("waits"), entry)
    return rows.groupBy("entry").applyInPandasWithState(
        step,
        outputStructType=output,
        stateStructType=HELD_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )


def pay_timeouts(events: DataFrame, *, within_s: int = 5, delay: str = "5 seconds") -> DataFrame:
    """Streaming form of the order payment timeout: a creation directly
    followed by 'pay' within the bound is 'paid'; a creation whose deadline
    the watermark passes first is 'timeout'; anything else ends the attempt
    silently."""
    bound_us = within_s * 1_000_000
    rows = events.withWatermark("ts", delay).select(
        "order_id", F.unix_micros("ts").alias("ts_us"), F.lit(0).alias("rank"), F.col("event_id").alias("id"),
        F.when(F.col("event_type") == "create", CREATE).when(F.col("event_type") == "pay", PAY).otherwise(0).alias("kind"),
        "ts",
    )

    def settle(due: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
        create = due["kind"] == CREATE
        in_time = ~due["last"] & (due["next_ts_us"] - due["ts_us"] < bound_us)
        paid = create & in_time & (due["next_kind"] == PAY)
        late = create & ~in_time & (~due["last"] | due["expired"])
        found = due[paid | late]
        paid_found = paid[paid | late]
        out = pd.DataFrame(
            {
                "order_id": found["order_id"],
                "create_id": found["id"],
                "create_us": found["ts_us"],
                "status": np.where(paid_found, "paid", "timeout"),
                "pay_id": found["next_id"].astype("Int64").where(paid_found),
                "pay_us": found["next_ts_us"].astype("Int64").where(paid_found),
                "timeout_us": (found["ts_us"] + bound_us).astype("Int64").where(~paid_found),
            }
        )
        return out, create & due["last"] & ~due["expired"]

    results = _in_time_order(rows, bound_us=bound_us, settle=settle, output=PAY_OUTPUT)
    return results.select(
        "order_id",
        "create_id",
        _timestamp("create_us").alias("create_ts"),
        "status",
        "pay_id",
        _timestamp("pay_us").alias("pay_ts"),
        _timestamp("timeout_us").alias("timeout_at"),
    )


def reconcile_stream(orders: DataFrame, payments: DataFrame, *, timeout_s: int = 5, delay: str = "5 seconds") -> DataFrame:
    """Streaming reconciliation of order creations and payments by order id.

    Both rows of a match are reported together; a waiting row is reported
    'superseded' or 'unmatched' when a row of the same order replaces it,
    or 'unmatched' once the watermark passes its deadline.

    A row can pair with the one before it if that is of the other side and
    recent.  In a run of rows that can, every second one does."""
    bound_us = timeout_s * 1_000_000
    sides = np.array(["order", "payment"], dtype=object)
    o = (
        orders.where(F.col("event_type") == "create")
        .withWatermark("ts", delay)
        .select(F.lit(0).alias("kind"), F.col("event_id").alias("id"), "order_id", "ts")
    )
    p = payments.withWatermark("ts", delay).select(F.lit(1).alias("kind"), F.col("payment_id").alias("id"), "order_id", "ts")
    rows = o.unionByName(p).select("order_id", F.unix_micros("ts").alias("ts_us"), F.col("kind").alias("rank"), "id", "kind", "ts")

    def settle(due: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
        near = ~due["last"] & (due["next_ts_us"] - due["ts_us"] <= bound_us)
        other = due["next_kind"] != due["kind"]
        can_pair = np.append(False, (near & other).to_numpy()[:-1])
        place = np.arange(len(due))
        run_start = np.maximum.accumulate(np.where(can_pair, 0, place))
        second = can_pair & ((place - run_start) % 2 == 1)
        first = np.append(second[1:], False)
        waits = due["last"] & ~due["expired"] & ~second
        partner = due["next_id"].where(first, due["id"].shift(1, fill_value=0)).astype("Int64")
        out = pd.DataFrame(
            {
                "order_id": due["order_id"],
                "side": sides[due["kind"]],
                "id": due["id"],
                "status": np.where(first | second, "matched", np.where(near & ~other, "superseded", "unmatched")),
                "partner_id": partner.where(first | second),
                "first": np.where(first, sides[due["kind"]], np.where(second, sides[1 - due["kind"]], None)),
            }
        )
        return out[~waits], waits

    results = _in_time_order(rows, bound_us=bound_us, settle=settle, output=RECONCILE_OUTPUT)
    return results.select("side", "id", "order_id", "status", "partner_id", "first")


FOLLOWUP_OUTPUT = "user_id string, kind string, at_ms long, visit_id long"


def followups_stream(visits: DataFrame, *, delay_s: int = 10) -> DataFrame:
    """Live follow-ups: every visit is reported on arrival, and a follow-up
    per user fires ``delay_s`` of processing time later.

    Pending due times of a user are kept in state (equal due times once) and
    a processing-time timeout wakes the user at the earliest of them, as
    processing-time timers do; timers fire at micro-batch boundaries."""
    delay_ms = delay_s * 1000
    rows = visits.select("user_id", "visit_id")

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        now = state.getCurrentProcessingTimeMs()
        due = sorted(set(state.get[0])) if state.exists else []
        out: list[tuple] = []
        if not state.hasTimedOut:
            for batch in batches:
                for visit_id in batch["visit_id"]:
                    out.append((user, "arrival", now, int(visit_id)))
                    due.append(now + delay_ms)
        fired = [d for d in sorted(set(due)) if d <= now]
        out.extend((user, "followup", d, None) for d in fired)
        due = sorted(set(d for d in due if d > now))
        if due:
            state.update((due,))
            state.setTimeoutDuration(max(1, due[0] - now))
        else:
            state.remove()
        if out:
            frame = pd.DataFrame(out, columns=["user_id", "kind", "at_ms", "visit_id"], dtype=object)
            yield frame.astype({"at_ms": "Int64", "visit_id": "Int64"})

    results = rows.groupBy("user_id").applyInPandasWithState(
        step,
        outputStructType=FOLLOWUP_OUTPUT,
        stateStructType="due array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
    return results.select("user_id", "kind", F.timestamp_millis("at_ms").alias("at"), "visit_id")
