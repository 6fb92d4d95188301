"""Row functions with per-task resources.

``map_with_resource`` runs a vectorised function over every Arrow batch of
a task, opening a resource before the task's first batch and closing it
after its last one, also when the task fails.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_with_resource(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame],
    *,
    schema: str,
    setup: Callable[[int], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``fn(batch, resource, task_index)`` to every batch.

    ``setup(task_index)`` runs once per task before its first batch and
    ``teardown(resource)`` once after its last, in a ``finally`` block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema=schema)


class TaskLog:
    """A task's entry in its executor's log: rows processed and time taken."""

    def __init__(self, task: int) -> None:
        self.task, self.rows, self.since = task, 0, time.monotonic()

    def close(self) -> None:
        print(f"task {self.task}: {self.rows} rows in {time.monotonic() - self.since:.1f} s", file=sys.stderr)


def square_values(batch: pd.DataFrame, log: TaskLog, task: int) -> pd.DataFrame:
    """``value * value`` as a 64-bit integer (null stays null), tagged with
    the task index."""
    log.rows += len(batch)
    value = batch["value"].astype("Int64")
    return pd.DataFrame(
        {
            "reading_id": batch["reading_id"].astype("int64"),
            "value": batch["value"].astype("Int32"),
            "squared": value * value,
            "task": pd.Series([task] * len(batch), dtype="int32"),
        }
    )
