"""tidemark: event-stream analytics as plain Spark DataFrame jobs.

Every public function takes and returns DataFrames (or runs a streaming
query and returns its result table).  Arrival order is an explicit column
(``seq``), event time a UTC ``timestamp`` column, so batch replays and live
streams give the same answers.
"""

from tidemark.session import ensure_utc, scratch_path, table

__all__ = ["ensure_utc", "scratch_path", "table"]
