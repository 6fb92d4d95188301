"""A user-defined parallel source with per-partition open and close hooks.

``LineTableSource`` serves the rows of a Parquet table of lines through
Spark's Python data source API.  Each of ``p`` input partitions opens once
(``open_hook``), streams its share of the table's row groups as Arrow
batches, and closes once (``close_hook``), also when reading fails.  The
share is planned from file metadata only, so no data passes through the
driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.session import qualified_path

# Classes of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "tidemark_line_table"
SCHEMA = "partition int, line_id long, value string"


class _Share(InputPartition):
    def __init__(self, index: int, units: list[tuple[str, int, int, int]]):
        super().__init__(index)
        self.index = index
        self.units = units


def _plan_units(path: str) -> list[tuple[str, int, int, int]]:
    """(file, row group, first row, row count) of every row group under
    ``path``, from Parquet footers."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = pafs.FileSystem.from_uri(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        files = sorted(
            f.path for f in fs.get_file_info(pafs.FileSelector(root, recursive=True))
            if f.type == pafs.FileType.File and f.path.endswith(".parquet")
        )
    else:
        files = [root]
    units = []
    for f in files:
        with fs.open_input_file(f) as handle:
            meta = pq.ParquetFile(handle).metadata
        for rg in range(meta.num_row_groups):
            units.append((f, rg, 0, meta.row_group(rg).num_rows))
    return units


def _split(units: list[tuple[str, int, int, int]], p: int) -> list[list[tuple[str, int, int, int]]]:
    """Deal row ranges to ``p`` shares of nearly equal row counts."""
    total = sum(u[3] for u in units)
    per_share = max(1, -(-total // p))
    shares: list[list[tuple[str, int, int, int]]] = [[] for _ in range(p)]
    filled = [0] * p
    i = 0
    for f, rg, start, count in units:
        while count > 0:
            while i < p - 1 and filled[i] >= per_share:
                i += 1
            take = count if i == p - 1 else min(count, per_share - filled[i])
            shares[i].append((f, rg, start, take))
            filled[i] += take
            start += take
            count -= take
    return shares


class _Reader(DataSourceReader):
    def __init__(self, path: str, p: int, open_hook: Callable[[int], Any] | None, close_hook: Callable[[Any], None] | None):
        self.path, self.p = path, p
        self.open_hook, self.close_hook = open_hook, close_hook

    def partitions(self) -> list[InputPartition]:
        shares = _split(_plan_units(self.path), self.p)
        return [_Share(i, shares[i]) for i in range(self.p)]

    def read(self, partition: InputPartition) -> Iterator[Any]:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        share = partition
        fs, _ = pafs.FileSystem.from_uri(self.path)
        resource = self.open_hook(share.index) if self.open_hook else None
        try:
            for f, rg, start, count in share.units:
                with fs.open_input_file(f) as handle:
                    table = pq.ParquetFile(handle).read_row_group(rg, columns=["line_id", "value"])
                part = table.slice(start, count)
                idx = pa.array([share.index] * part.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [idx, part.column("line_id").combine_chunks().cast(pa.int64()),
                     part.column("value").combine_chunks().cast(pa.string())],
                    names=["partition", "line_id", "value"],
                )
        finally:
            if self.close_hook:
                self.close_hook(resource)


def line_table_source(
    open_hook: Callable[[int], Any] | None = None, close_hook: Callable[[Any], None] | None = None
) -> type[DataSource]:
    """A data source class bound to the given hooks (register it with
    ``spark.dataSource.register``)."""

    class LineTableSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _Reader(self.options["path"], int(self.options.get("partitions", "4")), open_hook, close_hook)

    return LineTableSource


def read_partitioned(
    spark: SparkSession,
    path: str,
    partitions: int,
    open_hook: Callable[[int], Any] | None = None,
    close_hook: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Read a Parquet table of (line_id, value) through ``partitions``
    parallel readers with the given hooks."""
    spark.dataSource.register(line_table_source(open_hook, close_hook))
    return spark.read.format(SOURCE_NAME).option("path", qualified_path(spark, path)).option("partitions", str(partitions)).load()


def partitioned_source(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """The raw key lines served by four parallel readers, each tagging its
    rows with its partition index."""
    return read_partitioned(spark, f"{folder.rstrip('/')}/key_lines.parquet", partitions)
