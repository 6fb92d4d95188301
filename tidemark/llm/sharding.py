"""Sharding by a k-d tree over the documents' metadata.

All documents start in one node.  A node that should become several shards is
split along its widest dimension (source, language or length) at the weighted
median of that dimension, so both sides hold their share of the bytes, until
each leaf is one shard.  Medians are found by counting bytes in a thousand
ranges at a time; only those counts reach the driver.

Documents with equal texts stay together, unless the group is so large that it
would unbalance a shard; such groups are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import documents, free_name, whole_text
from tidemark.session import materialize

DIMENSIONS = ("source", "lang", "length")
RANGES = 1000
SPREAD = 50  # groups above a fiftieth of a shard are spread
SLOT_ROWS = 100_000


def _coordinate(value: Column, unit: Column) -> Column:
    """Order by a value below 2**30, then by the unit's hash, so a median can
    fall within one value."""
    return F.shiftleft(value.cast("long"), 30) + F.pmod(F.xxhash64(unit), F.lit(1 << 30))


def _units(docs: DataFrame, shards: int) -> DataFrame:
    """Size, checksum and coordinates of each document.

    Documents of a group share the metadata of its first member, and with it
    their path through the tree."""
    size = F.octet_length(whole_text()).cast("long") + 1
    light = materialize(
        docs.select(
            "doc_id",
            *[F.col(c).cast("string").alias(c) for c in ("source", "lang")],
            size.alias("size"),
            F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32"),
            F.xxhash64(whole_text()).alias("copies"),
        )
    )
    total = light.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    own = F.struct("doc_id", "source", "lang")
    groups = light.groupBy("copies").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min(own).alias("member"))
    # Written first, so that the join can split a group of very many rows.
    groups = materialize(groups.filter("rows > 1").drop("rows"))
    large = F.coalesce(F.col("bytes") * SPREAD * shards > total, F.lit(False))
    unit = F.when(large, F.xxhash64("copies", "doc_id")).otherwise(F.col("copies"))
    first = F.when(large, own).otherwise(F.coalesce("member", own))
    placed = light.join(groups, "copies", "left").withColumns({"unit": unit, "first": first})
    values = {
        "source": F.pmod(F.hash("first.source"), F.lit(1 << 30)),
        "lang": F.pmod(F.hash("first.lang"), F.lit(1 << 30)),
        "length": F.log2("size") * (1 << 25),
    }
    coordinates = F.array(*[_coordinate(values[d], F.col("unit")) for d in DIMENSIONS])
    return placed.select("doc_id", "size", "text_crc32", coordinates.alias("at"), F.lit(0).alias("shard"))


def _cuts(units: DataFrame, leaves: dict[int, int]) -> list[tuple[int, int, int]]:
    """For each node with several leaves, its widest dimension and the
    coordinate where the right side begins."""
    ends = [f(F.col("at")[i]) for i in range(len(DIMENSIONS)) for f in (F.min, F.max)]
    search = {}
    for node, size, *ends in units.groupBy("shard").agg(F.sum("size"), *ends).collect():
        if leaves[node] > 1:
            widest = max(range(len(DIMENSIONS)), key=lambda i: ends[2 * i + 1] - ends[2 * i])
            goal = size * (leaves[node] // 2) / leaves[node]
            search[node] = [widest, ends[2 * widest], ends[2 * widest + 1] + 1, goal]
    spark, found = units.sparkSession, []
    while search:
        rows = [(n, d, low, -(-(high - low) // RANGES)) for n, (d, low, high, _) in search.items()]
        nodes = spark.createDataFrame(rows, "shard int, dimension int, low long, width long")
        near = units.join(F.broadcast(nodes), "shard")
        step = F.floor((F.get("at", F.col("dimension")) - F.col("low")) / F.col("width"))
        counts = near.groupBy("shard", step.alias("step")).agg(F.sum("size").alias("bytes"))
        sums = {n: {} for n in search}
        for node, step, size in counts.filter(F.col("step").between(0, RANGES - 1)).collect():
            sums[node][step] = size
        for node, dimension, low, width in rows:
            goal = search[node][3]
            for step, size in sorted(sums[node].items()):
                if size > goal:
                    break
                goal -= size
            at = low + step * width
            if width == 1 or size < search[node][3] / 10_000 or goal < size / RANGES:
                found.append((node, dimension, at + (width if 2 * goal > size else 0)))
                del search[node]
            else:
                search[node] = [dimension, at, at + width, goal]
    return found


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot``, the document's place in its shard, for
    every row of ``docs``.

    Shards hold nearly equal bytes.  A null text is empty; null metadata is a
    value of its own."""
    units, leaves = _units(docs, shards), {0: shards}
    units = materialize(units)
    while max(leaves.values()) > 1:
        cuts = [(n, d, at, n + leaves[n] // 2) for n, d, at in _cuts(units, leaves)]
        if not cuts:
            break
        table = units.sparkSession.createDataFrame(cuts, "shard int, dimension int, cut long, right int")
        beyond = F.get("at", F.col("dimension")) >= F.col("cut")
        units = units.join(F.broadcast(table), "shard", "left").select(
            "doc_id", "size", "text_crc32", "at", F.when(beyond, F.col("right")).otherwise(F.col("shard")).alias("shard")
        )
        leaves = {
            child: n
            for node, count in leaves.items()
            for child, n in ([(node, count // 2), (node + count // 2, count - count // 2)] if count > 1 else [(node, 1)])
        }
    return _with_slots(units)


def _with_slots(units: DataFrame) -> DataFrame:
    """Number the documents of each shard without gathering a shard in one
    task: within small parts first, then past the parts before."""
    parts = units.count() // SLOT_ROWS + 1
    dealt = units.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    sizes = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    numbered = dealt.withColumn("place", place).join(sizes.withColumn("before", before), ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, target_bytes: int) -> None:
    """Write ``docs`` to one folder per shard of about ``target_bytes`` bytes,
    each in one file unless the writer's own limits split it.  Rows need
    distinct ids.  The folders are named for a column ``shard``, or ``_shard``
    where ``docs`` has such a column."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(1, -(-total // target_bytes))
    name = free_name(docs, "shard")
    places = assign_shards(docs, shards).select("doc_id", F.col("shard").alias(name))
    docs.join(places, "doc_id").repartitionById(shards, F.col(name)).write.partitionBy(name).parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = assign_shards(documents(spark, folder), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
