"""Mixing sources to target weights.

Each source gets a target number of words: its weight's share of all words,
capped at a few times what the source holds, the excess shared again by
weight.  A source's documents are dealt into blocks of similar size, and its
quota says how many blocks the mix takes, whole passes over the source first.

A splitting tree hands the quotas to the output shards: at each node the
blocks of all sources are divided between the two halves of the node's shards
by one draw from the multivariate hypergeometric distribution, so every shard
gets a random mix with the exact totals.  A source's blocks are taken in a
random order and never twice within a pass, and each shard shuffles its
documents locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import WORD, documents, whole_text
from tidemark.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
LEAST_SHARDS = 64
SHARD_WORDS = 50_000_000  # a few hundred megabytes of text


@dataclass
class Source:
    """One source of the mix.  ``name`` is None for documents without one;
    ``size`` and ``target`` count words.  The mix takes ``passes`` whole
    passes and, of one more, the documents whose hash lies below ``cut``."""

    name: str | None
    size: int
    target: float
    passes: int = 0
    cut: int = 0
    blocks: int = 1


def share_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, max_passes: float = MAX_PASSES) -> list[Source]:
    """Targets for sources in order of their names' code points, null last;
    the weights repeat along that order.

    Capped sources keep ``max_passes`` times their size; the others share the
    rest by weight until none exceeds its cap."""
    sizes = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    size = np.array([s for _, s in sizes], np.float64)
    weight = np.resize(np.array(weights, np.float64), len(sizes))
    target, capped = np.zeros(len(sizes)), size == 0
    while not capped.all():
        left = size.sum() - max_passes * size[capped].sum()
        target = np.where(capped, max_passes * size, left * weight / weight[~capped].sum())
        over = ~capped & (target > max_passes * size)
        if not over.any():
            break
        capped |= over
    return [Source(name, int(s), float(t)) for (name, s), t in zip(sizes, target)]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """One row per shard with its number of blocks of each source; the rows
    add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = int(quotas.sum()) * left // shards
    drawn = rng.multivariate_hypergeometric(quotas, taken, method="marginals") if len(quotas) else quotas
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


HASH_RANGE = 1 << 62
STRIDE = 1_000_000_007  # a prime, so multiples of it visit every block once


def _key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _order() -> Column:
    """A fixed random order of the documents."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)


def _block(order: Column, blocks: Column) -> Column:
    """Which of its source's blocks, equal ranges of the order, a document
    falls in."""
    return F.least((order / F.lit(float(HASH_RANGE)) * blocks).cast("long"), blocks - 1)


def _with_sources(docs: DataFrame, key: str, rows: list[tuple], columns: str) -> DataFrame:
    """Join one row per source to the documents.  Up to a hundred thousand
    sources are broadcast; more are joined by a shuffle."""
    table = docs.sparkSession.createDataFrame(rows, f"{key} string, {columns}")
    return docs.join(F.broadcast(table) if len(rows) <= 100_000 else table, key)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, source key, order and number of words of every document,
    written once because planning reads them several times."""
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    return materialize(docs.select("doc_id", "source", _key().alias("key"), _order().alias("order"), size.alias("size")))


def plan_mix(sized: DataFrame, weights=WEIGHTS, max_passes: float = MAX_PASSES, block_words: int = 100_000) -> list[Source]:
    """Targets and quotas of all sources (one row each on the driver).

    The last pass over a source ends within one block; only that block's
    documents are added up one by one."""
    sizes = sized.groupBy("source").agg(F.sum("size")).collect()
    sources = share_targets([(name, size) for name, size in sizes], weights, max_passes)
    rests = []
    for s in sources:
        s.passes = int(s.target / s.size) if s.size else 0
        s.blocks = max(1, -(-s.size // block_words))
        rests.append((_name(s), s.blocks, s.target - s.passes * s.size))
    if not rests:
        return sources
    placed = _with_sources(sized, "key", rests, "blocks long, rest double")
    placed = placed.withColumn("block", _block(F.col("order"), F.col("blocks")))
    sums = placed.groupBy("key", "rest", "block").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("key").orderBy("block"))
    last = sums.withColumn("end", so_far).filter("end > rest").groupBy("key").agg(F.min_by(F.struct("block", F.col("end") - F.col("words")), "block"))
    ends = [(key, *at) for key, at in last.collect()]
    inside = _with_sources(placed, "key", ends, "last long, before long").filter("block = last")
    up_to = F.sum("size").over(Window.partitionBy("key").orderBy("order"))
    fits = inside.withColumn("end", F.col("before") + up_to).filter("end - size / 2 <= rest")
    cuts = dict(fits.groupBy("key").agg(F.max("order") + 1).collect())
    starts = {key: -(-block * HASH_RANGE // {_name(s): s.blocks for s in sources}[key]) for key, block, _ in ends}
    for s in sources:
        s.cut = cuts.get(_name(s), starts.get(_name(s), 0))
    return sources


def _name(source: Source) -> str:
    return "" if source.name is None else f"={source.name}"


def passes_taken(order: Column, passes: Column, cut: Column) -> Column:
    """How often the mix takes a document."""
    return passes + (order < cut).cast("int")


def _reached(ends: Column, place: Column, shards: int) -> Column:
    """How many of the rising ``ends`` are at most ``place``, by bisection."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(shards.bit_length()))])

    def step(found: Column, more: Column) -> Column:
        return F.when(F.get(ends, found + more - 1) <= place, found + more).otherwise(found)

    return F.aggregate(steps, F.lit(0), step)


def _drawn(docs: DataFrame, order: Column, sources: list[Source], shards: int | None, seed: int) -> DataFrame:
    """``row``, a struct of the columns of ``docs``, and ``pass`` for each time
    that the mix takes a row, dealt over the shards by the splitting tree."""
    shards = shards or max(LEAST_SHARDS, math.ceil(sum(s.target for s in sources) / SHARD_WORDS))
    last = [int(s.cut * s.blocks // HASH_RANGE) + 1 if s.cut else 0 for s in sources]
    quotas = np.array([s.passes * s.blocks + n for s, n in zip(sources, last)], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)
    rows = [
        (_name(s), s.passes, s.cut, s.blocks, n, ends[:, i].tolist()) for i, (s, n) in enumerate(zip(sources, last))
    ]
    whole = docs.select(F.struct(*docs.columns).alias("row"), _key().alias("key"), order.alias("order"))
    known = _with_sources(whole, "key", rows, "passes int, cut long, blocks long, last long, ends array<long>")
    times = passes_taken(F.col("order"), F.col("passes"), F.col("cut"))
    taken = known.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
    among = F.when(F.col("pass") < F.col("passes"), F.col("blocks")).otherwise(F.col("last"))
    place = F.col("pass") * F.col("blocks") + _block(F.col("order"), F.col("blocks")) * STRIDE % among
    shard = _reached(F.col("ends"), place, shards)
    shuffled = taken.withColumns({"shard": shard, "turn": F.xxhash64("order", "pass", F.lit(seed))})
    return shuffled.repartitionById(shards, F.col("shard")).sortWithinPartitions("turn").select("row", "pass")


def mix(docs: DataFrame, shards: int | None = None, seed: int = 0, **shares) -> DataFrame:
    """``docs`` as often as the mix takes each, with their columns unchanged,
    dealt over ``shards`` partitions and shuffled within each.  By default their
    number grows with the mix, so that each stays small enough to sort.

    Identical rows are taken or left together.  Documents without words have
    no size and stay out unless their source is taken whole."""
    return _drawn(docs, _order(), plan_mix(measured(docs), **shares), shards, seed).select("row.*")


def document_mix(spark: SparkSession, folder: str, shards: int | None = None) -> DataFrame:
    """For every document its size in words, the size and target of its source
    and the words that the mix takes of it, counted in the drawn shards."""
    sized = measured(documents(spark, folder))
    sources = plan_mix(sized)
    drawn = _drawn(sized.select("doc_id", "source", "order"), F.col("order"), sources, shards, seed=0)
    times = drawn.groupBy("row").agg((F.max("pass") + 1).alias("times"))
    times = times.select(F.col("row.order").alias("order"), F.col("row.doc_id").alias("drawn_id"), "times")
    rows = [(_name(s), s.size, s.target) for s in sources]
    known = _with_sources(sized, "key", rows, "source_size long, target double")
    same = (known["order"] == times["order"]) & known["doc_id"].eqNullSafe(times["drawn_id"])
    taken = F.col("size") * F.coalesce("times", F.lit(0))
    return known.join(times, same, "left").select("doc_id", "size", "source_size", "target", taken.alias("taken"))
