"""Document fingerprints for similarity search.

Every pair of neighbouring words is a term.  Its hash votes on 64 bits, and
its weight is its length, so that runs of short function words count little.
A fingerprint bit is set where over half of the weight votes for it; the share
of equal bits estimates how similar two texts are.

To find all fingerprints within a Hamming radius, the 64 bits are cut into
blocks, two more than the radius.  However the differing bits fall, two blocks
stay equal, so a table for every pair of blocks, keyed by their bits, holds
each neighbour at least once.

Everything runs as built-in expressions and aggregations.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import free_name, whole_text

SPACE = r"[\x20\x09-\x0D]+"
LANES = 32  # two votes are summed in one long, 32 bits apart
LANE_MASK = (1 << 32) + 1


def _terms(text: Column) -> Column:
    """Hash and weight of each pair of neighbouring words; a single word is a
    term by itself, and no word at all is one too."""
    words = F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")
    pairs = F.zip_with(
        words,
        F.slice(F.array_append(words, F.lit("")), F.lit(2), F.greatest(F.size(words), F.lit(1))),
        lambda a, b: F.struct(
            F.xxhash64(a, b).alias("h"), F.least(F.length(a) + F.length(b), F.lit(32)).cast("long").alias("w")
        ),
    )
    return pairs


def fingerprints(docs: DataFrame, into: str = "fingerprint", text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with each text's fingerprint, a long, in
    ``into``.

    Fingerprints depend on the text alone.  A text without words, like a null
    one, has fingerprint 0.  Every row is kept, repeated or not."""
    kept = [c for c in docs.columns if c != text]
    row, term = free_name(docs, "row"), free_name(docs, "term")
    marked = docs.withColumn(row, F.monotonically_increasing_id())
    terms = marked.select(row, *kept, F.explode_outer(_terms(whole_text(text))).alias(term))
    hashed, weight = F.col(f"{term}.h"), F.col(f"{term}.w")
    votes = [
        F.sum(F.shiftrightunsigned(hashed, lane).bitwiseAND(LANE_MASK) * weight).alias(f"votes_{lane}")
        for lane in range(LANES)
    ]
    sums = terms.groupBy(row, *kept).agg(F.sum(weight).alias("votes"), *votes)

    def bit(lane: int, high: bool) -> Column:
        votes = F.col(f"votes_{lane}")
        count = F.shiftrightunsigned(votes, 32) if high else votes.bitwiseAND((1 << 32) - 1)
        place = lane + 32 * high
        value = 1 << place if place < 63 else -(1 << 63)
        return F.when(2 * count > F.col("votes"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    bits = reduce(Column.bitwiseOR, (bit(lane, high) for lane in range(LANES) for high in (False, True)))
    return sums.select(*kept, bits.alias(into))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two fingerprints' texts, 0 to 1."""
    apart = F.bit_count(a.bitwiseXOR(b))
    return F.when(apart < 32, F.cos(apart * F.pi() / 64)).otherwise(F.lit(0.0))


def digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _block_masks(radius: int) -> list[int]:
    """Masks of every pair among ``radius + 2`` blocks."""
    ends = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """``query``, ``fingerprint`` for each distinct fingerprint of ``prints``
    within ``radius`` bits of a distinct one of ``queries``; both hold a long
    column ``fingerprint``.

    A pair is reported by the first table that holds it."""
    masks = F.lit(_block_masks(radius)).cast("array<long>")

    def tables(rows: DataFrame, name: str) -> DataFrame:
        own = rows.select(F.col("fingerprint").alias(name)).distinct()
        keyed = own.select(name, F.posexplode(masks).alias("table", "mask"))
        return keyed.withColumn("key", F.col(name).bitwiseAND(F.col("mask")))

    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    met = tables(queries, "query").join(tables(prints, "fingerprint").drop("mask"), ["table", "key"])
    earlier = F.exists(F.slice(masks, F.lit(1), F.col("table")), lambda mask: apart.bitwiseAND(mask) == 0)
    return met.filter((F.bit_count(apart) <= radius) & ~earlier).select("query", "fingerprint")
