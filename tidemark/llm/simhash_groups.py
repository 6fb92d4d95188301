"""Near-duplicate groups from SimHash fingerprints.

A fingerprint has a bit for each of the 64 bits of the shingles' hashes, set
where over half the shingles set it, so texts that share most shingles differ
in few bits.  Two fingerprints are linked when they differ in at most
``max_bits`` bits, and linked documents form a group.

Links are found through anchors: the words of a covering code, of which every
fingerprint lies within the covering radius of one.  Walking half of
``max_bits`` bits from each of two linked fingerprints leads to one midpoint,
so both lie within the covering radius plus half of ``max_bits`` of the
midpoint's anchor.  Each fingerprint is therefore copied to all anchors it can
reach so, about 16 of the 2**35, and compared there.
"""

from __future__ import annotations

from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.llm.corpus import documents
from tidemark.session import materialize

HASH_SEED = 42
# Perfect codes whose product covers 61 of the 64 bits: word length,
# generator polynomial and covering radius of two Golay codes and a Hamming
# code.  The other three bits belong to every anchor.
CODES = ((23, 0b101011100011, 3), (23, 0b101011100011, 3), (15, 0b10011, 1))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned
    number.  A text shorter than a shingle is one shingle; one without words
    has fingerprint 0."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[: len(words) - size]])
    shingles = [line[a:b] for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), len(shingles))
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, into: str, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of each text in the long column ``into``."""

    @F.arrow_udf("long")
    def printed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(into, printed(F.col(text)))


def _syndrome_columns(length: int, generator: int) -> list[int]:
    """Remainders of x**0, x**1, ... by the generator polynomial."""
    columns, power = [], 1
    for _ in range(length):
        columns.append(power)
        power <<= 1
        if power >> (generator.bit_length() - 1):
            power ^= generator
    return columns


def _steps_to_anchors(length: int, generator: int, radius: int, reach: int) -> list[np.ndarray]:
    """For each number of changed bits up to ``reach``, a table: for every
    syndrome, the differences to the code words whose cell the changes enter
    and fewer changes do not, padded with -1."""
    columns = _syndrome_columns(length, generator)
    to_word = {}
    for weight in range(radius + 1):
        for bits in combinations(range(length), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= columns[b]
            to_word[syndrome] = sum(1 << b for b in bits)
    seen = [set() for _ in range(len(to_word))]
    tables = []
    for changes in range(reach + 1):
        rows = [[] for _ in seen]
        for bits in combinations(range(length), changes):
            moved = 0
            for b in bits:
                moved ^= columns[b]
            change = sum(1 << b for b in bits)
            for syndrome, known in enumerate(seen):
                step = change ^ to_word[syndrome ^ moved]
                if step not in known:
                    known.add(step)
                    rows[syndrome].append(step)
        table = np.full((len(rows), max(1, max(map(len, rows)))), -1, np.int64)
        for syndrome, steps in enumerate(rows):
            table[syndrome, : len(steps)] = steps
        tables.append(table)
    return tables


def anchors(prints: np.ndarray, reach: int) -> list[np.ndarray]:
    """For each fingerprint, the anchors whose cells it enters when at most
    ``reach`` of its bits change."""
    blocks, shift = [], 0
    for length, generator, radius in CODES:
        word = prints >> np.uint64(shift) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for b, column in enumerate(_syndrome_columns(length, generator)):
            syndrome ^= (word >> np.uint64(b) & np.uint64(1)).astype(np.int64) * column
        blocks.append((word.astype(np.int64), syndrome, _steps_to_anchors(length, generator, radius, reach), shift))
        shift += length
    found = []
    for changes in product(range(reach + 1), repeat=len(CODES)):
        if sum(changes) > reach:
            continue
        total, usable = np.zeros((len(prints), 1), np.int64), np.ones((len(prints), 1), bool)
        for (word, syndrome, tables, shift), n in zip(blocks, changes):
            steps = tables[n][syndrome]
            total = (total[:, :, None] | ((word[:, None] ^ steps) << shift)[:, None, :]).reshape(len(prints), -1)
            usable = (usable[:, :, None] & (steps >= 0)[:, None, :]).reshape(len(prints), -1)
        found.append((total, usable))
    total, usable = (np.concatenate(x, 1) for x in zip(*found))
    return [row[ok] for row, ok in zip(total, usable)]


def _changed(column: Column, reach: int) -> Column:
    """The fingerprints that differ from ``column`` in at most ``reach`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.lit(signed).cast("array<long>"), lambda m: column.bitwiseXOR(m))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints connected by
    steps of at most ``max_bits`` bits; ``prints`` holds distinct ones in its
    column ``fingerprint``.

    Two fingerprints that meet alone at an anchor are compared there.  Where
    more meet, they move on to finer anchors: all 64-bit words within half of
    ``max_bits``.  Whoever meets there is linked, and no more than 65 (for two
    bits) can meet, so no crowd of similar documents gathers in one task and
    no group is expanded into all of its pairs."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    if not max_bits:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    reach = max_bits // 2

    @F.arrow_udf("array<long>")
    def reached(column: pa.Array) -> pa.Array:
        return pa.array(anchors(column.to_numpy(zero_copy_only=False).view(np.uint64), reach), pa.list_(pa.int64()))

    at = prints.select("fingerprint", F.explode(reached("fingerprint")).alias("anchor"))
    met = materialize(
        at.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .filter("n > 1")
    )
    pairs = met.filter(F.col("n") == 2).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    crowded = at.join(met.filter("n > 2").select("anchor"), "anchor", "left_semi").select("fingerprint").distinct()
    fine = crowded.select("fingerprint", F.explode(_changed(F.col("fingerprint"), reach)).alias("word"))
    least = F.min("fingerprint").over(Window.partitionBy("word"))
    stars = fine.select(least.alias("a"), F.col("fingerprint").alias("b")).filter("a != b")
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that links lead to, for every row of ``docs``.

    A null text counts as empty; texts without words share fingerprint 0 and
    so form a group.  Rows with equal ids or texts are separate rows of one
    group.  A null ``doc_id`` never names a group unless the group has no
    other."""
    printed = materialize(add_fingerprint(docs.select("doc_id", "text"), "fingerprint", shingle_words).drop("text"))
    prints = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = component_roots(linked_fingerprints(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return printed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(documents(spark, folder))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest
    ``doc_id``, with its columns unchanged.  Rows without a ``doc_id`` cannot
    be told apart and are all kept."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))
