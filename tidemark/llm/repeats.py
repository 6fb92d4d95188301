"""Removing long passages that occur more than once in the corpus.

A byte goes when it lies in a 400-byte string that also starts somewhere else,
in the same document or another.  A suffix order of the whole corpus would
find these strings, at the price of a row for every byte, so the suffixes are
compared by prefix polynomial hashes, and only where copies are possible:

1. Every 400-byte string names the smallest hash among its 256-byte parts.
   Equal strings name the same one, and neighbouring strings mostly share it,
   so a text falls into runs of starts with one name, about one in 80 bytes.
2. A run whose name occurs once has no copies.  A run that occurs twice as a
   whole is repeated from end to end.
3. Where runs of one name differ, at the edges of copied passages, the strings
   of one copy of each run are hashed and counted one by one.

Different strings can share a 64-bit hash once there are billions of them.  Two
strings therefore count as equal only if hashes to two unrelated bases agree; for
whole runs, the name is one of the two.

All groups are counted with partial sums before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.llm.corpus import documents, whole_text
from tidemark.session import scratch_path

LENGTH = 400
PART = 256
PIECE = 1 << 16  # starts handled at once, whatever the text's length

BASE = 0x9E3779B97F4A7C15
CHECK = 0xC2B2AE3D27D4EB4F  # base of the hashes that confirm equal ones
# A span is a first start and a number of starts in one number, which packs
# better in the shuffles; a run has at most LENGTH - PART + 1 starts.
SPAN_BITS = 8
RUNS = ArrayType(StructType().add("name", "long").add("whole", "long").add("span", "long"))
STRINGS = ArrayType(StructType().add("code", "long").add("check", "long").add("span", "long"))
_tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # made once in each process

CUT = StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long")


def _powers(base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, and a random
    number for each byte value."""
    if base in _tables:
        return _tables[base]
    factors = np.full((2, PIECE + LENGTH + 1), 1, np.uint64)
    factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
    up, down = np.cumprod(factors, axis=1, dtype=np.uint64)
    values = np.random.default_rng(base).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    _tables[base] = up, down, values
    return _tables[base]


def _prefix(data: np.ndarray, base: int) -> np.ndarray:
    up, _, values = _powers(base)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)])])


def _hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the strings between ``start`` and ``end``, equal for equal
    strings wherever they lie."""
    h = (prefix[end] - prefix[start]) * _powers(base)[1][start]
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima
    within blocks of that width."""
    n = len(h)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = h
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def _pieces(raw: bytes):
    """The text in pieces that overlap by all but one byte of a string."""
    data = np.frombuffer(raw, np.uint8)
    for at in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        yield at, data[at : at + PIECE + LENGTH - 1]


def text_runs(raw: bytes) -> list[np.ndarray]:
    """Name, hash of the whole run, first start and number of starts of each
    run of a text."""
    found = []
    for at, data in _pieces(raw):
        parts = np.arange(len(data) - PART + 1)
        hashes = _hash(_prefix(data, BASE), parts, parts + PART, BASE)
        names = _smallest(hashes, LENGTH - PART + 1)
        # A run ends where its smallest part leaves the string, even if an
        # equal part follows, as in a text that repeats itself.
        left = hashes[: len(names) - 1] == names[:-1]
        first = np.flatnonzero(np.concatenate([[True], left | (names[1:] != names[:-1])]))
        end = np.concatenate([first[1:], [len(names)]])
        wholes = _hash(_prefix(data, CHECK), first, end - 1 + LENGTH, CHECK)
        found.append((names[first], wholes, at + first, end - first))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 4


def text_strings(raw: bytes, starts: np.ndarray, base: int) -> np.ndarray:
    """Hash of the string at each of the sorted ``starts``."""
    found = []
    for at, data in _pieces(raw):
        near = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + PIECE)] - at
        found.append(_hash(_prefix(data, base), near, near + LENGTH, base))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _span(start: np.ndarray, n: np.ndarray | int) -> pa.Array:
    return pa.array(start.astype(np.int64) << SPAN_BITS | n)


def _unpacked(spans: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """First starts and numbers of starts of a list of spans; none for null."""
    packed = np.array(spans.as_py() or [], np.int64)
    return packed >> SPAN_BITS, packed & ((1 << SPAN_BITS) - 1)


def _lists(sizes: list[int], columns: dict[str, pa.Array]) -> pa.Array:
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


@F.arrow_udf(RUNS)
def _runs(texts: pa.Array) -> pa.Array:
    rows = [text_runs(t.as_py().encode("utf-8")) for t in texts]
    name, whole, start, n = (np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.uint64) for i in range(4))
    columns = {"name": pa.array(name.view(np.int64)), "whole": pa.array(whole.view(np.int64))}
    columns["span"] = _span(start, n.astype(np.int64))
    return _lists([len(r[0]) for r in rows], columns)


def _starts(spans: pa.Scalar) -> np.ndarray:
    """All starts of the spans, sorted, each once."""
    return np.unique(np.concatenate([np.arange(a, a + n) for a, n in zip(*_unpacked(spans))]))


@F.arrow_udf(STRINGS)
def _strings(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts = [_starts(s) for s in spans]
    raws = [t.as_py().encode("utf-8") for t in texts]
    columns = {}
    for name, base in (("code", BASE), ("check", CHECK)):
        hashes = [text_strings(r, s, base) for r, s in zip(raws, starts)]
        columns[name] = pa.array(np.concatenate(hashes or [np.zeros(0, np.uint64)]).view(np.int64))
    columns["span"] = _span(np.concatenate(starts or [np.zeros(0)]), 1)
    return _lists([len(s) for s in starts], columns)


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, repeated in zip(texts, spans):
        data = np.frombuffer(text.as_py().encode("utf-8"), np.uint8)
        change = np.zeros(len(data) + 1, np.int64)
        start, n = _unpacked(repeated)
        np.add.at(change, start, 1)
        np.subtract.at(change, start + n - 1 + LENGTH, 1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        rows.append((data[~gone].tobytes(), int(gone.sum()), int(begins.sum())))
    columns = list(zip(*rows)) or [()] * 3
    kinds = [pa.binary(), pa.int64(), pa.int64()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kept", "n_removed", "n_spans"])


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table.  Unlike a checkpoint it keeps no partitioning by key,
    so a join with it shuffles both sides and can split a very common name."""
    path = scratch_path(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_strings(strings: DataFrame) -> DataFrame:
    """``row`` and ``span`` of strings that another one equals in both hashes."""
    # One hash rules out nearly all strings, so few are shuffled with both.
    often = strings.groupBy("code").agg(F.count("*").alias("times")).filter("times > 1").select("code")
    alike = _written(strings.join(often, "code", "left_semi"))
    same = alike.groupBy("code", "check").agg(F.count("*").alias("times")).filter("times > 1").select("code", "check")
    return alike.join(same, ["code", "check"], "left_semi").select("row", "span")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay), ``n_removed``
    and ``n_spans`` (removed runs of bytes) for every row of ``docs``.

    All strings are judged on the input, so every copy of a passage goes, the
    first included.  Repeated rows are copies of each other; a null text is
    empty.  A cut may fall inside a character, hence the binary result."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    # The id with 16 bits of the text's hash tells rows apart and packs well.
    own = F.shiftleft(F.coalesce("doc_id", F.xxhash64("text")).cast("long"), 16)
    texts = texts.withColumn("row", own.bitwiseOR(F.xxhash64("text").bitwiseAND(0xFFFF)))
    runs = texts.select("row", F.explode(_runs("text")).alias("run")).select("row", "run.*")
    names = _written(runs.groupBy("name").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1).select("name"))
    shared = _written(runs.join(names, "name", "left_semi"))
    # Any copy will do, as long as its row and span belong together.
    copy = [F.first("row").alias("row"), F.first("span").alias("span")]
    wholes = _written(shared.groupBy("name", "whole").agg(F.count("*").alias("times"), *copy))
    twice = wholes.filter("times > 1").select("name", "whole")
    repeated = shared.join(twice, ["name", "whole"], "left_semi").select("row", "span")
    # Different runs of one name may share strings; one copy of each shows it.
    mixed = wholes.groupBy("name").agg(F.count("*").alias("runs")).filter("runs > 1").select("name")
    edges = wholes.join(mixed, "name", "left_semi").groupBy("row").agg(F.collect_list("span").alias("spans"))
    strings = texts.join(edges, "row").select("row", F.explode(_strings("text", "spans")).alias("s")).select("row", "s.*")
    gone = repeated.union(repeated_strings(strings)).groupBy("row").agg(F.collect_set("span").alias("spans"))
    cut = texts.join(gone, "row", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _cut("text", "spans").alias("cut"))
    return cut.select("doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated, a digest of the rest, and the
    rest as text; a character that a cut has split shows as a replacement."""
    cut = remove_repeats(documents(spark, folder))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
