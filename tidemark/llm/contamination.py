"""Finding and removing documents that contain passages of a benchmark.

Documents are taken in shards of bounded size, and each shard gets a suffix
array over its words.  Every suffix of every benchmark item is looked up in it
by binary search, word after word: the suffixes of the shard that agree so far
are a range of the array, and the range narrows until nothing agrees any more.
That gives the longest verbatim match at every place.  A match counts from ten
words on, or when it covers a whole item shorter than that.

Words that no item uses cannot match, so the array leaves out passages that are
interrupted by them too often to hold a match.  The benchmark is sent to the
tasks in blocks of bounded size; the documents are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tidemark.llm.corpus import documents, free_name, whole_text
from tidemark.session import table

WINDOW = 10
BLOCK_BYTES = 8 << 20  # of benchmark texts in one block
SHARD_BYTES = 16 << 20  # of document texts under one suffix array
PIECE = 4 << 20  # bytes split into words at once

# Words are runs of digits, ASCII letters and non-ASCII characters; letters
# lose their case, and all other bytes become spaces.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

SPAN = StructType().add("start", "long").add("end", "long")
FOUND = (
    StructType().add("n_words", "long").add("spans", ArrayType(SPAN)).add("items", ArrayType(StringType())).add("longest", "long")
)


def _codes(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Each word's number in the vocabulary, or 0."""
    line = text.translate(_WORDS)
    found, at = [np.zeros(0, np.int32)], 0
    while at < len(line):
        end = line.find(b" ", at + PIECE)
        end = len(line) if end < 0 else end
        words = line[at:end].split()
        found.append(np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words)))
        at = end
    return np.concatenate(found)


@dataclass(frozen=True)
class Items:
    """The words of some benchmark items, one after another.

    ``words`` holds -1 after each item; ``start`` is where each suffix that
    can match begins, ``least`` how many words have to agree there, and
    ``item`` the number of its item in ``ids``."""

    ids: np.ndarray
    vocabulary: dict[bytes, int]
    words: np.ndarray
    start: np.ndarray
    least: np.ndarray
    item: np.ndarray


def _items(ids: list[str | None], texts: list[bytes]) -> Items:
    vocabulary: dict[bytes, int] = {}
    for text in texts:
        for word in text.translate(_WORDS).split():
            vocabulary.setdefault(word, len(vocabulary) + 1)
    codes = [_codes(t, vocabulary) for t in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    least = np.minimum(sizes, WINDOW)
    suffixes = np.where(sizes > 0, sizes - least + 1, 0)  # a shorter rest cannot hold a match
    item = np.repeat(np.arange(len(texts)), suffixes)
    start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    words = np.concatenate([np.append(c, -1) for c in codes] or [np.zeros(0, np.int64)]).astype(np.int64)
    return Items(np.array(ids, object), vocabulary, words, start, least[item], item)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``words`` begin, sorted by their first ``depth``
    words at least: each round sorts by twice as many as the one before."""
    rank, known = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth and len(words) > 1:
        later = np.zeros(len(words), np.int64)
        later[:-known] = rank[known:] + 1
        key = rank * (max(int(rank.max()), len(words)) + 2) + later
        order = np.argsort(key, kind="stable")
        changes = np.concatenate([[False], key[order[1:]] != key[order[:-1]]])
        rank[order] = np.cumsum(changes)
        known *= 2
        if changes.sum() == len(words) - 1:
            break
    return order


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, with the number of their range."""
    sizes = high - low
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def longest_matches(words: np.ndarray, order: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix of ``items``, the place in ``words`` and the length of every
    match that is long enough, each as long as it can be."""

    def first_not_below(low: np.ndarray, high: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (searching := low < high).any():
            middle = (low + high) >> 1
            at = np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)
            below = words[at] < wanted
            low = np.where(searching & below, middle + 1, low)
            high = np.where(searching & ~below, middle, high)
        return low

    suffix = np.arange(len(items.start))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    found, depth = [(np.zeros(0, np.int64),) * 3], 0
    while len(suffix):
        wanted = items.words[items.start[suffix] + depth]
        next_low = first_not_below(low, high, wanted, depth)
        next_high = first_not_below(next_low, high, wanted + 1, depth)
        enough = items.least[suffix] <= depth
        for a, b in ((low, next_low), (next_high, high)):  # these agree no further
            owner, rank = _expanded(a[enough], b[enough])
            found.append((suffix[enough][owner], order[rank], np.full(len(owner), depth)))
        left = next_low < next_high
        suffix, low, high, depth = suffix[left], next_low[left], next_high[left], depth + 1
    return tuple(np.concatenate(c) for c in zip(*found))


def _worth_sorting(words: np.ndarray, shortest: int) -> np.ndarray:
    """Places in runs of at least ``shortest`` known words, and the 0 that
    ends each of them; ``words`` ends with 0."""
    ends = np.flatnonzero(words == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    long = ends - starts >= shortest
    return _expanded(starts[long], ends[long] + 1)[1]


def shard_matches(texts: list[bytes], items: Items) -> list[tuple[int, list, list, int]]:
    """``FOUND`` of every text of a shard."""
    codes = [_codes(t, items.vocabulary) for t in texts]
    words = np.concatenate([np.append(c, 0) for c in codes])
    ends = np.cumsum([len(c) + 1 for c in codes])
    kept = _worth_sorting(words, int(items.least.min(initial=WINDOW)))
    results = [(len(c), [], [], 0) for c in codes]
    if not len(kept) or not len(items.start):
        return results
    longest_item = int(np.diff(np.flatnonzero(items.words == -1), prepend=-1).max())
    sorted_words = words[kept].astype(np.int64)
    suffix, at, length = longest_matches(sorted_words, suffix_array(sorted_words, longest_item), items)
    at = kept[at]
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + length, minlength=len(words) + 1)
    hit = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
    begins, stops = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    span_text = np.searchsorted(ends, begins, "right")
    text = np.searchsorted(ends, at, "right")
    pairs = np.unique(text * (int(items.item.max()) + 1) + items.item[suffix])
    pair_text, pair_item = np.divmod(pairs, int(items.item.max()) + 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text, length)
    for i in np.unique(text).tolist():
        first = ends[i] - len(codes[i]) - 1
        mine = slice(*np.searchsorted(span_text, [i, i + 1]))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(begins[mine] - first, stops[mine] - first)]
        found = items.ids[pair_item[slice(*np.searchsorted(pair_text, [i, i + 1]))]]
        results[i] = len(codes[i]), spans, [name for name in found if name is not None], int(longest[i])
    return results


def _search(items: Items):
    """A function that looks for ``items`` in a column of texts."""

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        raws = texts.cast(pa.binary()).to_pylist()
        rows, at = [], 0
        while at < len(raws):
            end, size = at, 0
            while end < len(raws) and (end == at or size + len(raws[end]) <= SHARD_BYTES):
                size += len(raws[end])
                end += 1
            rows += shard_matches(raws[at:end], items)
            at = end
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kinds = [pa.int64(), pa.list_(span), pa.list_(pa.string()), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)]
        return pa.StructArray.from_arrays(columns, FOUND.names)

    return found


def _words_in(spans: Column) -> Column:
    """Words covered by spans that may overlap."""

    def step(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["n"] + new).alias("n"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, step, lambda seen: seen["n"])


def add_contamination(docs: DataFrame, benchmark: DataFrame, into: str) -> DataFrame:
    """``docs`` with the struct column ``into``: ``n_words``, ``n_hit`` (words
    inside a match), ``spans`` (where the matches lie, in words), ``items``
    (ids of the items found, as strings) and ``longest`` (words of the longest
    match).

    ``benchmark`` holds ``item_id`` and ``text``.  Null and empty texts have no
    words and match nothing.  An item without an id counts in ``n_hit`` but has
    no place in ``items``; an id that several items share is listed once.  Every
    block of a large benchmark is one more column over the same scan."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    names = []
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        rows = part.select(F.col("item_id").cast("string"), whole_text()).collect()  # at most about BLOCK_BYTES
        names.append(free_name(docs, f"found_{block}"))
        items = _items([r[0] for r in rows], [r[1].encode("utf-8") for r in rows])
        docs = docs.withColumn(names[-1], _search(items)(whole_text()))
    spans, found = (F.flatten(F.array(*[F.col(f"{n}.{field}") for n in names])) for field in ("spans", "items"))
    longest = reduce(F.greatest, [F.col(f"{n}.longest") for n in names], F.lit(0).cast("long"))
    result = F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"),
        _words_in(spans).alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(found)).alias("items"),
        longest.alias("longest"),
    )
    return docs.withColumn(into, result).drop(*names)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold nothing of the benchmark, with their
    columns unchanged."""
    found = free_name(docs, "contamination")
    return add_contamination(docs, benchmark, found).filter(F.col(f"{found}.n_hit") == 0).drop(found)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What of the benchmark stands in each document."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = add_contamination(docs, table(spark, folder, "benchmark"), "found").select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"),
    )
