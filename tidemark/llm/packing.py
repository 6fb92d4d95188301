"""Best-fit packing of documents into training sequences of fixed capacity.

A sequence holds at most one document of each source and at most one of each
group of copies, so that no sequence is dominated by one voice or repeats
itself.  Open sequences are kept in order of the room they have left and carry
bitmaps of their sources and copy groups.  A document goes to the first
sequence with enough room, or to the next one up until neither bitmap
conflicts: the tightest sequence that may take it.

Texts longer than the capacity are cut; whole pieces fill sequences of their
own and the rest is packed like a document.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tidemark.llm.corpus import documents, free_name, whole_text

CAPACITY = 8192  # code points
GROUP_ROWS = 4096
GROUP_CHARS = 32_000_000


def best_fit(sizes: list[int], sources: list[int], copies: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and offset for each item, largest items first.

    ``sources`` and ``copies`` hold bit numbers, -1 for none."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    rooms: list[tuple[int, int]] = []  # (room left, sequence), in order
    bitmaps: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source = 1 << sources[item] if sources[item] >= 0 else 0
        copy = 1 << copies[item] if copies[item] >= 0 else 0
        at = bisect_left(rooms, (sizes[item], -1))
        while at < len(rooms):
            held = bitmaps[rooms[at][1]]
            if not (held[0] & source or held[1] & copy):
                break
            at += 1
        if at == len(rooms):
            room, sequence = capacity, len(bitmaps)
            bitmaps.append((0, 0))
        else:
            room, sequence = rooms.pop(at)
        placed[item] = sequence, capacity - room
        bitmaps[sequence] = bitmaps[sequence][0] | source, bitmaps[sequence][1] | copy
        if room > sizes[item]:
            insort(rooms, (room - sizes[item], sequence))
    return placed


def _bits(values: pa.ChunkedArray, shared_only: bool) -> list[int]:
    """A bit number for each distinct value, -1 for null and, if
    ``shared_only``, for values that occur once."""
    codes = values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    if not shared_only or not len(codes):
        return codes.tolist()
    often = np.bincount(codes + 1)[codes + 1] > 1
    bit = np.cumsum(np.bincount(codes[often] + 1, minlength=codes.max() + 2) > 0) - 1
    return np.where(often & (codes >= 0), bit[codes + 1], -1).tolist()


def pack(
    docs: DataFrame,
    into: str = "packed",
    capacity: int = CAPACITY,
    copies: Column | None = None,
    size: Column | None = None,
    cut: bool = False,
) -> DataFrame:
    """The rows of ``docs``, once per piece, with the struct column ``into``:
    ``sequence``, ``offset`` in the sequence, and ``start`` and ``length`` of
    the piece in the text, all in code points.

    ``copies`` names a document's group of copies; by default documents with
    equal texts are copies.  ``size`` is the length of the text unless given.
    With ``cut``, ``text`` holds only the piece (a null text: the empty one);
    otherwise every piece carries a copy of the whole row.
    Rows are packed in random groups of about four thousand, few enough for
    one task whatever the corpus holds.  A null source or an empty text
    conflicts with nothing; an empty text is a piece of length 0."""
    extra = {name: free_name(docs, name) for name in ("pack_size", "pack_copies", "pack_source", "pack_group")}
    length = F.length(whole_text()) if size is None else size
    group_of = F.when(length > 0, F.xxhash64("text")) if copies is None else copies
    source = F.col("source") if "source" in docs.columns else F.lit(None)
    marked = docs.withColumns(
        {
            extra["pack_size"]: length.cast("long"),
            extra["pack_copies"]: group_of.cast("string"),
            extra["pack_source"]: source.cast("string"),
        }
    )
    rows, chars = marked.agg(F.count("*"), F.coalesce(F.sum(extra["pack_size"]), F.lit(0))).first()
    groups = max(-(-rows // GROUP_ROWS), -(-chars // GROUP_CHARS), 1)
    key = F.pmod(F.xxhash64("doc_id", extra["pack_copies"], extra["pack_size"]), F.lit(groups))
    marked = marked.withColumn(extra["pack_group"], key)
    place = StructType()
    for name in ("sequence", "offset", "start", "length"):
        place.add(name, LongType() if name == "sequence" else IntegerType())
    names = [extra[n] for n in ("pack_size", "pack_copies", "pack_source")]
    columns, fields = docs.columns, place.names

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order = [("doc_id", "ascending"), (names[0], "ascending"), (names[1], "ascending")]
        table = table.sort_by(order)
        sizes = table.column(names[0]).to_numpy()
        whole = np.maximum(-(-sizes // capacity) - 1, 0)  # pieces before the last
        spots = best_fit(
            (sizes - whole * capacity).tolist(),
            _bits(table.column(names[2]), False),
            _bits(table.column(names[1]), True),
            capacity,
        )
        row = np.repeat(np.arange(len(sizes)), whole + 1)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(whole + 1) - whole - 1, whole + 1)
        last = piece == whole[row]
        sequence, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int32)
        sequence[last], offset[last] = np.array(spots, np.int64).reshape(-1, 2).T
        used = max((s for s, _ in spots), default=-1) + 1
        sequence[~last] = used + np.arange((~last).sum())
        start = piece * capacity
        places = [
            pa.array(sequence + (key[0].as_py() << 32)),
            pa.array(offset),
            pa.array(start.astype(np.int32)),
            pa.array(np.where(last, sizes[row] - start, capacity).astype(np.int32)),
        ]
        texts = table.column("text").to_pylist() if cut else []
        if cut:  # before rows are repeated, which would copy a long text for every piece
            table = table.drop_columns("text").append_column("text", pa.nulls(len(sizes), pa.string()))
        kept = table.select(columns).take(pa.array(row))
        if cut:
            pieces = [(texts[r] or "")[a : a + capacity] for r, a in zip(row.tolist(), start.tolist())]
            kept = kept.set_column(columns.index("text"), "text", pa.array(pieces, pa.string()))
        return kept.append_column(into, pa.StructArray.from_arrays(places, fields))

    schema = StructType([*docs.schema.fields]).add(into, place)
    return marked.groupBy(extra["pack_group"]).applyInArrow(packed, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes."""
    docs = documents(spark, folder)
    light = docs.select(
        "doc_id", "source", F.length(whole_text()).alias("n_chars"), F.xxhash64(whole_text()).alias("copies")
    )
    copies = F.when(F.col("n_chars") > 0, F.col("copies"))
    packed = pack(light, copies=copies, size=F.col("n_chars"))
    return packed.select("doc_id", "source", "copies", "packed.*")


def packed_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with their texts: ``sequence``, ``offset``, ``doc_id``,
    ``start``, ``length``, ``source`` and ``text``.  Joined in order of
    ``offset``, the texts of a sequence are one training sequence."""
    place = free_name(docs, "packed")
    packed = pack(docs.select("doc_id", "source", "text"), into=place, capacity=capacity, cut=True)
    return packed.select(f"{place}.sequence", f"{place}.offset", "doc_id", f"{place}.start", f"{place}.length", "source", "text")
