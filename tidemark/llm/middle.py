"""Fill-in-middle examples: a text is cut into prefix, middle and suffix, and
the middle moves to the end, so that a model learns to fill gaps.

Cuts fall between units (a run of letters, or any other single character), so
no word is split.  The bytes of many texts are classified at once and kept in
a wavelet matrix.  Its ranks count how many characters of a class stand before
a place; the ranks of the two classes that begin a unit add up to the number
of units, and bisection on that sum finds where a given unit begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import documents, free_name, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
GROUP_BYTES = 4 << 20  # texts that share a wavelet matrix; a longer text has its own

# Classes of bytes: inside a character, a character that is no letter, the
# first letter of a run, a further letter.
INSIDE, OTHER, FIRST_LETTER, NEXT_LETTER = range(4)
_CLASSES = np.full(256, OTHER, np.uint8)
_CLASSES[0x80:0xC0] = INSIDE
for _letters in (slice(ord("A"), ord("Z") + 1), slice(ord("a"), ord("z") + 1)):
    _CLASSES[_letters] = NEXT_LETTER

CUTS = "n long, form string, prefix_chars long, middle_chars long, output string"


class WaveletMatrix:
    """Ranks over a sequence of small codes, one row of bits for each bit of
    the codes.  A row takes a quarter of a byte for each code."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.first: dict[int, int] = {}  # where each code's run begins after the last row
        for bit in reversed(range(bits)):
            ones = codes >> bit & 1 == 1
            packed = np.zeros(len(codes) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((packed, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])
        self.bits = bits
        for code in range(1 << bits):
            self.first[code] = self._descend(code, np.zeros(1, np.int64))[0]

    def _descend(self, code: int, at: np.ndarray) -> np.ndarray:
        for (packed, before, zeros), bit in zip(self.rows, reversed(range(self.bits))):
            word, place = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << place) - np.uint64(1)))
            at = zeros + ones if code >> bit & 1 else at - ones
        return at

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before each place."""
        return self._descend(code, at) - self.first[code]


class Units:
    """Units and characters of several texts that lie one after another."""

    def __init__(self, texts: list[bytes]):
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        kinds = _CLASSES[np.frombuffer(b"".join(texts), np.uint8)]
        begins = kinds == NEXT_LETTER
        begins[1:] &= kinds[:-1] != NEXT_LETTER
        own = self.starts[self.starts < self.ends]
        begins[own] = kinds[own] == NEXT_LETTER
        kinds[begins] = FIRST_LETTER
        self.matrix = WaveletMatrix(kinds, 2)
        self.before = self.units_before(self.starts)
        self.counts = self.units_before(self.ends) - self.before

    def units_before(self, at: np.ndarray) -> np.ndarray:
        return self.matrix.rank(OTHER, at) + self.matrix.rank(FIRST_LETTER, at)

    def characters_before(self, at: np.ndarray) -> np.ndarray:
        return at - self.matrix.rank(INSIDE, at)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place after the first ``units`` units of each text: the last
        one that has no more units before it."""
        low, high, wanted = self.starts.copy(), self.ends.copy(), self.before + units
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.units_before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, np.minimum(high, middle - 1))
        return low


def _cut(texts: list[bytes], draws: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> list[tuple]:
    """``CUTS`` of each text; ``draws`` holds two random numbers for each."""
    units = Units(texts)
    places = np.sort(draws % (units.counts[:, None] + 1), axis=1)
    ends = [units.after(places[:, i]) for i in range(2)]
    counted = [units.characters_before(at) for at in (units.starts, *ends)]
    rows = []
    for i, text in enumerate(texts):
        n = int(units.counts[i])
        if plain[i]:
            rows.append((n, "plain", None, None, text))
            continue
        first, second = (int(at[i] - units.starts[i]) for at in ends)
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        parts = [PREFIX.encode(), prefix, SUFFIX.encode(), suffix]
        if suffix_first[i]:
            parts = parts[2:] + parts[:2]
        output = b"".join([*parts, MIDDLE.encode(), middle])
        chars = (int(counted[k + 1][i] - counted[k][i]) for k in range(2))
        rows.append((n, "spm" if suffix_first[i] else "psm", *chars, output))
    return rows


def add_fill_in_middle(
    docs: DataFrame, into: str, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """``docs`` with the struct column ``into``: ``n`` (units of the text),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or
    'plain' for texts that stay as they are: those not drawn, empty or null
    ones, and those that hold one of the marks, which could not be told from
    ours.  Cuts and form follow from ``seed`` and ``doc_id`` alone, so reruns
    agree and rows with equal ids and texts are cut alike; a null id counts as
    an empty one."""

    @F.arrow_udf(CUTS)
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        draws = np.frombuffer(bytes.fromhex("".join(d[:32] for d in digests.to_pylist())), ">u4").reshape(-1, 4).astype(np.int64)
        marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
        raws = texts.cast(pa.binary()).to_pylist()
        sizes = np.array([len(r) for r in raws], np.int64)
        plain = (sizes == 0) | marked.astype(bool) | (draws[:, 2] % 100 >= moved_percent)
        suffix_first = draws[:, 3] % 100 < suffix_first_percent
        group = np.cumsum(sizes) // GROUP_BYTES
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(raws)]]) if raws else [0]
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            rows += _cut(raws[a:b], draws[a:b, :2], plain[a:b], suffix_first[a:b])
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)]
        columns[-1] = columns[-1].cast(pa.string())
        return pa.StructArray.from_arrays(columns, [field.split()[0] for field in CUTS.split(", ")])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.withColumn(into, cut(whole_text(), digest))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an output was made.  The marks cannot begin inside
    the text, so the first one found is always ours."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, len(first) + 1, F.length(output))
        one = F.substring_index(body, second, 1)
        rest = F.substring(body, F.length(one) + len(second) + 1, F.length(body))
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substring(rest, F.length(two) + len(MIDDLE) + 1, F.length(rest))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with each text replaced by its fill-in-middle form."""
    name = free_name(docs, "middle")
    return add_fill_in_middle(docs, name, seed).withColumn("text", F.col(f"{name}.output")).drop(name)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut, with digests of the result and of the text
    read back from it."""
    cut = add_fill_in_middle(documents(spark, folder).select("doc_id", "text"), "cut").select("doc_id", "cut.*")
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
