"""Fill-in-middle forms against a plain version.  All texts are made up."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import middle

MARKS = ("<P>", "<S>", "<M>")


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, gap, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(gap), f"<S>{suffix}<P>{prefix}<M>{gap}"
    return len(units), "psm", len(prefix), len(gap), f"<P>{prefix}<S>{suffix}<M>{gap}"


def test_equals_cutting_lists_of_units(spark):
    rng = random.Random(6)
    pieces = ["word", "Ab", "é", "漢字", "🙂", " ", "\n", "<", "<S", "P>", "7", "x"]
    texts = [None, "", "a", "é", "one<S>two", "<", "🙂" * 70, "letters" * 20000]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (9, texts[9], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, middle string").coalesce(2)
    cut = middle.add_fill_in_middle(docs, "cut")
    back = middle.restored_text(F.col("cut.output"), F.col("cut.form"))
    found = cut.select("doc_id", "text", "cut.*", back.alias("back")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:] == (*expected(r.doc_id, r.text), r.text or "")
    moved = middle.fill_in_middle(docs)
    assert moved.columns == docs.columns and moved.count() == len(rows)
    assert middle.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_equal_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        codes = rng.integers(0, 4, size).astype(np.uint8)
        matrix = middle.WaveletMatrix(codes, 2)
        for code in range(4):
            counts = np.concatenate([[0], np.cumsum(codes == code)])
            assert (matrix.rank(code, np.arange(size + 1)) == counts).all()
