import hashlib
import random
from collections import Counter

import numpy as np

from tidemark.llm.repeats import CHECK, LENGTH, remove_repeats, repeated_strings, text_strings


def expected(texts):
    """Count every 400-byte string and cut all bytes of repeated ones."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + LENGTH] for r in raws for i in range(len(r) - LENGTH + 1))
    results = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - LENGTH + 1):
            if seen[r[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        results.append((sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return results


def test_equals_counting_every_string(spark):
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passage, long = prose(700), prose(3000)
    edited = long[:1000] + "X" + long[1001:1380] + "Y" + long[1381:]
    texts = [
        None, "", prose(399), passage, prose(50) + passage + prose(80), passage[100:550] + prose(900), long, edited,
        prose(200) + long[500:1500] + passage[:420] + prose(90), "a" * 1000, "ab" * 230, prose(30) * 20, long,
        passage[:399] + "!", prose(10) + passage[300:699],
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    got = [(rows[i].n_removed, rows[i].n_spans, hashlib.sha256(rows[i].kept).hexdigest()) for i in range(len(texts))]
    assert got == expected(texts)


def test_repeated_rows_are_copies_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, "word " * 200), (1, "word " * 200), (None, "short")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(5, 0), (1000, 1000), (1000, 1000)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_different_strings_with_one_hash_stay(spark):
    # To base 1 a hash only sums the bytes, so made-up anagrams collide.
    texts = [b"ab" * (LENGTH // 2), b"ba" * (LENGTH // 2), b"ab" * (LENGTH // 2)]
    hashes = [[int(text_strings(t, np.array([0]), base).view(np.int64)[0]) for base in (1, CHECK)] for t in texts]
    assert hashes[0][0] == hashes[1][0]
    strings = spark.createDataFrame([(i, *h, 1) for i, h in enumerate(hashes)], "row long, code long, check long, span long")
    assert sorted(r.row for r in repeated_strings(strings).collect()) == [0, 2]
    assert repeated_strings(strings.where("row < 2")).count() == 0
