"""Benchmark passages in documents against a search for every window.  All
texts are made up."""

import random
import re
from collections import defaultdict

import numpy as np

from tidemark.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    results = []
    for w in map(words, texts):
        hit, found = [False] * len(w), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    found |= windows[tuple(w[i : i + size])]
                    hit[i : i + size] = [True] * size
        results.append((len(w), sum(hit), sorted(str(i) for i in found if i is not None)))
    return results


def test_equals_searching_every_window(spark, monkeypatch):
    rng = random.Random(8)

    def prose(n):
        return " ".join(rng.choice("ab Cd éf gh 漢 x1 7".split()) + rng.choice(["", ",", "!"]) for _ in range(n))

    items = [(i, prose(rng.randint(1, 40))) for i in range(12)]
    items += [(20, prose(9)), (21, items[3][1]), (22, None), (23, "..."), (None, prose(30)), (24, "z " * 25), (25, "Q7")]
    texts = [None, "", "?!", "q7", "Z" + " z" * 40, "z " * 24, prose(4000)]
    for _ in range(80):
        text = items[rng.randrange(12)][1].split()
        texts.append(prose(rng.randint(0, 60)) + " " + " ".join(text[rng.randrange(8) :]).upper() + " " + prose(5))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found_0 int").coalesce(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (contamination.BLOCK_BYTES, 200):  # one block, then several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = contamination.add_contamination(docs, bench, "c").select("doc_id", "c.*").orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected(texts, items)
    clean = contamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not hit for _, hit, _ in expected(texts, items)) > 0
    assert contamination.remove_contaminated(docs, bench.limit(0)).count() == len(texts)
    assert contamination.remove_contaminated(docs.limit(0), bench).count() == 0


def test_longest_match_and_its_place():
    items = contamination._items(["a"], [b"k l " + b" ".join(b"w%d" % i for i in range(30))])
    text = b"x y " + b" ".join(b"w%d" % i for i in range(5, 25)) + b" w3"
    assert contamination.shard_matches([b"", text], items)[1] == (23, [{"start": 2, "end": 22}], ["a"], 20)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 400):
        words = rng.integers(0, 3, size)
        order = contamination.suffix_array(words, size)
        suffixes = [words[i:].tolist() for i in order]
        assert suffixes == sorted(suffixes)
