"""Small cases for the corpus operators.  All texts, names, numbers and
credentials are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, fingerprints, mixing, packing, pii, quality, secrets, sharding, simhash_groups

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
ACCEPT_ALL = quality.QualityModel(np.zeros(quality.SLOTS, np.float32), 0.0, 50.0, 0.1)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [None, "", "   \n", "one", words(rng, 20000), *[words(rng, rng.randint(5, 400)) for _ in range(60)]]
    texts += [texts[10]] * 30 + [texts[11] + " more"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, texts[12], None, None, None, None)], DOCS).coalesce(3)


def test_quality_measures():
    text = "a b\n\na b\n# c\n" + "one two three four five six seven eight " * 2
    n_words, chars, symbols, lines, repeated, failed, _, kept = quality.measure(text, ACCEPT_ALL)
    assert (n_words, symbols, lines, repeated) == (22, 1, 1, 16)
    assert chars == len(re.sub(r"\s", "", text)) and failed and not kept
    assert quality.measure(None, ACCEPT_ALL)[:6] == (0, 0, 0, 0, 0, True)


def test_quality_classifier_learns_and_keeps_columns(spark, docs):
    rng = random.Random(1)
    good = [(i, words(rng, 60), 1) for i in range(0, 200, 2)]
    bad = [(i, "".join(rng.choice("xyz0 ") for _ in range(300)), 0) for i in range(1, 200, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    unseen = [quality.measure(words(rng, 60), model)[6] for _ in range(20)]
    junk = [quality.measure("".join(rng.choice("xyz0 ") for _ in range(300)), model)[6] for _ in range(20)]
    assert min(unseen) > 0.5 > max(junk)
    kept = quality.keep_good(docs, ACCEPT_ALL)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_quality_with_three_labelled_rows_accepts_texts(spark):
    rng = random.Random(2)
    rows = spark.createDataFrame([(i, words(rng, 60), i % 2) for i in range(3)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert quality.keep_good(rows, model).count() == 3


def test_anchors_are_shared_by_close_fingerprints():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) ^ np.uint64(1 << 40)
    assert all(set(x) & set(y) for x, y in zip(simhash_groups.anchors(a, 1), simhash_groups.anchors(b, 1)))


def test_linked_fingerprints_equal_all_comparisons(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = {0, *base}
    for b in base[:10]:  # chains and crowds of neighbours
        for _ in range(25):
            b ^= 1 << rng.randrange(64)
            prints.add(b)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")

    def groups(links):
        root = {p: p for p in signed}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in signed}

    wanted = groups(
        (signed[i], signed[j]) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2
    )
    links = simhash_groups.linked_fingerprints(frame, 2)
    assert groups(tuple(r) for r in links.collect()) == wanted
    roots = dict(tuple(r) for r in simhash_groups.component_roots(links).collect())
    assert {p: roots.get(p, p) for p in signed} == wanted
    with pytest.raises(ValueError):
        simhash_groups.linked_fingerprints(frame, 3)


def test_near_duplicates_keep_one_of_each(docs):
    groups = simhash_groups.near_duplicate_groups(docs)
    assert groups.count() == docs.count()
    named = {r.doc_id: r.component_id for r in groups.collect()}
    assert named[70] == named[80] == 10 and named[2] == named[1] == 0
    kept = [r.doc_id for r in simhash_groups.keep_one_of_each(docs).collect()]
    assert 10 in kept and 70 not in kept and kept.count(9) == 1 and None in kept


def test_personal_data_formats_and_redaction(spark):
    text = "é mail a.b+c@mail.example.org, 10.0.0.255 or 300.1.1.1; +1 (200) 555-0100 4111-1111-1111-1111 end"
    frame = spark.createDataFrame([(1, text, 5, "k"), (2, None, None, "k"), (3, "1" * 50000, 1, "k")], "doc_id long, text string, n_chars long, spans string")
    found = pii.add_personal_spans(frame, pii.NumberModel(None, None), "found").orderBy("doc_id").collect()
    cut = lambda spans: [text[s["start"] : s["end"]] for s in spans]
    assert cut(found[0].found.email) == ["a.b+c@mail.example.org"] and cut(found[0].found.ip) == ["10.0.0.255"]
    assert cut(found[0].found.card) == []  # the phone pattern's digits and the card's form one chain
    clean = pii.redact(frame, pii.NumberModel(None, None)).orderBy("doc_id").collect()
    assert clean[0].text.startswith("é mail [EMAIL], [IP] or 300.1.1.1;") and clean[0].n_chars == len(clean[0].text)
    assert clean[1].text is None and clean[2].text == "1" * 50000 and clean[0].spans == "k"


def test_trees_add_personal_data_outside_the_formats(spark, docs):
    # made-up numbers and addresses
    text = "phone (200) 555-0147 or jane [at] mail [dot] org, IBAN GB00 ABCD 1234 5678 9012 34; on 2021-03-04 order 48213377 came"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    clean = pii.redact(frame, pii.fit_numbers(docs)).first().text
    assert clean == "phone [NUMBER] or [ADDRESS], IBAN [ACCOUNT]; on 2021-03-04 order 48213377 came"


def test_secrets_without_forest_are_assigned_values(spark):
    text = 'see /usr/lib/python3.11/site-packages1 password=0123abcd4567ef89ab token = "a1b2c3d4e5f6a7b8c9d0"'
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = secrets.add_secrets(frame, None, [], "found").orderBy("doc_id").collect()
    assert [text[s.start : s.end] for s in rows[0].found] == ["0123abcd4567ef89ab", "a1b2c3d4e5f6a7b8c9d0"]
    assert rows[1].found == []


@pytest.fixture(scope="module")
def secret_forest(docs):
    return secrets.fit_findings(docs, [])


def found_secrets(spark, forest, text):
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [text[s.start : s.end] for s in secrets.add_secrets(frame, forest, [], "found").first().found]


def test_forest_finds_unnamed_keys_and_leaves_hashes(spark, secret_forest):
    # made-up keys and hashes
    key, token, digest = "q7RzX2mVb9LkT4wYc8NdJ3sPf6HgA1uE", "5be1c07d92fa4386e0b7d14c98a3f26510e7bd4a", "0d9a3c71e5b84f26a7c0e19d53b8f4621ce7a05d"
    text = f'we used {key} here; see {digest} and /usr/share/fonts/truetype2 too, token = "{token}", file hash token = "{digest}"'
    assert found_secrets(spark, secret_forest, text) == [key, token]


def test_assigned_values_of_any_form_are_judged(spark, secret_forest):
    # made-up passwords
    text = """password = "Tr0ub4dor&3" passphrase: 'wobbly otter paints fences' https://a.example/?pwd=k!7&z&page=2
    password = os.environ["PASSWORD"], token: None"""
    assert found_secrets(spark, secret_forest, text) == ["Tr0ub4dor&3", "wobbly otter paints fences", "k!7&z"]


def test_common_words_cover_every_language(spark):
    texts = ["".join(f" {a}{b}house" for a in "abcdefghijk" for b in "abcdefghijk")] * 95 + ["überall größe"] * 4 + ["rarely", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = secrets.common_words(frame, share=0.03)
    assert {"überall", "größe", "aahouse"} < set(words) and "rarely" not in words


def test_targets_are_capped_and_shared():
    sources = mixing.share_targets([("b", 1000), (None, 10), ("a", 100), ("c", 0)])
    assert [s.name for s in sources] == ["a", "b", "c", None]
    assert [s.target for s in sources] == [300, 780, 0, 30]
    quotas = np.array([7, 0, 90, 3])
    split = mixing.split_quotas(quotas, 5, np.random.default_rng(0))
    assert (split.sum(0) == quotas).all() and (split.sum(1) == 20).all()


def test_mix_repeats_whole_rows(docs):
    mixed = mixing.mix(docs, shards=4)
    assert mixed.columns == docs.columns
    counts = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert counts <= 6  # three passes; one row of the table is there twice
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs, shards=4).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packing_keeps_texts_whole(docs):
    pieces = packing.packed_texts(docs, capacity=1000).collect()
    whole = {}
    for p in sorted((p for p in pieces if p.doc_id is not None and p.doc_id != 9), key=lambda p: (p.doc_id, p.start)):
        whole[p.doc_id] = whole.get(p.doc_id, "") + p.text
    wanted = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None and r.doc_id != 9}
    assert whole == wanted
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence, []).append(p)
    for held in sequences.values():
        held = sorted((p for p in held if p.length), key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *[p.length for p in held]])[:-1].tolist()
        assert sum(p.length for p in held) <= 1000
        named = [p.source for p in held if p.source]
        assert len(named) == len(set(named))


def test_best_fit_takes_the_tightest_compatible_sequence():
    placed = packing.best_fit([70, 60, 30, 30], [0, 1, 0, 2], [-1] * 4, 100)
    assert placed == [(0, 0), (1, 0), (1, 60), (0, 70)]


def test_chat_round_trip(spark):
    turns = [(1, 1, "assistant", "</s>[INST] é <\\s> <|im_end|>"), (1, 0, "us\ner\\n", "<s>hi</s>\n"), (2, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert chat.read_turns(rows[1].text) == [("us\ner\\n", "<s>hi</s>\n"), ("assistant", turns[0][3])]
    assert chat.learned_text(rows[1].text, rows[1].loss) == turns[0][3] and rows[1].text.count("</s>") == 2
    assert chat.read_turns(rows[2].text) == [("", "")] and rows[2].loss == []


def test_fingerprints_depend_on_the_text_alone(docs):
    rows = fingerprints.fingerprints(docs.select("doc_id", "text", "kept")).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r.fingerprint for r in rows}
    assert by_id[10] == by_id[70] and by_id[0] == by_id[1] == by_id[2] == 0
    prints = {r.fingerprint for r in rows}
    frame = docs.sparkSession.createDataFrame([(p,) for p in prints] + [(p ^ 0b1011,) for p in prints], "fingerprint long")
    near = {tuple(r) for r in fingerprints.within_radius(frame, frame, 3).collect()}
    every = [r.fingerprint for r in frame.distinct().collect()]
    assert near == {(a, b) for a in every for b in every if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_shards_hold_equal_bytes(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, rng.randint(1, 60)), rng.choice(["en", None]), f"s{rng.randint(0, 3)}", None, None) for i in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and len(sizes) == 5 and sizes.max() < 1.02 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), 5).count() == 0


def test_a_very_long_text_is_packed_in_pieces(spark):
    text = "".join(chr(97 + i % 26) for i in range(10_000_019))
    frame = spark.createDataFrame([(1, "a", text), (2, "b", None)], "doc_id long, source string, text string")
    pieces = packing.packed_texts(frame).withColumn("size", F.length("text")).orderBy("doc_id", "start")
    rows = pieces.select("doc_id", "start", "length", "size", F.left("text", F.lit(1)).alias("first")).collect()
    assert len(rows) == -(-len(text) // packing.CAPACITY) + 1 and rows[-1].size == 0
    assert all(r.size == r.length and r.first == text[r.start] for r in rows[:-1])
    assert sum(r.size for r in rows) == len(text)


def test_formats_equal_a_search_with_plain_patterns(spark):
    """Many matches in one text, more than are folded at once."""
    rng = random.Random(12)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "+49 30 1234567", "+1", "ü", " ", "mail", "@"]
    texts = [" ".join(rng.choice(parts) for _ in range(n)) for n in (0, 5, 300, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.add_personal_spans(rows, pii.NumberModel(None, None), "s").orderBy("doc_id").collect()
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for text, row in zip(texts, found):
        assert [(s.start, s.end) for s in row.s.email] == [m.span() for m in re.finditer(email, text)]
        ips = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
        assert [(s.start, s.end) for s in row.s.ip] == [m.span() for m in ips if max(map(int, m[0].split("."))) < 256]
        phones = [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)]
        phones = [m for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [(s.start, s.end) for s in row.s.phone] == [m.span() for m in phones]


def test_bisection_counts_the_ends_reached(spark):
    for ends in ([0, 0, 3, 3, 9], [1], [2, 4, 4, 4, 4, 8, 8]):
        rows = spark.range(11).select(mixing._reached(F.lit(ends), F.col("id"), len(ends)).alias("n"), "id").collect()
        assert all(r.n == sum(e <= r.id for e in ends) for r in rows)


def test_many_empty_texts_are_shared_out(spark, tmp_path):
    rows = [(i, None if i % 2 else f"text number {i}", "en", "s", None, "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("kept", "shard")
    placed = sharding.assign_shards(docs, 4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 2000 and len(sizes) == 4 and sizes.max() < 1.1 * sizes.min()
    sharding.write_shards(docs, f"{tmp_path}/out", 4000)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == 2000 and back.select("_shard").distinct().count() > 1
