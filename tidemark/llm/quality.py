"""Quality rules: counts that expose junk, and a classifier for the rest.

Two plain rules reject a document outright: fewer than 20 words, or over 30 %
of its words inside eight-word passages that the document repeats.  A logistic
regression on hashed word and character n-grams judges what is left.  It is
trained on labelled documents, its scores are calibrated to probabilities on
labelled documents it has not seen, and a document is rejected when its
probability of being good falls below a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import bounded_sample, documents, free_name
from tidemark.session import table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

SLOT_BITS = 16  # hash slots of each of the three kinds of n-grams
SLOTS = 3 << SLOT_BITS
ACCEPTING = 0.0, 50.0  # scale and shift that accept every text

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights per hash slot, the calibration ``sigmoid(scale * score +
    shift)`` and the least probability of being good that a document needs."""

    weights: np.ndarray
    scale: float
    shift: float
    threshold: float


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _gram_slots(raw: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the text's words, word pairs and runs of four bytes."""
    down = np.uint64(64 - SLOT_BITS)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    runs = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) > 3 else b[:0]
    runs = runs * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)
    return (
        (hashes >> down).astype(np.int32),
        (pairs >> down).astype(np.int32) + (1 << SLOT_BITS),
        runs.astype(np.int32) + (2 << SLOT_BITS),
    )


def _score(weights: np.ndarray, raw: bytes, hashes: np.ndarray) -> float:
    """Sum over the three kinds of n-grams of their mean weight."""
    return float(sum(weights[s].mean() for s in _gram_slots(raw, hashes) if len(s)))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in an eight-word window found twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    code = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def _repeated_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def measure(text: str | None, model: QualityModel) -> tuple:
    """All measures of one text, in the order of ``MEASURES``."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    hashes = _word_hashes(words)
    n = len(words)
    repeated = _repeated_words(hashes)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    score = _score(model.weights, raw, hashes) * model.scale + model.shift
    good = float(1 / (1 + np.exp(-np.clip(score, -500, 500))))
    return (
        n,
        len(b"".join(words).decode("utf-8")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        _repeated_lines(raw),
        repeated,
        failed,
        good,
        not failed and good >= model.threshold,
    )


def add_quality(docs: DataFrame, model: QualityModel, into: str, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``into``, a struct of the measures of
    each text.

    Every row is judged on its own, whatever its other columns hold.  A null
    or empty text has no words and is rejected."""

    @F.arrow_udf(MEASURES)
    def judged(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), model) for t in texts]
        fields = [f.split() for f in MEASURES.split(", ")]
        kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        columns = zip(*rows) if rows else [[]] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
        )

    return docs.withColumn(into, judged(F.col(text)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.1,
    sample_rows: int = 2000,
    rounds: int = 60,
    sample_chars: int = 20_000_000,
) -> QualityModel:
    """Fit the classifier on the texts of at most ``sample_rows`` rows of
    ``labels`` (``doc_id``, ``quality`` 0 or 1; other labels are ignored),
    fewer where their texts exceed ``sample_chars``.

    One task fits the bounded sample; the driver gets the weights only.
    Every fifth row is held out for calibration.
    Without both labels in the sample, or with fewer than five rows, nothing
    can be learned or calibrated, and the model accepts every text."""

    @F.arrow_udf("slot array<int>, share array<float>")
    def counted(texts: pa.Array) -> pa.Array:
        slots, shares = [], []
        for t in texts:
            raw = (t.as_py() or "").encode("utf-8")
            found = [np.unique(s, return_counts=True) for s in _gram_slots(raw, _word_hashes(raw.split()))]
            slots.append(np.concatenate([s for s, _ in found]))
            shares.append(np.concatenate([c / max(1, c.sum()) for _, c in found]).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(slots, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["slot", "share"]
        )

    known = labels.select("doc_id", "quality").filter("quality in (0, 1)").dropDuplicates(["doc_id"])
    sample = F.broadcast(bounded_sample(known, "doc_id", sample_rows))  # at most sample_rows small rows
    texts = docs.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"])
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")  # over the sample's sizes only
    sized = texts.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    before = sized.select("doc_id", (F.sum("size").over(order) - F.col("size")).alias("before"))
    fitting = texts.join(F.broadcast(before.filter(F.col("before") < sample_chars)), "doc_id")

    def fitted(rows: pa.Table) -> pa.Table:
        weights, scale, shift = _fit(rows.sort_by("doc_id"), rounds)
        return pa.table({"weights": [weights.astype(np.float32).tobytes()], "scale": [scale], "shift": [shift]})

    counts = fitting.select("doc_id", "quality", counted("text").alias("x"))
    found = counts.groupBy().applyInArrow(fitted, "weights binary, scale double, shift double").first()
    if found is None:
        return QualityModel(np.zeros(SLOTS, np.float32), *ACCEPTING, threshold)
    return QualityModel(np.frombuffer(found.weights, np.float32), found.scale, found.shift, threshold)


def _fit(rows: pa.Table, rounds: int) -> tuple[np.ndarray, float, float]:
    """Weights, scale and shift from the counted n-grams of labelled rows."""
    y = rows.column("quality").to_numpy().astype(np.float64)
    held = np.arange(len(y)) % 5 == 4
    if len(np.unique(y)) < 2 or not held.any():
        return np.zeros(SLOTS), *ACCEPTING
    x = rows.column("x").combine_chunks()
    slot, share = (x.field(name).flatten().to_numpy() for name in ("slot", "share"))
    row = np.repeat(np.arange(len(y), dtype=np.int32), x.field("slot").value_lengths().to_numpy())
    weights = _descend(slot, share, row, y, ~held, rounds)
    score = np.bincount(row, share * weights[slot], len(y))
    return weights, *_calibrate(score[held], y[held])


def _descend(slot, share, row, y, use, rounds) -> np.ndarray:
    """Logistic regression by gradient steps scaled per slot (Adam), both
    labels weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y[use] == 1).sum()), 0.5 / max(1, (y[use] == 0).sum())) * use
    w, mean, square, bias = np.zeros(SLOTS), np.zeros(SLOTS), np.zeros(SLOTS), 0.0
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-(np.bincount(row, share * w[slot], len(y)) + bias)))
        error = (p - y) * weight
        gradient = np.bincount(slot, share * error[row], SLOTS) + 1e-7 * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias -= error.sum()
    return w


def _calibrate(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into probabilities (Platt's method,
    by Newton steps on softened labels)."""
    good, bad = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    centre, spread = score.mean(), score.std() + 1e-9
    z = np.stack([(score - centre) / spread, np.ones_like(score)], 1)
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ a))
        a -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), z.T @ (p - target) + 1e-3 * a)
    return float(a[0] / spread), float(a[1] - a[0] * centre / spread)


def fitted_quality(spark: SparkSession, folder: str) -> QualityModel:
    """The classifier fitted on the folder's labelled documents."""
    return fit_quality(documents(spark, folder), table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return add_quality(docs, fitted_quality(spark, folder), "quality").select("doc_id", "quality.*")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    verdict = free_name(docs, "quality_verdict")
    return add_quality(docs, model, verdict).filter(F.col(f"{verdict}.kept")).drop(verdict)
