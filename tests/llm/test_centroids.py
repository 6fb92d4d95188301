"""Clusters against measuring every distance.  All vectors are made up."""

import hashlib

import numpy as np

from tidemark.llm import centroids


def expected(rows, k, rounds):
    """Clusters, distances and centroids from all distances in each round."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    x, c = np.array([r[1] for r in rows]), np.array([r[1] for r in order[:k]])
    for turn in range(rounds + 1):
        distances = ((x[:, None] - c[None]) ** 2).sum(2)
        own = distances.argmin(1)
        if turn < rounds:
            c = np.array([x[own == i].sum(0) // (own == i).sum() if (own == i).any() else c[i] for i in range(len(c))])
    return own, distances.min(1), c


def test_equals_measuring_every_distance(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(5, 16))
    vectors = [(middles[i % 5] + rng.normal(scale=0.3, size=16)).astype(np.float32).tolist() for i in range(400)]
    vectors += [[0.0] * 16, [0.0] * 16, [5000.0] * 16, [-0.0001] * 16]  # ties, a far one, one just below 0
    rows = [(i, v) for i, v in enumerate(vectors)] + [(7, vectors[7])] * 3
    odd = [(900, None), (901, []), (902, [1.0] * 15), (903, [1.0] * 15 + [None]), (904, [float("nan")] * 16), (905, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").coalesce(3)
    whole = [(i, np.floor(np.array(v, np.float64) * 1024).astype(int).tolist()) for i, v in rows]
    for k, rounds in ((8, 10), (3, 0), (3, 1)):
        found, middles = centroids.cluster_vectors(frame, k=k, rounds=rounds, dims=16)
        own, distances, c = expected(whole, k, rounds)
        assert (middles == c).all()
        got = sorted((r.vec_id, r.cluster, r.distance) for r in found.collect())
        assert got == sorted(zip([i for i, _ in whole], own.tolist(), distances.tolist()))


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found, middles = centroids.cluster_vectors(frame, dims=2)
    assert len(middles) == 2 and {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)}
    assert centroids.cluster_vectors(frame.limit(0), dims=2)[0].count() == 0


def test_cells_settle_most_vectors_and_never_wrongly(spark):
    rng = np.random.default_rng(4)
    c = rng.integers(-300, 300, (8, 64))
    x = c[rng.integers(0, 8, 2000)] + rng.integers(-120, 120, (2000, 64))
    frame = spark.createDataFrame([(v,) for v in x.tolist()], "vector array<long>")
    cells = centroids.Cells(frame, centroids.CELL_BITS)
    guess = centroids.nearest_by_cells(cells.of(x).astype(np.int64), *cells.intervals(c))
    known = guess >= 0
    assert known.mean() > 0.9 and (guess[known] == centroids.nearest(x, c)[known]).all()
