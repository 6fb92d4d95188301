"""Clustering vectors around centroids, exactly, with most distances never
computed.

Each vector has an approximation: for every dimension the number of the cell
that its component lies in.  A table of the least and the largest squared
difference between each cell and each centroid turns the cells into an
interval that holds the true distance.  Where the interval of one centroid ends
before all others begin, that centroid is the nearest; only the other vectors
are sent to the tasks in full and measured.

All arithmetic is on integers, so results do not depend on how the rows are
spread, and reruns agree.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize, table

SCALE = 1024
CELL_BITS = 6
ROWS_AT_ONCE = 4096


def usable_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and ``vector``: the components as integers
    ``floor(1024 * x)``.  Vectors of another length or with a component that
    is null, infinite or no number are left out."""
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.filter((F.size("embedding") == dims) & finite)
    return kept.select("vec_id", scaled.cast("array<long>").alias("vector"))


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Rows of an Arrow column of lists of equal length."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


class Cells:
    """Borders of the cells of each dimension: about equally full if the
    components are spread normally, right however they are spread."""

    def __init__(self, vectors: DataFrame, bits: int):
        x = F.col("x").cast("double")
        parts = vectors.select(F.posexplode("vector").alias("dim", "x"))
        stats = parts.groupBy("dim").agg(F.min("x"), F.max("x"), F.avg(x), F.stddev_pop(x)).orderBy("dim").collect()
        low, high, mean, spread = (np.array([r[i] for r in stats]) for i in range(1, 5))
        steps = np.array([NormalDist().inv_cdf(i / (1 << bits)) for i in range(1, 1 << bits)])
        inner = np.floor(mean[:, None] + spread[:, None] * steps).astype(np.int64)
        inner = np.clip(inner, low[:, None], high[:, None])
        # Cell i holds what is greater than border i and at most border i + 1.
        self.borders = np.concatenate([low[:, None] - 1, inner, high[:, None]], axis=1)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        found = [np.searchsorted(b[1:-1], column) for b, column in zip(self.borders, vectors.T)]
        return np.stack(found, axis=1).astype(np.uint8)

    def intervals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each centroid, dimension and cell, the least and the largest
        squared difference."""
        low, high = self.borders[None, :, :-1] + 1, self.borders[None, :, 1:]
        at = centroids[:, :, None]
        least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        return least, np.maximum(np.abs(at - low), np.abs(high - at)) ** 2


def _approximated(vectors: DataFrame, cells: Cells, dims: int) -> DataFrame:
    """``vectors`` with their cells, one byte for each dimension."""

    @F.arrow_udf("binary")
    def approximate(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in cells.of(_matrix(column, dims))], pa.binary())

    return vectors.withColumn("cells", approximate("vector"))


def nearest_by_cells(cells: np.ndarray, least: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """The nearest centroid of each row of ``cells``, or -1 where the
    intervals leave it open."""
    place = cells + np.arange(cells.shape[1]) * least.shape[2]
    low, high = (np.stack([t.ravel()[place].sum(1) for t in side], axis=1) for side in (least, largest))
    best = np.argmin(high, axis=1)
    rows = np.arange(len(best))
    reach = high[rows, best]
    low[rows, best] = np.iinfo(np.int64).max
    return np.where(reach < low.min(1), best, -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equally near ones."""
    return np.argmin(np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1), axis=1)


def _assigned(vectors: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with the number of the nearest centroid in ``cluster``."""
    least, largest = cells.intervals(centroids)
    dims = centroids.shape[1]

    @F.arrow_udf("int")
    def by_cells(column: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, dims).astype(np.int64)
        parts = [nearest_by_cells(rows[a : a + ROWS_AT_ONCE], least, largest) for a in range(0, len(rows), ROWS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int32))

    @F.arrow_udf("int")
    def measured(known: pa.Array, column: pa.Array) -> pa.Array:
        cluster = known.to_numpy(zero_copy_only=False).copy()
        cluster[cluster < 0] = nearest(_matrix(column.drop_null(), dims), centroids)
        return pa.array(cluster, pa.int32())

    guessed = vectors.withColumn("cluster", by_cells("cells"))
    open_only = F.when(F.col("cluster") < 0, F.col("vector"))
    return guessed.withColumn("cluster", measured("cluster", open_only))


def _moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; empty ones stay."""
    parts = assigned.select("cluster", F.posexplode("vector").alias("dim", "x"))
    moved = centroids.copy()
    for cluster, dim, total, count in parts.groupBy("cluster", "dim").agg(F.sum("x"), F.count("*")).collect():
        moved[cluster, dim] = total // count
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``vector``, ``cluster`` and ``distance`` (squared) for every
    usable row of ``vectors`` (``vec_id``, ``embedding``), and the centroids.

    The first centroids are the ``k`` vectors whose ids have the smallest
    hashes, or all vectors if there are fewer.  Repeated rows are vectors of
    their own.  Without usable vectors the result is empty and there are no
    centroids.  What reaches the driver is ``k`` times ``dims`` sums a round.
    Distances must fit a long: components may reach a hundred thousand."""
    usable = materialize(usable_vectors(vectors, dims))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.select(order.alias("h"), "vector").orderBy("h", "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    if not first:
        return usable.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}), centroids
    cells = Cells(usable, CELL_BITS)
    usable = materialize(_approximated(usable, cells, dims))
    for _ in range(rounds):
        moved = _moved(_assigned(usable, cells, centroids), centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    @F.arrow_udf("long")
    def distance(cluster: pa.Array, column: pa.Array) -> pa.Array:
        own = centroids[cluster.to_numpy(zero_copy_only=False)]
        return pa.array(((_matrix(column, dims) - own) ** 2).sum(1), pa.int64())

    assigned = _assigned(usable, cells, centroids).drop("cells")
    return assigned.withColumn("distance", distance("cluster", "vector")), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with how tight its cluster and the
    whole clustering are."""
    found, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    found = materialize(found.select("vec_id", "cluster", "distance"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c.tolist()))) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
