"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that is not the smallest of its
    component; ``links`` holds two long columns, a link in each row.

    Every pass re-links each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, so components shrink to
    stars around their smallest node in a number of passes that grows with
    the logarithm of the longest path.  Each pass is a few shuffles of the
    links and is written to the shared checkpoint folder; nothing but a count
    and a checksum reaches the driver."""
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b))
    stars = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    seen = _checksum(stars)
    while seen[0]:
        stars = materialize(_link_smaller(_link_larger(stars)))
        now = _checksum(stars)
        if now == seen:
            break
        seen = now
    return stars


def _checksum(stars: DataFrame) -> tuple:
    code = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(stars.agg(F.count("*"), F.sum(code)).first())


def _link_larger(stars: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    larger = both.filter("root > node").join(least, "node")
    return larger.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _link_smaller(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = stars.join(least, "node").filter("root != least")
    moved = others.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
