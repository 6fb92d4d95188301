"""Probabilistic counting: a Bloom-filter visitor count computed in parallel.

A per-group Bloom filter fed in arrival order counts a value when not all
of its ``k`` bits are set yet.  Because a line sets its bits whether or not
it is counted, a line is counted exactly when it is the *first* line (in
arrival order) to set at least one of its bits.  So the sequential filter
equals: explode each line into its ``k`` bit positions, keep the minimum
arrival number per (group, bit), and count the distinct lines among those
minima.  That is two hash aggregations with no ordering and no single task
holding a filter, and it never counts more than the exact distinct count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bloom_size(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` and hash count ``k`` of a Bloom filter for ``capacity``
    items at false-positive rate ``fpp`` (the standard optimum)."""
    m = math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))
    k = max(1, round(m / capacity * math.log(2)))
    return m, k


def bloom_bits(value: Column, m: int, k: int) -> Column:
    """Array of the ``k`` bit positions of ``value`` in an ``m``-bit filter,
    from ``k`` seeded 64-bit hashes."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), value), F.lit(m)) for i in range(k)])


def bloom_first_seen(
    df: DataFrame, groups: list[str], value: str, seq: str, capacity: int, fpp: float
) -> DataFrame:
    """Rows of ``df`` that a per-group Bloom filter, fed in ``seq`` order,
    reports as new.  Returns ``groups`` and ``seq`` of those rows."""
    m, k = bloom_size(capacity, fpp)
    bits = df.select(*groups, seq, F.explode(F.array_distinct(bloom_bits(F.col(value), m, k))).alias("__bit"))
    first = bits.groupBy(*groups, "__bit").agg(F.min(seq).alias(seq))
    return first.select(*groups, seq).distinct()
