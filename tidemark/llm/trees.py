"""Tree ensembles fitted by Spark ML and scored as plain column expressions.

A fitted ensemble becomes nested ``CASE WHEN`` expressions, so candidates can
be scored inside arrays, in the same pass over the texts that finds them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Score = Callable[[Sequence[Column]], Column]


def _value(node, features: Sequence[Column]) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    low, high = _value(node.leftChild(), features), _value(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), low).otherwise(high)


def _score(model) -> Score:
    """The weighted mean of the trees' values."""
    parts = [(t._java_obj.rootNode(), float(w)) for t, w in zip(model.trees, model.treeWeights)]
    total = sum(w for _, w in parts)
    return lambda features: reduce(Column.__add__, (_value(node, features) * (w / total) for node, w in parts))


def _assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features").transform(rows)


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, trees: int = 10, depth: int = 3) -> Score:
    """Gradient-boosted trees; their score is positive for likely ones."""
    model = GBTClassifier(featuresCol="_features", labelCol=label, maxIter=trees, maxDepth=depth, seed=1)
    return _score(model.fit(_assembled(rows, features)))


def fit_forest(rows: DataFrame, features: list[str], label: str, trees: int = 15, depth: int = 5) -> Score:
    """A random forest; its score is the share of trees that vote for 1."""
    model = RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=trees, maxDepth=depth, seed=1)
    return _score(model.fit(_assembled(rows, features)))


def least_score(held_out: DataFrame, score: str, label: str, precision: float) -> float | None:
    """The lowest score from which at least ``precision`` of the held-out
    rows have label 1; None where no score reaches it."""
    by_score = held_out.groupBy(score).agg(F.sum(label).alias("right"), F.count("*").alias("all"))
    rows = sorted(by_score.collect(), reverse=True)  # a score is one of few sums of leaf values
    right = total = 0
    best = None
    for value, good, count in rows:
        right, total = right + good, total + count
        if right >= precision * total:
            best = value
    return best
