"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces.  Stages
are separated by written tables, so a lost executor or a failed stage never
repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import mixing, packing, pii, quality, simhash_groups
from tidemark.session import scratch_path, table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier."""
    return quality.keep_good(docs, quality.fitted_quality(spark, folder))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_groups.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs, pii.fit_numbers(docs))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixing.mix(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.packed_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
