"""Running results in arrival order: cumulative sums, maxima, means, word
counts and changelogs.  All are prefix scans computed with
``tidemark.operators.scan.running``, so neither a hot key nor the global
order is ever held by one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens, tokenize
from tidemark.operators.scan import Running, running
from tidemark.plans.traffic import distinct_visits
from tidemark.session import table


def running_user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative spend per user, one result per spend event in arrival
    order; null amounts add nothing, rows before any amount get 0."""
    spend = table(spark, folder, "spend_log").select("spend_id", "user_id", "amount")
    out = running(spend, keys=["user_id"], order=["spend_id"], aggs=[Running("running_total", "sum", F.col("amount"))])
    return out.select("spend_id", "user_id", "amount", F.coalesce("running_total", F.lit(0)).cast("long").alias("running_total"))


def running_user_max_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Largest spend so far per user, one result per spend event."""
    spend = table(spark, folder, "spend_log").select("spend_id", "user_id", "amount")
    out = running(spend, keys=["user_id"], order=["spend_id"], aggs=[Running("running_max", "max", F.col("amount"))])
    return out.select("spend_id", "user_id", "amount", F.col("running_max").cast("long"))


def global_running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum, count and mean of all sensor values in arrival order,
    across every sensor."""
    readings = table(spark, folder, "sensor_readings").select("reading_id", "value")
    out = running(
        readings,
        keys=[],
        order=["reading_id"],
        aggs=[
            Running("running_sum", "sum", F.col("value").cast("long")),
            Running("running_count", "count", F.col("value")),
        ],
    )
    total = F.coalesce(F.col("running_sum"), F.lit(0)).cast("long")
    return out.select(
        "reading_id",
        total.alias("running_sum"),
        F.col("running_count").cast("long"),
        F.when(F.col("running_count") > 0, total / F.col("running_count")).cast("double").alias("running_avg"),
    )


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each text line, with its
    0-based position."""
    lines = table(spark, folder, "word_lines")
    return tokenize(lines).select("line_id", F.col("pos").cast("int"), "token")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all lines (partial counts are combined
    map-side, so frequent words do not skew the shuffle)."""
    lines = table(spark, folder, "word_lines")
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each token, one row per occurrence in (line, position)
    order, as a streaming word count emits them."""
    tokens = tokenize(table(spark, folder, "word_lines"), token="word")
    out = running(tokens, keys=["word"], order=["line_id", "pos"], aggs=[Running("n", "count", F.lit(1))])
    return out.select("line_id", F.col("pos").cast("int"), "word", F.col("n").cast("long"))


def user_url_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the per-user count of non-null URLs: '+I' for a user's
    first result, then '-U' (old) and '+U' (new) for every change."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "url"))
    counted = running(
        visits,
        keys=["user_id"],
        order=["visit_id"],
        aggs=[Running("seen", "count", F.lit(1)), Running("cnt", "count", F.col("url"))],
    )
    changes = F.when(F.col("seen") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("cnt")))).when(
        F.col("url").isNotNull(),
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("cnt")),
        ),
    )
    return counted.select("visit_id", "user_id", F.explode(changes).alias("c")).select(
        "visit_id", F.col("c.op").alias("op"), "user_id", F.col("c.cnt").cast("long").alias("cnt")
    )
