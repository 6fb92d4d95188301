"""A stored table of hourly page traffic, kept up to date from daily deliveries.

A load reads its delivery and, of the store, only the days that the delivery
touches.  It adds files and changes none:

* ``visitors``: users who are new to a page's hour;
* ``pages``: the corrected totals of every hour with new visits.

Totals only grow, so the largest of an hour's versions is the current one.  The
marker that Spark writes at the end of ``pages`` completes a load.  What a failed
load leaves behind has no marker, and nobody reads it.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import matching_paths, scratch_path, table

HOUR_KEY = ["url", "hour_start"]
VISITORS = "url string, hour_start timestamp, user_id string, load string, day date"
PAGES = (
    "url string, hour_start timestamp, visits long, users long, late_visits long, "
    "first_load date, last_load date, load string, day date"
)


def completed_loads(spark: SparkSession, store: str) -> dict[datetime.date, str]:
    """Day of every delivery in the store, and the name of its load."""
    markers = matching_paths(spark, f"{store}/pages/load=*/_SUCCESS")
    names = [m.split("/")[-2].removeprefix("load=") for m in markers]
    return {datetime.date.fromisoformat(n[:10]): n for n in names}


def _stored(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    folders = [f"{store}/{part}/load={name}" for name in completed_loads(spark, store).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/{part}").parquet(*folders)


def _current(versions: DataFrame) -> DataFrame:
    totals = [F.max(c).alias(c) for c in ("visits", "users", "late_visits")]
    return versions.groupBy(HOUR_KEY).agg(*totals, F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))


def page_traffic(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: visits, distinct users and late visits of every page
    and hour, with the days of the first and last delivery that had any."""
    return _current(_stored(spark, store, "pages", PAGES))


def load_delivery(visits: DataFrame, *, store: str, day: datetime.date) -> bool:
    """Add the visits delivered on ``day`` to the store; whether there was
    anything to do.

    A delivery that is already there changes nothing.  One older than the last is
    refused, because visits count as late by the order of deliveries.  Rows
    with the same ``visit_id`` are copies; visits without a URL are left out."""
    spark = visits.sparkSession
    loads = completed_loads(spark, store)
    if day in loads:
        return False
    if loads and day < max(loads):
        raise ValueError(f"the delivery of {day} comes after that of {max(loads)}")
    hour = F.date_trunc("hour", "ts")
    seen = (
        visits.where(F.col("url").isNotNull())
        .select("visit_id", "url", hour.alias("hour_start"), "user_id")
        .distinct()
        .groupBy(*HOUR_KEY, "user_id")
        .agg(F.count("*").alias("visits"))
        .withColumn("day", F.to_date("hour_start"))
    )
    # One value for each calendar day with visits; it prunes the store's folders.
    touched = [r.day for r in visits.select(F.to_date("ts").alias("day")).distinct().collect()]
    known = _stored(spark, store, "visitors", VISITORS).where(F.col("day").isin(touched))
    known = known.select(*HOUR_KEY, "user_id", F.lit(True).alias("known"))
    before = _current(_stored(spark, store, "pages", PAGES).where(F.col("day").isin(touched)))

    name = f"{day}-{uuid.uuid4().hex[:12]}"
    marked = seen.join(known, [*HOUR_KEY, "user_id"], "left")
    new = marked.where("known IS NULL").select(*HOUR_KEY, "user_id", "day")
    new.write.partitionBy("day").parquet(f"{store}/visitors/load={name}")

    added = marked.groupBy(*HOUR_KEY, "day").agg(
        F.sum("visits").alias("more"), F.count_if(F.col("known").isNull()).alias("new_users")
    )
    stored = F.col("first_load").isNotNull()
    corrected = added.join(before, HOUR_KEY, "left").select(
        *HOUR_KEY,
        (F.coalesce("visits", F.lit(0)) + F.col("more")).alias("visits"),
        (F.coalesce("users", F.lit(0)) + F.col("new_users")).alias("users"),
        F.when(stored, F.col("late_visits") + F.col("more")).otherwise(0).alias("late_visits"),
        F.coalesce("first_load", F.lit(day)).alias("first_load"),
        F.lit(day).alias("last_load"),
        "day",
    )
    corrected.write.partitionBy("day").parquet(f"{store}/pages/load={name}")
    return True


def page_traffic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the visits into a fresh store, one day of receipt after the other,
    and return the stored table after the last delivery."""
    visits = table(spark, folder, "url_visits")
    store = scratch_path(spark, "page-traffic")
    days = [r.day for r in visits.select(F.to_date("proc_ts").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        # Bounds on the column itself, so that the scan skips other days.
        delivered = (F.col("proc_ts") >= F.lit(day)) & (F.col("proc_ts") < F.lit(day + datetime.timedelta(days=1)))
        load_delivery(visits.where(delivered), store=store, day=day)
    return page_traffic(spark, store)
