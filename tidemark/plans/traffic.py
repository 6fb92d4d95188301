"""Traffic analytics: hot items, unique visitors, per-URL and per-user counts.

Each job is a function ``(spark, folder) -> DataFrame`` over the Parquet
tables in ``folder``, built from the operators and expressed so Catalyst
can push filters and column pruning into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import page_views
from tidemark.operators.ranking import top_n
from tidemark.operators.sketches import bloom_first_seen
from tidemark.operators.windows import duration_micros, session_count, sessions, window_count
from tidemark.session import table

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"


def sliding_top_n(views: DataFrame, item: str, size: str, slide: str, n: int, count: str) -> DataFrame:
    """Top ``n`` values of ``item`` per sliding window by count, ties broken
    by ascending ``item``."""
    counts = window_count(views, [item], "ts", size, slide, name=count)
    ranked = top_n(counts, ["window_start"], [F.col(count).desc(), F.col(item).asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), item, count)


def hot_items(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Three most viewed items per one-hour window sliding by five minutes,
    from the raw behaviour lines; one result set per window."""
    views = page_views(table(spark, folder, "behavior_lines"), keep=())
    return sliding_top_n(views.select("item_id", "ts"), "item_id", HOUR, FIVE_MINUTES, n, "views")


def hot_categories(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Three most viewed categories per one-hour window sliding by five minutes."""
    views = page_views(table(spark, folder, "behavior_lines"), keep=())
    return sliding_top_n(views.select("category_id", "ts"), "category_id", HOUR, FIVE_MINUTES, n, "views")


# Hopping windows in SQL, counted through panes: views per (item, slide-long
# pane) first.  A window is found at the last of its panes with views of the item,
# as the sum of the panes up to there, then ranked among the items.
HOT_ITEMS_SQL = """
WITH panes AS (
  SELECT item_id, unix_micros(ts) - pmod(unix_micros(ts), {slide_us}) AS pane, COUNT(*) AS n
  FROM {view}
  GROUP BY item_id, unix_micros(ts) - pmod(unix_micros(ts), {slide_us})
),
recent AS (
  SELECT item_id, pane,
         LEAD(pane) OVER (PARTITION BY item_id ORDER BY pane) AS following,
         COLLECT_LIST(STRUCT(pane, n)) OVER (
           PARTITION BY item_id ORDER BY pane RANGE BETWEEN {size_us}L - {slide_us}L PRECEDING AND CURRENT ROW
         ) AS seen
  FROM panes
),
hops AS (
  SELECT item_id, seen, pane - back * {slide_us} AS start_us
  FROM recent LATERAL VIEW explode(sequence(0L, {panes_per_window}L - 1L)) p AS back
  WHERE following IS NULL OR following >= pane - back * {slide_us} + {size_us}
),
counts AS (
  SELECT item_id, start_us,
         aggregate(filter(seen, s -> s.pane >= start_us), 0L, (total, s) -> total + s.n) AS ct
  FROM hops
),
ranked AS (
  SELECT item_id, ct, start_us,
         CAST(ROW_NUMBER() OVER (PARTITION BY start_us ORDER BY ct DESC, item_id ASC) AS INT) AS rn
  FROM counts
)
SELECT item_id, ct,
       date_format(timestamp_micros(start_us), 'yyyy-MM-dd HH:mm:ss') AS window_start,
       date_format(timestamp_micros(start_us + {size_us}), 'yyyy-MM-dd HH:mm:ss') AS window_end,
       rn
FROM ranked
WHERE rn < {limit}
"""


def view_name(prefix: str) -> str:
    """A temporary view name no other job of the session is using."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def sql_hot_items(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """The hot-items ranking as SQL over a named view of parsed page views,
    with the window bounds formatted as text."""
    view = view or view_name("page_views")
    page_views(table(spark, folder, "behavior_lines"), keep=()).select("item_id", "ts").createOrReplaceTempView(view)
    size_us, slide_us = duration_micros(HOUR), duration_micros(FIVE_MINUTES)
    return spark.sql(
        HOT_ITEMS_SQL.format(
            size_us=size_us, slide_us=slide_us, panes_per_window=size_us // slide_us, view=view, limit=4
        )
    )


def distinct_visits(visits: DataFrame) -> DataFrame:
    """One row per visit_id: redelivered copies are identical rows, so any
    copy stands for the visit."""
    return visits.dropDuplicates(["visit_id"])


def top_urls_hourly(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Three most visited URLs in each event-time hour (visits counted once
    per visit_id)."""
    visits = table(spark, folder, "url_visits").select("visit_id", "url", "ts").where(F.col("url").isNotNull())
    counts = window_count(visits, ["url"], "ts", HOUR, name="visits", distinct="visit_id")
    ranked = top_n(counts, ["window_start"], [F.col("visits").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "visits")


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct page-view users per event-time hour.

    Counted in two aggregations, first per (hour, user) and then per hour,
    so no hour's user set is held by one task."""
    views = page_views(table(spark, folder, "behavior_lines"), keep=()).select("user_id", "ts")
    per_user = views.select(F.window("ts", HOUR).alias("w"), "user_id").distinct()
    return per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"
    )


def approx_visitors(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct page-view users per hour of raw behaviour lines,
    batch or streaming, with HyperLogLog++.

    ``rsd`` is the relative standard deviation; 0.01 keeps nearly every hour
    within 5 %.  Sketch registers merge by maximum, so the estimate does not
    depend on how the lines are split over tasks or micro-batches."""
    views = page_views(lines, keep=()).select("user_id", "ts")
    return (
        views.groupBy(F.window("ts", HOUR).alias("w"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("uv_approx"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv_approx")
    )


def approx_hourly_visitors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct page-view users per event-time hour."""
    return approx_visitors(table(spark, folder, "behavior_lines"), rsd)


def bloom_hourly_visitors(
    spark: SparkSession, folder: str, capacity: int = 100_000, fpp: float = 0.1
) -> DataFrame:
    """Hourly unique page-view users counted through a per-hour Bloom filter
    taken in arrival order: never more than the exact count."""
    views = page_views(table(spark, folder, "behavior_lines"))
    hourly = views.select("line_id", "user_id", F.window("ts", HOUR).alias("w"))
    hourly = hourly.select("line_id", "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
    counted = bloom_first_seen(hourly, ["window_start", "window_end"], "user_id", "line_id", capacity, fpp)
    return counted.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv_bloom"))


def url_sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per URL in one-minute windows sliding every three seconds."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "url", "ts")).where(
        F.col("url").isNotNull()
    )
    counts = window_count(visits, ["url"], "ts", "60 seconds", "3 seconds", name="visits")
    return counts.select("url", "window_start", "window_end", "visits")


def window_close_markers(spark: SparkSession, folder: str, delay: str = "1 second") -> DataFrame:
    """One marker per non-empty one-minute window sliding by three seconds,
    due ``delay`` after the window ends, across all URLs."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "url", "ts")).where(
        F.col("url").isNotNull()
    )
    per_url = window_count(visits, ["url"], "ts", "60 seconds", "3 seconds", name="visits")
    return (
        per_url.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("urls"), F.sum("visits").cast("long").alias("visits"))
        .select(
            "window_start",
            "window_end",
            (F.col("window_end") + F.expr(f"INTERVAL {delay}")).alias("fire_at"),
            "urls",
            "visits",
        )
    )


def user_url_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, a map from each visited URL to its number of visits."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "url")).where(
        F.col("url").isNotNull()
    )
    counts = visits.groupBy("user_id", "url").agg(F.count(F.lit(1)).alias("visits"))
    return counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "visits"))).alias("urls")
    )


USER_URL_COUNT_SQL = """
SELECT user_id, COUNT(url) AS cnt
FROM {view}
GROUP BY user_id
"""


def sql_user_url_count(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """Count of non-null URLs per user, as SQL over a named view."""
    view = view or view_name("visits")
    distinct_visits(table(spark, folder, "url_visits")).createOrReplaceTempView(view)
    return spark.sql(USER_URL_COUNT_SQL.format(view=view))


HOURLY_USER_VIEWS_SQL = """
SELECT user_id, COUNT(url) AS cnt, w.start AS window_start, w.end AS window_end
FROM (SELECT user_id, url, window(ts, '1 hour') AS w FROM {view})
GROUP BY user_id, w
"""


def sql_hourly_user_views(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """Hourly count of visited URLs per user as a SQL tumbling-window query."""
    view = view or view_name("visits")
    distinct_visits(table(spark, folder, "url_visits")).createOrReplaceTempView(view)
    return spark.sql(HOURLY_USER_VIEWS_SQL.format(view=view))


def user_visit_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Browsing sessions per user with an inactivity gap, with visits and
    distinct URLs."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "url", "ts"))
    numbered = sessions(visits, ["user_id"], ["ts", "visit_id"], "ts", gap)
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("__last"),
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("url").alias("urls"),
        )
        .select(
            "user_id",
            "session_start",
            (F.col("__last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
            "visits",
            "urls",
        )
    )


def processing_time_user_views(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per user in five-second windows of recorded processing time."""
    visits = distinct_visits(table(spark, folder, "url_visits").select("visit_id", "user_id", "proc_ts"))
    return window_count(visits, ["user_id"], "proc_ts", "5 seconds", name="views")


def spend_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Total, count and mean spend per user in five-second processing-time
    windows; null amounts are ignored."""
    spend = table(spark, folder, "spend_log").select("user_id", "amount", "proc_ts").where(F.col("amount").isNotNull())
    return (
        spend.groupBy("user_id", F.window("proc_ts", "5 seconds").alias("w"))
        .agg(F.sum("amount").alias("total"), F.count("amount").alias("n"))
        .select(
            "user_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("total").cast("long").alias("total"),
            "n",
            (F.col("total") / F.col("n")).cast("double").alias("avg"),
        )
    )


def keyed_line_views(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.functions.parse import valid_key_lines

    return valid_key_lines(table(spark, folder, "key_lines"))


def keyed_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per key in five-second event-time tumbling windows."""
    lines = keyed_line_views(spark, folder).select("key", "ts")
    return window_count(lines, ["key"], "ts", "5 seconds")


def offset_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per key in ten-second tumbling windows shifted by two seconds."""
    lines = keyed_line_views(spark, folder).select("key", "ts")
    return window_count(lines, ["key"], "ts", "10 seconds", "10 seconds", "2 seconds")


def key_sessions(spark: SparkSession, folder: str, gap: str = "10 seconds") -> DataFrame:
    """Sessions per key with an inactivity gap, with bounds and line counts."""
    lines = keyed_line_views(spark, folder).select("line_id", "key", "ts")
    return session_count(lines, ["key"], ["ts", "line_id"], "ts", gap)
