"""Sliding counts over a stream that fire again for late readings.

One watermark runs over all sensors, reading by reading in order of arrival, so
results do not depend on how the input is cut into micro-batches.  Between
micro-batches only the windows that may still change are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lateness import millis, one_ms, with_replay_watermark
from tidemark.operators.windows import with_window
from tidemark.session import scratch_path
from tidemark.streaming.jobs import AVAILABLE_NOW, READINGS_SCHEMA, run_to_end, table_stream

OPEN_SCHEMA = "sensor_id string, window_start timestamp, window_end timestamp, on_time long, updates long"
FIRED_SCHEMA = "sensor_id string, window_start timestamp, window_end timestamp, n long, reading_id long"


def _first_firing(windows: DataFrame) -> DataFrame:
    """Windows fired with their on-time count."""
    reading = F.lit(None).cast("long").alias("reading_id")
    return windows.where("on_time > 0").select(
        F.lit("first").alias("kind"), "sensor_id", "window_start", "window_end", F.col("on_time").alias("n"), reading
    )


def late_windows_stream(
    readings: DataFrame,
    *,
    output: str,
    checkpoint: str,
    size_ms: int = 5000,
    slide_ms: int = 2000,
    delay_ms: int = 5000,
    lateness_ms: int = 5000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count readings per sensor and sliding window.

    A reading meets the watermark W: the largest event time before it, less
    ``delay_ms`` and 1 ms.  In a window ending at ``e`` it is on time if
    ``W < e - 1 ms``, an update if W is less than ``lateness_ms`` further, and
    else expired.  A window fires once the watermark closes it ('first', with
    its on-time count) and again for each update ('update').  Without on-time
    readings its first update is the 'first' firing.  Readings that are
    expired in all their windows are 'diverted'.

    Each micro-batch writes one folder per kind below its own.  Next to them it
    leaves the largest event time so far and the windows that may still change
    for the next one, so a replayed micro-batch writes the same again."""
    size, slide = f"{size_ms} milliseconds", f"{slide_ms} milliseconds"

    def route(batch: DataFrame, batch_id: int) -> None:
        spark, so_far = batch.sparkSession, None
        opened = spark.createDataFrame([], OPEN_SCHEMA)
        if batch_id:
            so_far = spark.read.schema("max_ts timestamp").parquet(f"{output}/_progress/batch_id={batch_id - 1}").first()[0]
            opened = spark.read.schema(OPEN_SCHEMA).parquet(f"{output}/_open/batch_id={batch_id - 1}")
        batch = batch.select("reading_id", "sensor_id", "ts").persist()
        before = F.lit(so_far).cast("timestamp") - millis(delay_ms + 1)
        latest = batch.agg(F.greatest(F.max("ts"), F.lit(so_far).cast("timestamp")).alias("max_ts"))
        latest.write.mode("overwrite").parquet(f"{output}/_progress/batch_id={batch_id}")
        after = F.lit(latest.first()[0]).cast("timestamp") - millis(delay_ms + 1)

        def passed(watermark: Column, lateness: int = 0) -> Column:
            return F.coalesce(watermark >= F.col("window_end") - one_ms() + millis(lateness), F.lit(False))

        met = with_replay_watermark(batch, seq="reading_id", ts="ts", delay_ms=delay_ms, name="own")
        met = met.withColumn("met", F.greatest("own", before))
        framed = with_window(met, "ts", size, slide).withColumns(
            {"closed": passed(F.col("met")), "expired": passed(F.col("met"), lateness_ms)}
        )
        counts = framed.where("not expired").groupBy("sensor_id", "window_start", "window_end").agg(
            F.count(F.when(~F.col("closed"), 1)).alias("on_time"), F.count(F.when(F.col("closed"), 1)).alias("updates")
        )
        known = opened.unionByName(counts).groupBy("sensor_id", "window_start", "window_end").agg(
            F.sum("on_time").alias("on_time"), F.sum("updates").alias("updates")
        )
        known.where(~passed(after, lateness_ms)).write.mode("overwrite").parquet(f"{output}/_open/batch_id={batch_id}")

        # Updates of a window follow all of its on-time readings.
        place = F.row_number().over(Window.partitionBy("sensor_id", "window_start").orderBy("reading_id"))
        late = framed.where("closed and not expired").select("sensor_id", "window_start", "reading_id", place.alias("place"))
        earlier = opened.select("sensor_id", "window_start", F.col("updates").alias("earlier"))
        updates = late.join(known, ["sensor_id", "window_start"]).join(earlier, ["sensor_id", "window_start"], "left")
        updates = updates.withColumn("n", F.col("on_time") + F.coalesce("earlier", F.lit(0)) + F.col("place"))
        kind = F.when((F.col("on_time") == 0) & (F.col("n") == 1), "first").otherwise("update").alias("kind")
        # The latest window of a reading is the last one to expire.
        newest = F.max_by("expired", "window_end").alias("diverted")
        diverted = framed.groupBy("reading_id", "sensor_id").agg(newest).where("diverted")
        none = {"window_start": "timestamp", "window_end": "timestamp", "n": "long"}
        diverted = diverted.select(
            F.lit("diverted").alias("kind"), "sensor_id", *[F.lit(None).cast(t).alias(c) for c, t in none.items()], "reading_id"
        )
        fired = _first_firing(known.where(passed(after) & ~passed(before)))
        fired = fired.unionByName(updates.select(kind, "sensor_id", "window_start", "window_end", "n", "reading_id"))
        fired.unionByName(diverted).write.mode("overwrite").partitionBy("kind").parquet(f"{output}/batch_id={batch_id}")
        batch.unpersist()

    started = readings.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return started.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_late_windows(spark: SparkSession, output: str, delay_ms: int = 5000) -> DataFrame:
    """Everything fired and diverted so far, and the windows that the end of
    the input leaves open, fired with what they hold."""
    columns = ["kind", *[field.split()[0] for field in FIRED_SCHEMA.split(", ")]]
    fired = spark.read.schema(f"{FIRED_SCHEMA}, batch_id long, kind string").parquet(output).select(*columns)
    progress = spark.read.schema("max_ts timestamp, batch_id long").parquet(f"{output}/_progress")
    last = progress.orderBy(F.col("batch_id").desc()).first()
    opened = spark.read.schema(OPEN_SCHEMA).parquet(f"{output}/_open/batch_id={last.batch_id}")
    watermark = F.lit(last.max_ts).cast("timestamp") - millis(delay_ms + 1)
    still = opened.where(F.coalesce(watermark < F.col("window_end") - one_ms(), F.lit(True)))
    return fired.unionByName(_first_firing(still))


def stream_late_sensor_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Late-reading windows from the sensor readings read as a stream."""
    out = scratch_path(spark, "late-sensor-windows")
    readings = table_stream(spark, folder, "sensor_readings", READINGS_SCHEMA)
    run_to_end(late_windows_stream(readings, output=f"{out}/fired", checkpoint=f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return read_late_windows(spark, f"{out}/fired")
