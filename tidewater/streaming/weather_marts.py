"""Keep the weather marts current as micro-batches of forecast messages arrive.

Each micro-batch is decoded, merged last-write-wins into the current
observation and air-quality tables (partitioned by observation date), and
then only the marts of the dates it touched are recomputed:

* hourly conditions, combined weather and air quality, and alerts (by ``hour``),
* the daily summary and the location comparison (by ``date``).

Pressure changes look back up to three rows of a location, however far away,
so the dates of the three rows after a touched date are recomputed too, and
the three rows before any recomputed date are read with it.  Each mart is
materialised in a staging folder before its partitions are swapped, and the
stream's checkpoint records a batch only after all writes, so a replayed
batch recomputes the same partitions to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans import weather
from tidewater.sources.messages import MESSAGE_SCHEMA, message_stream
from tidewater.session import state_folder
from tidewater.sources.tables import path_exists, read_table, remove_own_path
from tidewater.streaming.refresh import overwrite_partitions
from tidewater.streaming.upsert import merge_batch

PARTITION_COL = "observation_date"
LAG_ROWS = 3


def dates_to_redo(hours: DataFrame, touched: DataFrame) -> DataFrame:
    """``(date, redo)``: the dates whose marts change with the ``touched`` dates, and those that must be read for them.

    ``hours`` holds the ``location_id, hour, date`` of every hourly row.  A date changes when it is touched or one of its
    rows follows a touched row within ``LAG_ROWS`` rows of its location.
    """
    by_hour = Window.partitionBy("location_id").orderBy("hour")
    flagged = hours.join(touched.withColumn("_touched", F.lit(True)), "date", "left")
    near = F.max(F.coalesce("_touched", F.lit(False))).over(by_hour.rowsBetween(-LAG_ROWS, 0))
    redo = flagged.withColumn("_near", near).groupBy("date").agg(F.max("_near").alias("redo"))
    needed = F.max("redo").over(by_hour.rowsBetween(0, LAG_ROWS))
    return hours.join(redo, "date").withColumn("_needed", needed).groupBy("date").agg(
        F.max("redo").alias("redo"), F.max("_needed").alias("_needed")).filter("_needed").select("date", "redo")


def _marts_of_combined(combined: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """The marts that need no more than the combined hours of their own date."""
    return {
        "alerts": weather.weather_alerts(combined).withColumn("date", F.to_date("hour")),
        "daily": weather.daily_summary(combined),
        "comparison": weather.compare_locations(combined, locations),
    }


def _marts(observations: DataFrame, air_quality: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """Every mart with its partition column ``date``."""
    combined = weather.combined_hourly(observations, air_quality)
    return {
        "hourly": weather.hourly_rollup(observations).withColumn("date", F.to_date("hour")),
        "combined": combined.withColumn("date", F.to_date("hour")),
        **_marts_of_combined(combined, locations),
    }


def _current(spark: SparkSession, folder: str, kind: str, dates: DataFrame) -> DataFrame:
    """The current rows of one kind on some dates (no rows while none have arrived)."""
    empty, path = _prepare(spark.createDataFrame([], MESSAGE_SCHEMA), kind), f"{folder}/{kind}"
    rows = spark.read.schema(empty.schema).parquet(path) if path_exists(spark, path) else empty
    return rows.join(dates.select(F.col("date").alias(PARTITION_COL)), PARTITION_COL, "left_semi").select(
        *(weather.OBSERVATION_COLUMNS if kind == "observations" else weather.AIR_QUALITY_COLUMNS))


def recompute_marts(spark: SparkSession, folder: str, locations: DataFrame, touched: DataFrame, run: str) -> None:
    """Rebuild every mart from the current tables for all dates that the ``touched`` ones (``date``) bear on."""
    staging = f"{folder}/_staging/{run}"
    hourly = weather.hourly_rollup(_current(spark, folder, "observations", touched)).withColumn("date", F.to_date("hour"))
    overwrite_partitions(spark, hourly, f"{folder}/hourly", "date", f"{staging}/hourly")
    hours = spark.read.schema(hourly.schema).parquet(f"{folder}/hourly").select("location_id", "hour", "date")
    dates_to_redo(hours, touched).write.mode("overwrite").parquet(f"{staging}/dates")
    dates = spark.read.parquet(f"{staging}/dates")
    redo = dates.filter("redo").select("date")
    combined = weather.combined_hourly(_current(spark, folder, "observations", dates), _current(spark, folder, "air_quality", dates))
    combined = combined.withColumn("date", F.to_date("hour"))
    overwrite_partitions(spark, combined.join(redo, "date", "left_semi"), f"{folder}/combined", "date", f"{staging}/combined")
    kept = spark.read.schema(combined.schema).parquet(f"{folder}/combined").join(redo, "date", "left_semi").drop("date")
    marts = _marts_of_combined(kept, locations)
    for name, mart in marts.items():
        overwrite_partitions(spark, mart, f"{folder}/{name}", "date", f"{staging}/{name}")
    remove_own_path(spark, f"{staging}/dates")


def _prepare(batch: DataFrame, kind: str) -> DataFrame:
    valid, _ = weather.decode_messages(batch, kind)
    names = weather.OBSERVATION_COLUMNS if kind == "observations" else weather.AIR_QUALITY_COLUMNS
    return valid.select(*names, "partition", "offset").withColumn(PARTITION_COL, F.to_date("observation_time"))


def refresh_batch(spark: SparkSession, batch: DataFrame, folder: str, locations: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of messages and recompute the marts of the dates it touched."""
    batch = batch.persist()
    try:
        obs = _prepare(batch, "observations")
        aq = _prepare(batch, "air_quality")
        order = weather.revision_order()
        merge_batch(spark, obs, f"{folder}/observations", weather.KEY, order, PARTITION_COL,
                    f"{folder}/_staging/{batch_id}/observations")
        merge_batch(spark, aq, f"{folder}/air_quality", weather.KEY, order, PARTITION_COL,
                    f"{folder}/_staging/{batch_id}/air_quality")
        touched = obs.select(F.col(PARTITION_COL).alias("date")).unionByName(
            aq.select(F.col(PARTITION_COL).alias("date"))).distinct()
        recompute_marts(spark, folder, locations, touched, str(batch_id))
    finally:
        batch.unpersist()


def start_refresh(spark: SparkSession, stream: DataFrame, folder: str, locations: DataFrame,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the mart refresh over a message stream; returns the ``StreamingQuery``."""

    def run(batch_df: DataFrame, batch_id: int) -> None:
        refresh_batch(batch_df.sparkSession, batch_df, folder, locations, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_mart(spark: SparkSession, folder: str, name: str, locations: DataFrame) -> DataFrame:
    """A mart kept by the refresh, without its partition helper column where the mart has none; it may have no rows."""
    nothing = spark.createDataFrame([], "date date")
    like = _marts(*[_current(spark, folder, kind, nothing) for kind in ("observations", "air_quality")], locations)[name]
    path = f"{folder}/{name}"
    df = spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else like.limit(0)
    return df.drop("date") if name in ("hourly", "combined", "alerts") else df


def run_refresh(spark: SparkSession, messages_path: str, locations: DataFrame, folder: str,
                max_files_per_trigger: int | None = None) -> None:
    """Process every message file available now, in micro-batches, then stop."""
    stream = message_stream(spark, messages_path, max_files_per_trigger=max_files_per_trigger)
    start_refresh(spark, stream, folder, locations).awaitTermination()


def job_weather_marts_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the standing marts up to date with the landed message log and return the daily summary."""
    folder, locations = folder or state_folder(spark, "weather_marts", root), read_table(spark, root, "weather_locations")
    run_refresh(spark, f"{root.rstrip('/')}/weather_messages.parquet", locations, folder)
    return read_mart(spark, folder, "daily", locations)
