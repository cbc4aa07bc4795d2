"""Keep current weather and air-quality tables from the forecast message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import weather
from tidewater.session import state_folder
from tidewater.sources.messages import MESSAGE_SCHEMA, message_stream
from tidewater.sources.tables import path_exists
from tidewater.streaming.upsert import stream_upsert

PARTITION_COL = "observation_date"


def _prepare(kind: str):
    names = weather.OBSERVATION_COLUMNS if kind == "observations" else weather.AIR_QUALITY_COLUMNS

    def prepare(batch: DataFrame):
        valid, rejected = weather.decode_messages(batch, kind)
        rows = valid.select(*names, "partition", "offset").withColumn(PARTITION_COL, F.to_date("observation_time"))
        return rows, rejected

    return prepare


def ingest_topic(spark: SparkSession, stream: DataFrame, kind: str, folder: str, **trigger):
    """Start the upsert of one topic's stream into ``folder/table``; returns the query."""
    return stream_upsert(
        stream,
        target=f"{folder}/table",
        checkpoint=f"{folder}/checkpoint",
        keys=weather.KEY,
        order=weather.revision_order(),
        partition_col=PARTITION_COL,
        prepare=_prepare(kind),
        quarantine=f"{folder}/quarantine",
        **trigger,
    )


def read_current(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The table kept by ``ingest_topic`` in its published column order; no rows if no message was valid yet."""
    names = weather.OBSERVATION_COLUMNS if kind == "observations" else weather.AIR_QUALITY_COLUMNS
    empty = _prepare(kind)(spark.createDataFrame([], MESSAGE_SCHEMA))[0]
    table = spark.read.schema(empty.schema).parquet(f"{folder}/table") if path_exists(spark, f"{folder}/table") else empty
    return table.select(*names)


def run_ingest(spark: SparkSession, messages_path: str, kind: str, folder: str | None = None) -> DataFrame:
    """Run the stream over every message not yet taken, then return the current table.

    Table and checkpoint stay in one folder per message log, so the next run resumes where this one ends.
    """
    folder = folder or state_folder(spark, f"{kind}_stream", messages_path)
    stream = message_stream(spark, messages_path)
    topic = weather.TOPIC_OBSERVATIONS if kind == "observations" else weather.TOPIC_AIR_QUALITY
    q = ingest_topic(spark, stream.filter(F.col("topic") == topic), kind, folder)
    q.awaitTermination()
    return read_current(spark, folder, kind)


def job_weather_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, f"{root.rstrip('/')}/weather_messages.parquet", "observations")


def job_air_quality_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, f"{root.rstrip('/')}/weather_messages.parquet", "air_quality")
