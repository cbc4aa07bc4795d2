"""Message-log sources in Kafka's column layout (topic, key, value, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages, read from the earliest offset.

    With ``kafka`` options (bootstrap servers and so on) it subscribes to
    ``topics`` on a broker; otherwise it reads Parquet files of the same
    layout from ``path`` (a folder of landed message files, or one file).
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka).option("startingOffsets", "earliest")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def write_messages(messages: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Write ``(topic, key, value)`` messages to a broker or to a message folder.

    With ``kafka`` options the rows go to the topics named in ``topic``.  A
    folder gets Parquet files in the same layout, appended, so it can be read
    back as a stream with ``message_stream``.
    """
    if kafka is not None:
        messages.selectExpr("topic", "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value").write.format(
            "kafka").options(**kafka).save()
        return
    messages.write.mode("append").parquet(path)
