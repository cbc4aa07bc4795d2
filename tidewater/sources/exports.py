"""Wearable export files: one row per landed JSON file with its key and modified time."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D = T.StringType(), T.DoubleType()

METRIC_POINT = T.StructType([T.StructField(n, t) for n, t in [
    ("date", _S), ("qty", _D), ("units", _S), ("source", _S), ("Min", _D), ("Max", _D), ("Avg", _D),
    ("rem", _D), ("core", _D), ("deep", _D), ("awake", _D), ("inBedStart", _S), ("sleepStart", _S),
    ("sleepEnd", _S), ("inBedEnd", _S),
]])
METRICS_SCHEMA = T.StructType([T.StructField("metrics", T.ArrayType(T.StructType([
    T.StructField("name", _S), T.StructField("data", T.ArrayType(METRIC_POINT))])))])

_QTY = T.StructType([T.StructField("qty", _D), T.StructField("units", _S)])
WORKOUT = T.StructType([
    T.StructField("id", _S), T.StructField("name", _S), T.StructField("start", _S), T.StructField("end", _S),
    T.StructField("duration", _D), T.StructField("activeEnergyBurned", _QTY), T.StructField("intensity", _QTY),
    T.StructField("activeEnergy", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in [
        ("date", _S), ("qty", _D), ("units", _S), ("source", _S)]]))),
    T.StructField("heartRateRecovery", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in [
        ("date", _S), ("Min", _D), ("Max", _D), ("Avg", _D), ("units", _S)]]))),
    T.StructField("walkingAndRunningDistance", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in [
        ("date", _S), ("qty", _D), ("units", _S)]]))),
    T.StructField("route", T.ArrayType(T.StructType([T.StructField(n, _D) for n in [
        "speed", "altitude", "latitude", "longitude"]]))),
])
WORKOUTS_SCHEMA = T.StructType([T.StructField("workouts", T.ArrayType(WORKOUT))])


def read_exports(spark: SparkSession, root: str, data_schema: T.StructType) -> DataFrame:
    """Scan JSON export files below ``root`` into ``(_ab_source_file_url, _ab_source_file_last_modified, data)``.

    Each file wraps its content in a top-level ``data`` key; the key is the
    path relative to ``root`` and the modified time is the file's, as text.
    """
    schema = T.StructType([T.StructField("data", data_schema)])
    df = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(root)
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", root.rstrip("/")) + "/"
    # file paths come percent-encoded, except for the plus sign, which decoding would turn into a blank
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(
        F.substring(path, F.locate(base, path) + len(base), F.length(path)).alias("_ab_source_file_url"),
        F.date_format(F.col("_metadata.file_modification_time"), "yyyy-MM-dd HH:mm:ss xx").alias("_ab_source_file_last_modified"),
        "data",
    )


def owner_of(url: Column) -> Column:
    """The person segment of an export key ``<kind>/json/<person>/<file>.json``."""
    return F.element_at(F.split(url, "/"), -2)
