"""Exercise-score penalties on built hours, and surrogate keys (NULL kept apart, equal inputs equal keys)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.keys import surrogate_key
from tidewater.plans import weather

COLS = "location_id string, hour timestamp_ntz, apparent_temperature double, wind_gusts_10m double, " \
       "precipitation double, uv_index double, relative_humidity_2m double"


def test_exercise_score_penalties(spark):
    h = dt.datetime(2025, 1, 1, 12)
    hours = spark.createDataFrame([
        ("hot", h, 100.0, 35.0, 0.1, 9.0, 90.0),  # 25 + 10 + 30 + 5 + 10 = 80 off
        ("cold", h, 10.0, None, 0.0, None, None),  # 3 per degree under 20
        ("calm", h, None, None, None, None, None),  # no input, no penalty
        ("storm", h, 130.0, 80.0, 2.0, 12.0, 100.0),  # clamped at 0
        ("edge", h, 95.0, 30.0, 0.0, 8.0, 85.0),  # exactly at every threshold
    ], COLS)
    got = {r.location_id: r.exercise_score for r in weather.exercise_score(hours).collect()}
    assert got == {"hot": pytest.approx(20.0), "cold": pytest.approx(70.0), "calm": 100.0, "storm": 0.0, "edge": 100.0}


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", None), (None, 1.0), ("a-1.0", None)], "s string, x double")
    keys = [r.k for r in df.select(surrogate_key("s", "x").alias("k")).collect()]
    assert keys[0] == keys[1]
    assert len({keys[0], keys[2], keys[3], keys[4]}) == 4
    assert all(len(k) == 32 for k in keys)
    assert df.select(surrogate_key("s", F.col("x")).alias("k")).distinct().count() == 4


def test_pressure_change_counts_rows_not_hours(spark):
    base = dt.datetime(2025, 1, 1, 0)
    # hours 0, 1, 5 (a gap), 6, 7; one NULL pressure
    rows = [("x", base + dt.timedelta(hours=h), p) for h, p in [(0, 1000.0), (1, 1002.0), (5, None), (6, 1001.0), (7, 1004.0)]]
    hourly = spark.createDataFrame(rows, "location_id string, hour timestamp_ntz, pressure_msl double")
    got = [(r.pressure_change_1h, r.pressure_change_3h) for r in weather.pressure_change(hourly).orderBy("hour").collect()]
    assert got == [(None, None), (2.0, None), (None, None), (None, 1.0), (3.0, 2.0)]
