"""Marts without a fixed output, checked by invariants: keys, bounds and the evaluation arithmetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewater.plans import features, weather


def test_daily_summary_invariants(spark, small_dir):
    daily = weather.job_daily_weather_summary(spark, small_dir)
    assert daily.count() == daily.select("location_id", "date").distinct().count() > 0
    hours = [c for c in daily.columns if c.startswith("hours_")]
    assert hours
    bad = daily.filter(F.greatest(*[F.col(c) for c in hours]) > 24)
    assert bad.count() == 0


def test_alert_invariants(spark, small_dir):
    alerts = weather.job_weather_alerts(spark, small_dir)
    assert alerts.count() == alerts.select("location_id", "hour").distinct().count() > 0
    assert alerts.filter((F.col("severity") <= 0) | F.col("summary").isNull() | (F.length("summary") == 0)).count() == 0


def test_evaluation_arithmetic(spark):
    rows = [("linear", 7.0, 6.0), ("linear", 8.0, 9.0), ("linear", 6.0, 6.0),
            ("forest_base", 7.0, 7.5), ("forest_base", 8.0, 7.5), ("forest_base", 6.0, 6.5)]
    preds = spark.createDataFrame(rows, "model string, actual double, prediction double")
    got = {r.model: r for r in features.evaluate(preds).collect()}
    lin = got["linear"]
    assert lin.rmse == pytest.approx(math.sqrt(2 / 3)) and lin.test_rows == 3
    assert lin.mean_error == pytest.approx(0.0) and lin.r2 == pytest.approx(1 - 2 / 2)
    base = got["forest_base"]
    assert base.rmse == pytest.approx(0.5) and base.r2 == pytest.approx(1 - 0.75 / 2)
    assert base.best and not lin.best


def test_weather_code_text(spark, tiny_dir):
    got = weather.job_weather_code_text(spark, tiny_dir).collect()
    codes = [r.weather_code for r in got]
    assert len(codes) == len(set(codes)) > 0
    for r in got:
        assert r.weather_description == weather.WMO_CODES.get(r.weather_code, "Unknown")
    total = sum(r.observation_count for r in got)
    assert total == weather.current_observations(spark.read.parquet(f"{tiny_dir}/weather_messages.parquet")).count()
    built = spark.createDataFrame([(0,), (99,), (5,), (None,)], "weather_code int")
    described = [r.weather_description for r in weather.describe_weather_codes(built).collect()]
    assert described == ["Clear sky", "Thunderstorm with heavy hail", "Unknown", "Unknown"]
