"""The hourly, combined and daily weather marts against plain SQL over the message log."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tidewater.plans import weather, weather_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["hourly", "bands", "pressure", "score", "combined", "comparison", "best", "flatten",
                                  "flatten_air", "quarantine"])
def test_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    jobs = {
        "hourly": (weather.job_hourly_rollup, weather_sql.HOURLY_ROLLUP_SQL),
        "bands": (weather.job_hourly_risk_bands, weather_sql.HOURLY_RISK_BANDS_SQL),
        "pressure": (weather.job_pressure_trend, weather_sql.PRESSURE_TREND_SQL),
        "score": (weather.job_exercise_score, weather_sql.EXERCISE_SCORE_SQL),
        "combined": (weather.job_weather_air_quality_hourly, weather_sql.WEATHER_AIR_QUALITY_HOURLY_SQL),
        "comparison": (weather.job_location_comparison, weather_sql.LOCATION_COMPARISON_SQL),
        "best": (weather.job_best_outdoor_location_daily, weather_sql.BEST_OUTDOOR_LOCATION_DAILY_SQL),
        "flatten": (weather.job_forecast_flatten, weather_sql.FORECAST_FLATTEN_SQL),
        "flatten_air": (weather.job_air_quality_flatten, weather_sql.AIR_QUALITY_FLATTEN_SQL),
        "quarantine": (lambda s, r: weather.job_stream_quarantine(s, r).select("topic", "partition", "offset"),
                       weather_sql.QUARANTINE_KEYS_SQL),
    }
    job, sql = jobs[name]
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staging_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    staged = weather.job_stage_weather(spark, root)
    assert_same(staged.drop("observation_id"), root, weather_sql.STAGE_WEATHER_ROWS_SQL)
    keys = staged.select("location_id", "observation_time", "data_resolution").distinct().count()
    assert staged.select("observation_id").distinct().count() == keys == staged.count()


def test_mistyped_fields_cost_only_themselves(spark):
    """Messages made up for the test: valid JSON with fields of other types stays valid."""
    import json

    from tidewater.plans import weather

    common = {"location_id": "home", "observation_time": "2025-01-06T10:00", "data_resolution": "hourly"}
    values = [common | {"temperature_2m": "n/a", "weather_code": 3.0, "pressure_msl": 30}, common | {"location_id": ""}]
    rows = [(weather.TOPIC_OBSERVATIONS, 0, i, bytearray(json.dumps(v).encode())) for i, v in enumerate(values)]
    rows.append((weather.TOPIC_OBSERVATIONS, 0, 9, bytearray(b'{"location_id": "home"')))
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    valid, rejected = weather.decode_messages(messages, "observations")
    got = valid.collect()
    assert [(r.temperature_2m, r.weather_code, r.pressure_msl) for r in got] == [(None, 3, 30.0)]
    assert sorted((r.offset, r.reason) for r in rejected.collect()) == [(1, "missing_location_id"), (9, "invalid_json")]
