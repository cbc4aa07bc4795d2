"""Health and weather staging jobs against plain SQL over the test tables (including the odd copy)."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tidewater.plans import health, health_sql, weather, weather_sql
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["ingest", "steps", "daily_steps", "workouts", "sleep", "heart_rate", "hrv", "energy", "daylight", "stages", "resting",
                                  "workout_stats", "hrv_daily", "hrv_resting", "curve", "energy_summary",
                                  "end_adjustment", "top_step_days", "metric", "routes", "recovery", "quality",
                                  "observations", "air_quality"])
def test_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    jobs = {
        "ingest": (health.job_health_export_ingest, health_sql.HEALTH_EXPORT_INGEST_SQL),
        "steps": (health.job_step_points, health_sql.STEP_POINTS_SQL),
        "daily_steps": (health.job_daily_steps, health_sql.DAILY_STEPS_SQL),
        "workouts": (health.job_workouts, health_sql.WORKOUTS_SQL),
        "sleep": (health.job_sleep_nights, health_sql.SLEEP_NIGHTS_SQL),
        "heart_rate": (health.job_heart_rate_points, health_sql.HEART_RATE_POINTS_SQL),
        "hrv": (health.job_hrv_readings, health_sql.HRV_READINGS_SQL),
        "energy": (health.job_energy_points, health_sql.ENERGY_POINTS_SQL),
        "daylight": (health.job_daily_daylight, health_sql.DAILY_DAYLIGHT_SQL),
        "stages": (health.job_sleep_stages, health_sql.SLEEP_STAGES_SQL),
        "resting": (lambda s, r: health.job_resting_hr_facts(s, r).drop("id"), health_sql.RESTING_HR_ROWS_SQL),
        "workout_stats": (health.job_daily_workout_stats, health_sql.DAILY_WORKOUT_STATS_SQL),
        "hrv_daily": (health.job_hrv_daily, health_sql.HRV_DAILY_SQL),
        "hrv_resting": (health.job_hrv_resting_hr, health_sql.HRV_RESTING_HR_SQL),
        "curve": (health.job_energy_curve, health_sql.ENERGY_CURVE_SQL),
        "energy_summary": (health.job_energy_summary, health_sql.ENERGY_SUMMARY_SQL),
        "end_adjustment": (health.job_workout_end_adjustment, health_sql.WORKOUT_END_ADJUSTMENT_SQL),
        "top_step_days": (health.job_top_step_days_local, health_sql.TOP_STEP_DAYS_LOCAL_SQL),
        "metric": (health.job_metric_points, health_sql.METRIC_POINTS_SQL),
        "routes": (health.job_workout_routes, health_sql.WORKOUT_ROUTES_SQL),
        "recovery": (health.job_workout_recovery_and_distance, health_sql.WORKOUT_RECOVERY_AND_DISTANCE_SQL),
        "quality": (health.job_health_quality_report, health_sql.HEALTH_QUALITY_REPORT_SQL),
        "observations": (lambda s, r: weather.current_observations(read_table(s, r, "weather_messages")),
                         weather_sql.WEATHER_STREAM_INGEST_SQL),
        "air_quality": (lambda s, r: weather.current_air_quality(read_table(s, r, "weather_messages")),
                        weather_sql.AIR_QUALITY_STREAM_INGEST_SQL),
    }
    job, sql = jobs[name]
    assert_same(job(spark, root), root, sql)


def test_stream_equals_batch(spark, tiny_dir):
    from tidewater.streaming import weather_ingest

    streamed = weather_ingest.job_weather_stream_ingest(spark, tiny_dir)
    batch = weather.current_observations(read_table(spark, tiny_dir, "weather_messages"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_hrv_mean_rounds_half_up(spark):
    import datetime as dt

    # two readings averaging exactly 38.645 must give 38.65
    hrv = spark.createDataFrame([("p", dt.datetime(2025, 1, 1, 12), 38.64), ("p", dt.datetime(2025, 1, 1, 13), 38.65)],
                                "person string, record_time timestamp_ntz, hrv double")
    nights = spark.createDataFrame([], "person string, sleep_start timestamp_ntz, sleep_end timestamp_ntz")
    row = health.hrv_daily(hrv, nights).first()
    assert row.avg_hrv == 38.65 and row.reading_count == 2 and row.overnight_count == 0


def test_resting_ids_are_distinct(spark, tiny_dir):
    facts = health.job_resting_hr_facts(spark, tiny_dir)
    assert facts.select("id").distinct().count() == facts.count()


def test_energy_curve_example(spark):
    import datetime as dt

    # kcal 10, 10, 10, 10, 2 gives moving means 10 and 8 and a 0.2 drop on the fifth reading
    t0 = dt.datetime(2025, 1, 1, 7)
    readings = spark.createDataFrame(
        [("p", "w1", t0 + dt.timedelta(minutes=i), k, "watch") for i, k in enumerate([10.0, 10.0, 10.0, 10.0, 2.0])],
        "person string, workout_id string, reading_time timestamp_ntz, kcal double, data_source string")
    rows = health.energy_curve(readings).orderBy("reading_no").collect()
    assert [r.moving_avg for r in rows] == [None, None, None, 10.0, 8.0]
    assert rows[4].perc_diff_prev == pytest.approx(0.2) and rows[3].perc_diff_prev is None
    adj = health.workout_end_adjustment(health.energy_curve(readings)).first()
    assert adj.max_drop == pytest.approx(0.2) and adj.updated_end_time == t0 + dt.timedelta(minutes=4)


@pytest.mark.parametrize("name", ["zones", "sleep_calories"])
def test_workout_joins_match_sql(spark, data_root, name):
    root = f"{data_root}/sf0.1"
    job, sql = {
        "zones": (health.job_hr_zone_minutes, health_sql.HR_ZONE_MINUTES_SQL),
        "sleep_calories": (health.job_sleep_calories, health_sql.SLEEP_CALORIES_SQL),
    }[name]
    assert_same(job(spark, root), root, sql)


def test_zone_edges_at_age_forty(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 10, 8, 0)
    hr = spark.createDataFrame(
        [("p", t0 + dt.timedelta(minutes=i), a - 1.0, a + 1.0, float(a), "watch") for i, a in enumerate([107, 108, 162])],
        "person string, record_time timestamp_ntz, min double, max double, avg double, data_source string")
    ws = spark.createDataFrame(
        [("f1", "p", "w1", "Run", dt.datetime(2025, 1, 10, 7, 59, 30), dt.datetime(2025, 1, 10, 9))],
        "source_file string, person string, workout_id string, workout_type string, start_time timestamp_ntz, "
        "end_time timestamp_ntz")
    people = spark.createDataFrame([("p", dt.date(1984, 6, 1))], "person string, birth_date date")
    got = {r.zone: (r.minutes, r.reading_count) for r in health.hr_zone_minutes(hr, ws, people).collect()}
    assert got == {"Recovery": (1.0, 1), "Fat Burn": (1.0, 1), "Peak": (0.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freshness_matches_sql(spark, data_root, folder):
    from tidewater.plans import mail, mail_sql

    root = f"{data_root}/{folder}"
    assert_same(weather.job_weather_freshness(spark, root), root, weather_sql.WEATHER_FRESHNESS_SQL)
    assert_same(health.job_health_freshness(spark, root), root, health_sql.HEALTH_FRESHNESS_SQL)
    assert_same(mail.job_mail_freshness(spark, root), root, mail_sql.MAIL_FRESHNESS_SQL)
