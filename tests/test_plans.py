"""Physical plans: no nested-loop joins for the interval joins, scans pruned, Python only where it is needed."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import football, health, mail, weather

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapCoGroupsInPandas|FlatMapGroupsInPandas|MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [health.job_hr_zone_minutes, health.job_hrv_daily], ids=lambda j: j.__name__)
def test_interval_joins_are_equi_joins(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [
    weather.job_best_outdoor_location_daily, weather.job_weather_alerts, health.job_workout_summary,
    health.job_daily_steps, mail.job_sender_rollup, mail.job_redact_pii, football.job_play_stat_facts,
    football.job_injury_reports, football.job_stat_tables,
], ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert not PYTHON_NODES.search(plan)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_message_scan_is_pruned_and_filtered(spark, tiny_dir):
    plan = _plan(weather.job_stage_weather(spark, tiny_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("EqualTo(topic," in s for s in scans)
    assert all("timestamp" not in s.split("ReadSchema:")[1] for s in scans)
