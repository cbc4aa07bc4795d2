"""Results do not depend on how many shuffle partitions Spark uses."""

from __future__ import annotations

import pytest

from oracle import assert_rows_close, rows_of
from tidewater.plans import football, health, mail, weather


@pytest.mark.parametrize("job", [
    weather.job_stage_weather,
    weather.job_location_comparison,
    health.job_workout_summary,
    health.job_hrv_daily,
    mail.job_parse_transactions,
    mail.job_sender_rollup,
    football.job_play_stats,
    football.job_injury_reports,
], ids=lambda j: j.__name__)
def test_same_rows_for_any_partition_count(spark, small_dir, job):
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            df = job(spark, small_dir).toPandas()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        results.append(rows_of(df, list(df.columns), digits=None))
    assert_rows_close(results[0], results[1])
