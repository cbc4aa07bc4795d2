"""Weather marts kept by the stream refresh equal a full rebuild, whatever order batches arrive in."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import rows_of
from tidewater.plans import weather
from tidewater.streaming import weather_marts


def test_refresh_in_batches_equals_rebuild(spark, tiny_dir, tmp_path):
    messages = spark.read.parquet(f"{tiny_dir}/weather_messages.parquet")
    locations = spark.read.parquet(f"{tiny_dir}/weather_locations.parquet")
    inbox = tmp_path / "inbox"
    cuts = ["2025-01-31", "2025-02-28"]
    parts = [F.col("timestamp") < F.lit(cuts[0]).cast("timestamp"),
             (F.col("timestamp") >= F.lit(cuts[0]).cast("timestamp")) & (F.col("timestamp") < F.lit(cuts[1]).cast("timestamp")),
             F.col("timestamp") >= F.lit(cuts[1]).cast("timestamp")]
    for i, cond in enumerate(parts):
        messages.filter(cond).coalesce(1).write.parquet(str(inbox / f"part{i}"))
        # one flat folder with one file per arrival period, taken one file per micro-batch
        src = next(p for p in (inbox / f"part{i}").iterdir() if p.suffix == ".parquet")
        src.rename(inbox / f"{i:03d}.parquet")
    folder = str(tmp_path / "marts")
    weather_marts.run_refresh(spark, str(inbox), locations, folder, max_files_per_trigger=1)

    combined = weather.combined_hourly(weather.current_observations(messages), weather.current_air_quality(messages))
    expected = {
        "daily": weather.daily_summary(combined),
        "alerts": weather.weather_alerts(combined),
        "comparison": weather.compare_locations(combined, locations),
    }
    for name, df in expected.items():
        kept = weather_marts.read_mart(spark, folder, name, locations)
        cols = df.columns
        assert rows_of(kept.select(*cols).toPandas(), cols) == rows_of(df.toPandas(), cols), name
