"""Published forecast messages parse back to exactly the flattened rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import rows_of
from tidewater.plans import weather


def test_messages_round_trip(spark, tiny_dir):
    responses = spark.read.parquet(f"{tiny_dir}/forecast_responses.parquet")
    locations = spark.read.parquet(f"{tiny_dir}/weather_locations.parquet")
    rows = {"weather.observations.raw": weather.flatten_forecast(responses, locations),
            "weather.air_quality.raw": weather.flatten_air_quality(responses, locations)}
    messages = weather.publish_forecasts(*rows.values())
    assert messages.count() == sum(r.count() for r in rows.values())
    for topic, df in rows.items():
        mine = messages.filter(F.col("topic") == topic)
        assert mine.filter(F.col("key").isNull()).count() == 0
        back = mine.select(F.from_json("value", df.schema, weather.JSON_TIME_OPTIONS).alias("r")).select("r.*")
        cols = df.columns
        assert rows_of(back.toPandas(), cols) == rows_of(df.toPandas(), cols)
