"""Weather and health together: conditions at each outdoor workout, and how daily health moves with the weather at home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timeparse import floor_hour
from tidewater.operators import stats
from tidewater.plans import features, health, weather
from tidewater.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
CONDITIONS = ["location_id", "distance_km", "apparent_temperature", "us_aqi", "outdoor_score"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two places on a sphere, by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def workout_conditions(workout_exports: DataFrame, combined: DataFrame, locations: DataFrame) -> DataFrame:
    """Conditions at the nearest location with data for the hour in which each located workout started.

    An hour's locations, at most as many as are configured, travel as one array, so each workout meets its hour once and
    picks the nearest place there.  Workouts in hours without any data stay, with NULL conditions; a location without
    coordinates is near to none.
    """
    located = F.filter("w.route", lambda p: p["latitude"].isNotNull() & p["longitude"].isNotNull())
    ws = health.distinct_workouts(health.workouts(workout_exports, F.get(located, 0).alias("_place"))).filter("_place IS NOT NULL")
    places = locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("location_id", "latitude", "longitude")
    hours = combined.join(places, "location_id").groupBy("hour").agg(
        F.collect_list(F.struct("latitude", "longitude", "location_id", "apparent_temperature", "us_aqi", "outdoor_score"))
        .alias("_places"))
    place = F.col("_place")
    nearest = F.array_min(F.transform("_places", lambda p: F.struct(
        great_circle_km(place["latitude"], place["longitude"], p["latitude"], p["longitude"]).alias("distance_km"),
        *[p[c].alias(c) for c in CONDITIONS if c != "distance_km"])))
    return ws.withColumn("hour", floor_hour(F.col("start_time"))).join(hours, "hour", "left").withColumn("_n", nearest).select(
        "workout_id", "person", "workout_type", "start_time", "duration_mins", "calories",
        *[F.col(f"_n.{c}").alias(c) for c in CONDITIONS])


def weather_health_correlation(daily_features: DataFrame, daily_weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Correlation of every daily feature with every daily weather measure at home, over the days that have both."""
    measures = [f.name for f in daily_weather.schema if isinstance(f.dataType, T.NumericType)]
    home = daily_weather.join(locations.filter("context = 'home'").select("location_id"), "location_id", "left_semi")
    pairs = daily_features.join(home.withColumnRenamed("date", "record_date"), "record_date")
    return stats.cross_correlations(pairs, features.FEATURES, measures).select(
        F.col("left").alias("feature"), F.col("right").alias("weather_measure"), "pair_count", "correlation")


def _combined(spark: SparkSession, root: str) -> DataFrame:
    messages = read_table(spark, root, "weather_messages")
    return weather.combined_hourly(weather.current_observations(messages), weather.current_air_quality(messages))


def job_workout_conditions(spark: SparkSession, root: str) -> DataFrame:
    return workout_conditions(read_table(spark, root, "workout_exports"), _combined(spark, root),
                              read_table(spark, root, "weather_locations"))


def job_weather_health_correlation(spark: SparkSession, root: str) -> DataFrame:
    return weather_health_correlation(features.features_from(spark, root), weather.daily_summary(_combined(spark, root)),
                                      read_table(spark, root, "weather_locations"))
