"""Weather and air quality: revised forecast stream to hourly conditions, scores, alerts and ranks.

Inputs are the message log ``weather_messages`` (Kafka layout: topic, key,
value, partition, offset, timestamp), the raw provider responses
``forecast_responses`` and the configured places ``weather_locations``.

Every poll resends a whole forecast day, so a repeated key is a correction:
the revision with the latest ``ingested_at`` wins, then the highest
``(partition, offset)``.  Hours are local wall-clock times (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.bands import (
    AQI_BANDS,
    AQI_DEFAULT,
    COLD_BANDS,
    COLD_DEFAULT,
    HEAT_BANDS,
    HEAT_DEFAULT,
    HUMIDITY_BANDS,
    HUMIDITY_DEFAULT,
    UV_BANDS,
    UV_DEFAULT,
    band,
)
from tidewater.functions.jsontext import one_object
from tidewater.functions.keys import surrogate_key
from tidewater.functions.timeparse import floor_hour, instant, strict_wall_clock
from tidewater.operators.merge import latest_per_key
from tidewater.session import run_folder
from tidewater.sources.messages import write_messages
from tidewater.sources.tables import read_table

TOPIC_OBSERVATIONS = "weather.observations.raw"
TOPIC_AIR_QUALITY = "weather.air_quality.raw"
KEY = ["location_id", "observation_time", "data_resolution"]
RESOLUTIONS = ["15min", "hourly"]

# Variables reported at both resolutions (Fahrenheit, mph, inches, hPa).
SHARED_VARS = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature", "precipitation", "rain",
    "pressure_msl", "surface_pressure", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m",
]
# Variables reported only by the hourly block.
HOURLY_ONLY_VARS = [
    "snowfall", "snow_depth", "cloud_cover", "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high", "visibility",
    "uv_index", "uv_index_clear_sky", "direct_radiation", "diffuse_radiation", "soil_temperature_0cm",
    "soil_moisture_0_to_1cm",
]
# Pollutant, AQI and pollen variables of the air-quality feed.
AIR_VARS = [
    "pm10", "pm2_5", "dust", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone", "uv_index",
    "uv_index_clear_sky", "us_aqi", "us_aqi_pm2_5", "us_aqi_pm10", "us_aqi_nitrogen_dioxide", "us_aqi_ozone",
    "us_aqi_sulphur_dioxide", "us_aqi_carbon_monoxide", "european_aqi", "alder_pollen", "birch_pollen",
    "grass_pollen", "mugwort_pollen", "olive_pollen", "ragweed_pollen",
]
POLLEN_VARS = ["alder_pollen", "birch_pollen", "grass_pollen", "mugwort_pollen", "olive_pollen", "ragweed_pollen"]
# Variables averaged when 15-minute rows roll up to an hour.
HOURLY_MEANS = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature", "pressure_msl",
    "surface_pressure", "wind_speed_10m", "wind_direction_10m",
]

COMMON_COLUMNS = [
    "location_id", "location_name", "latitude", "longitude", "context", "observation_time", "data_resolution",
    "ingested_at", "source",
]
OBSERVATION_COLUMNS = COMMON_COLUMNS + ["elevation_m", "model", "weather_code"] + SHARED_VARS + HOURLY_ONLY_VARS
AIR_QUALITY_COLUMNS = COMMON_COLUMNS + AIR_VARS
TEXT_FIELDS = ["location_id", "location_name", "context", "data_resolution", "source", "model"]

# WMO weather interpretation codes and their descriptions; anything else is 'Unknown'.
WMO_CODES = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast", 45: "Fog", 48: "Depositing rime fog",
    51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle", 56: "Light freezing drizzle",
    57: "Dense freezing drizzle", 61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain",
    66: "Light freezing rain", 67: "Heavy freezing rain", 71: "Slight snowfall", 73: "Moderate snowfall",
    75: "Heavy snowfall", 77: "Snow grains", 80: "Slight rain showers", 81: "Moderate rain showers",
    82: "Violent rain showers", 85: "Slight snow showers", 86: "Heavy snow showers", 95: "Thunderstorm",
    96: "Thunderstorm with slight hail", 99: "Thunderstorm with heavy hail",
}


# --------------------------------------------------------------------------------------------
# Message decoding and current-state tables
# --------------------------------------------------------------------------------------------

def _value_schema(kind: str) -> T.StructType:
    """Every field as text: a field of the wrong type then costs that field, not the message."""
    names = OBSERVATION_COLUMNS if kind == "observations" else AIR_QUALITY_COLUMNS
    return T.StructType([T.StructField(c, T.StringType()) for c in names])


def _parsed(messages: DataFrame, topic: str, kind: str) -> DataFrame:
    text = F.col("value").cast("string")
    return messages.filter(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value", one_object(text, _value_schema(kind)).alias("j")
    )


def _reason(df: DataFrame) -> Column:
    loc = F.col("j.location_id")
    res = F.col("j.data_resolution")
    obs_time = strict_wall_clock(F.col("j.observation_time"))
    return (
        F.when(F.col("j").isNull(), "invalid_json")
        .when(loc.isNull() | (F.length(loc) == 0), "missing_location_id")
        .when(res.isNull() | ~res.isin(RESOLUTIONS), "bad_data_resolution")
        .when(obs_time.isNull(), "bad_observation_time")
    )


def decode_messages(messages: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split one topic's messages into typed rows and undecodable ones.

    ``kind`` is ``observations`` or ``air_quality``.  Returns
    ``(valid, rejected)``: valid rows carry the value's fields (missing or
    JSON-null fields as NULL) plus ``partition`` and ``offset``; rejected rows
    are ``(topic, partition, offset, value, reason)``.
    """
    topic = TOPIC_OBSERVATIONS if kind == "observations" else TOPIC_AIR_QUALITY
    df = _parsed(messages, topic, kind).withColumn("_reason", _reason(F.col("j")))
    rejected = df.filter(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("_reason").alias("reason")
    )
    names = OBSERVATION_COLUMNS if kind == "observations" else AIR_QUALITY_COLUMNS
    cols = []
    for c in names:
        if c == "observation_time":
            cols.append(strict_wall_clock(F.col("j.observation_time")).alias(c))
        elif c == "ingested_at":
            cols.append(instant(F.col("j.ingested_at")).alias(c))
        elif c == "weather_code":
            cols.append(F.col("j.weather_code").try_cast("double").try_cast("int").alias(c))
        elif c in HOURLY_ONLY_VARS and kind == "observations":
            cols.append(F.when(F.col("j.data_resolution") == "hourly", F.col(f"j.{c}").try_cast("double")).alias(c))
        elif c in TEXT_FIELDS:
            cols.append(F.col(f"j.{c}").alias(c))
        else:
            cols.append(F.col(f"j.{c}").try_cast("double").alias(c))
    valid = df.filter(F.col("_reason").isNull()).select(*cols, "partition", "offset")
    return valid, rejected


def revision_order() -> list[Column]:
    """Latest ``ingested_at`` first (NULL last), then the highest partition and offset."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("partition").desc(), F.col("offset").desc()]


def current_rows(valid: DataFrame, kind: str) -> DataFrame:
    """Latest revision per (location, time, resolution), columns exactly as the winner sent them."""
    names = OBSERVATION_COLUMNS if kind == "observations" else AIR_QUALITY_COLUMNS
    return latest_per_key(valid, KEY, revision_order()).select(*names)


def current_observations(messages: DataFrame) -> DataFrame:
    """Batch form of the observation stream's table: the current row of every key."""
    valid, _ = decode_messages(messages, "observations")
    return current_rows(valid, "observations")


def current_air_quality(messages: DataFrame) -> DataFrame:
    """Batch form of the air-quality stream's table."""
    valid, _ = decode_messages(messages, "air_quality")
    return current_rows(valid, "air_quality")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages of either topic that cannot be decoded into an observation, with a reason."""
    _, bad_obs = decode_messages(messages, "observations")
    _, bad_aq = decode_messages(messages, "air_quality")
    return bad_obs.unionByName(bad_aq)


def stage_weather(observations: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Weather and air-quality rows side by side per key, with a surrogate ``observation_id``.

    A key present in one topic only keeps its row; the other side's
    measurements are NULL and the shared descriptive columns come from
    whichever side exists (weather first).
    """
    aq = air_quality.select(
        *KEY,
        *[F.col(c).alias(f"_aq_{c}") for c in COMMON_COLUMNS if c not in KEY],
        *[F.col(v).alias("air_uv_index" if v == "uv_index" else (f"_aq_{v}" if v == "uv_index_clear_sky" else v)) for v in AIR_VARS],
    )
    j = observations.join(aq, on=KEY, how="full_outer")
    out = []
    for c in OBSERVATION_COLUMNS:
        if c in KEY:
            out.append(F.col(c))
        elif c in COMMON_COLUMNS:
            out.append(F.coalesce(F.col(c), F.col(f"_aq_{c}")).alias(c))
        else:
            out.append(F.col(c))
    out.append(surrogate_key("location_id", "observation_time", "data_resolution", sep="|").alias("observation_id"))
    air_out = [v for v in AIR_VARS if v not in ("uv_index", "uv_index_clear_sky")] + ["air_uv_index"]
    return j.select(*out, *[F.col(v) for v in air_out])


# --------------------------------------------------------------------------------------------
# Hourly conditions
# --------------------------------------------------------------------------------------------

def hourly_rollup(observations: DataFrame) -> DataFrame:
    """15-minute rows to hours, with the hourly-only variables of the hourly row attached.

    An hour with no 15-minute row is absent.  The rollup groups on
    (location, hour), a high-cardinality key, so the hot location does not
    land in one task; the aggregation combines map-side before the shuffle.
    """
    quarter = observations.filter(F.col("data_resolution") == "15min").withColumn(
        "hour", floor_hour(F.col("observation_time"))
    )
    agg = quarter.groupBy("location_id", "hour").agg(
        *[F.avg(c).alias(c) for c in HOURLY_MEANS],
        F.max("wind_gusts_10m").alias("wind_gusts_10m"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("rain").alias("rain"),
        F.mode("weather_code", True).alias("weather_code"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    hourly = observations.filter(F.col("data_resolution") == "hourly").select(
        "location_id", F.col("observation_time").alias("hour"), *HOURLY_ONLY_VARS
    )
    return agg.join(hourly, on=["location_id", "hour"], how="left").select(
        "location_id", "hour", *HOURLY_MEANS[:4], *HOURLY_MEANS[4:], "wind_gusts_10m", "precipitation", "rain",
        "weather_code", "reading_count", *HOURLY_ONLY_VARS,
    )


def risk_bands(hourly: DataFrame) -> DataFrame:
    """Heat, cold, humidity and UV categories of each hour."""
    return hourly.withColumns({
        "heat_risk": band(F.col("apparent_temperature"), HEAT_BANDS, HEAT_DEFAULT),
        "cold_risk": band(F.col("apparent_temperature"), COLD_BANDS, COLD_DEFAULT),
        "humidity_level": band(F.col("dew_point_2m"), HUMIDITY_BANDS, HUMIDITY_DEFAULT),
        "uv_risk": band(F.col("uv_index"), UV_BANDS, UV_DEFAULT),
    })


def pressure_change(hourly: DataFrame) -> DataFrame:
    """Pressure minus its value one and three rows earlier per location (rows, not hours)."""
    w = Window.partitionBy("location_id").orderBy("hour")
    return hourly.withColumns({
        "pressure_change_1h": F.col("pressure_msl") - F.lag("pressure_msl", 1).over(w),
        "pressure_change_3h": F.col("pressure_msl") - F.lag("pressure_msl", 3).over(w),
    })


def _excess(col: Column, limit: float, above: bool = True) -> Column:
    diff = (col - F.lit(limit)) if above else (F.lit(limit) - col)
    return F.coalesce(F.greatest(diff, F.lit(0.0)), F.lit(0.0))


def _clamp(col: Column) -> Column:
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(100.0))


def exercise_score_expr() -> Column:
    """100 minus heat, cold, gust, precipitation, UV and humidity penalties, clamped to 0..100."""
    penalty = (
        5 * _excess(F.col("apparent_temperature"), 95)
        + 3 * _excess(F.col("apparent_temperature"), 20, above=False)
        + 2 * _excess(F.col("wind_gusts_10m"), 30)
        + F.when(F.col("precipitation") > 0, F.lit(30.0)).otherwise(F.lit(0.0))
        + 5 * _excess(F.col("uv_index"), 8)
        + 2 * _excess(F.col("relative_humidity_2m"), 85)
    )
    return _clamp(F.lit(100.0) - penalty)


def exercise_score(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("exercise_score", exercise_score_expr())


def combine_air_quality(hourly: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Left-join each hour to its hourly air-quality row; AQI category, pollen load, outdoor score.

    A missing or NULL AQI is categorised ``hazardous`` but takes no AQI
    penalty, as the source marts do.
    """
    aq = air_quality.filter(F.col("data_resolution") == "hourly").select(
        "location_id", F.col("observation_time").alias("hour"),
        *[F.col(v).alias("aq_uv_index" if v == "uv_index" else v) for v in AIR_VARS if v != "uv_index_clear_sky"],
    )
    j = hourly.join(aq, on=["location_id", "hour"], how="left")
    aqi = F.col("us_aqi")
    grass_ragweed = F.coalesce(F.col("grass_pollen"), F.lit(0.0)) + F.coalesce(F.col("ragweed_pollen"), F.lit(0.0))
    aqi_penalty = F.when(aqi > 150, 40.0).when(aqi > 100, 20.0).when(aqi > 50, 5.0).otherwise(0.0)
    pollen_penalty = F.when(grass_ragweed > 50, 15.0).when(grass_ragweed > 20, 5.0).otherwise(0.0)
    return j.withColumns({
        "aqi_category": band(aqi, AQI_BANDS, AQI_DEFAULT),
        "total_pollen": sum((F.coalesce(F.col(p), F.lit(0.0)) for p in POLLEN_VARS[1:]), F.coalesce(F.col(POLLEN_VARS[0]), F.lit(0.0))),
    }).withColumn("outdoor_score", _clamp(F.col("exercise_score") - aqi_penalty - pollen_penalty))


def combined_hourly(observations: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Hourly conditions with bands, pressure change, exercise and outdoor scores and air quality."""
    hourly = hourly_rollup(observations)
    return combine_air_quality(exercise_score(pressure_change(risk_bands(hourly))), air_quality)


# --------------------------------------------------------------------------------------------
# Daily marts
# --------------------------------------------------------------------------------------------

def daily_summary(combined: DataFrame) -> DataFrame:
    """44 aggregates per location and local date in one aggregation."""
    c = F.col
    return combined.withColumn("date", F.to_date("hour")).groupBy("location_id", "date").agg(
        F.min("temperature_2m").alias("temp_min"),
        F.max("temperature_2m").alias("temp_max"),
        F.avg("temperature_2m").alias("temp_avg"),
        (F.max("temperature_2m") - F.min("temperature_2m")).alias("temp_range"),
        F.min("apparent_temperature").alias("feels_like_min"),
        F.max("apparent_temperature").alias("feels_like_max"),
        F.avg("relative_humidity_2m").alias("humidity_avg"),
        F.min("relative_humidity_2m").alias("humidity_min"),
        F.max("relative_humidity_2m").alias("humidity_max"),
        F.avg("dew_point_2m").alias("dew_point_avg"),
        F.avg("pressure_msl").alias("pressure_avg"),
        F.min("pressure_msl").alias("pressure_min"),
        F.max("pressure_msl").alias("pressure_max"),
        (F.max("pressure_msl") - F.min("pressure_msl")).alias("pressure_swing"),
        F.max(F.abs(c("pressure_change_3h"))).alias("max_pressure_change_3h"),
        F.avg("wind_speed_10m").alias("wind_speed_avg"),
        F.max("wind_gusts_10m").alias("wind_gust_max"),
        F.sum("precipitation").alias("precipitation_total"),
        F.sum("rain").alias("rain_total"),
        F.sum("snowfall").alias("snowfall_total"),
        F.count_if(c("precipitation") > 0).alias("hours_with_precip"),
        F.max("uv_index").alias("uv_index_max"),
        F.avg("uv_index").alias("uv_index_avg"),
        F.count_if(c("uv_index") >= 6).alias("hours_high_uv"),
        F.avg("cloud_cover").alias("cloud_cover_avg"),
        F.avg("us_aqi").alias("aqi_avg"),
        F.max("us_aqi").alias("aqi_max"),
        F.avg("pm2_5").alias("pm2_5_avg"),
        F.max("pm2_5").alias("pm2_5_max"),
        F.avg("ozone").alias("ozone_avg"),
        F.avg("total_pollen").alias("pollen_load_avg"),
        F.max("total_pollen").alias("pollen_load_max"),
        F.avg("grass_pollen").alias("pollen_grass_avg"),
        F.avg("ragweed_pollen").alias("pollen_ragweed_avg"),
        F.avg("exercise_score").alias("exercise_score_avg"),
        F.min("exercise_score").alias("exercise_score_min"),
        F.avg("outdoor_score").alias("outdoor_score_avg"),
        F.count_if(c("heat_risk").isin("danger", "extreme_danger")).alias("hours_heat_danger"),
        F.count_if(c("heat_risk").isin("caution", "extreme_caution")).alias("hours_heat_caution"),
        F.count_if(c("cold_risk").isin("severe_cold", "extreme_cold")).alias("hours_cold_danger"),
        F.count_if(c("aqi_category").isin("unhealthy", "very_unhealthy", "hazardous")).alias("hours_unhealthy_air"),
        F.mode("humidity_level", True).alias("dominant_humidity_level"),
        F.mode("aqi_category", True).alias("dominant_aqi_category"),
        F.count(F.lit(1)).alias("hours_with_data"),
    )


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def weather_alerts(combined: DataFrame) -> DataFrame:
    """Sixteen hourly flags, a severity sum and an ordered summary; only hours with severity > 0."""
    c = F.col
    feels, aqi, uv = c("apparent_temperature"), c("us_aqi"), c("uv_index")
    swing = F.abs(F.coalesce(c("pressure_change_3h"), F.lit(0.0)))
    flags = {
        "alert_extreme_heat": feels >= 105,
        "alert_heat_caution": feels >= 90,
        "alert_extreme_cold": feels <= 0,
        "alert_freezing": feels <= 32,
        "alert_rapid_pressure_change": swing >= 6,
        "alert_poor_air_quality": aqi > 100,
        "alert_unhealthy_air": aqi > 150,
        "alert_high_pm25": c("pm2_5") > 35,
        "alert_very_high_uv": uv >= 8,
        "alert_extreme_uv": uv >= 11,
        "alert_high_pollen": c("total_pollen") > 50,
        "alert_dangerous_wind": c("wind_gusts_10m") >= 40,
        "alert_skip_outdoor_exercise": c("exercise_score") < 30,
        "alert_outdoor_health_warning": c("outdoor_score") < 40,
        "alert_very_high_humidity": c("relative_humidity_2m") >= 90,
        "alert_very_low_humidity": c("relative_humidity_2m") <= 20,
    }
    severity = (
        F.when(feels >= 105, 3).when(feels >= 90, 1).otherwise(0)
        + F.when(feels <= 0, 3).when(feels <= 32, 1).otherwise(0)
        + F.when(aqi > 150, 3).when(aqi > 100, 1).otherwise(0)
        + F.when(swing >= 6, 2).otherwise(0)
        + F.when(uv >= 11, 2).when(uv >= 8, 1).otherwise(0)
        + F.when(c("total_pollen") > 50, 1).otherwise(0)
    )
    summary = F.concat_ws(
        ", ",
        F.when(feels >= 105, "EXTREME HEAT"),
        F.when((feels >= 90) & (feels < 105), "Heat Caution"),
        F.when(feels <= 0, "EXTREME COLD"),
        F.when((feels > 0) & (feels <= 32), "Freezing"),
        F.when(swing >= 6, "Pressure Shift"),
        F.when(aqi > 150, "UNHEALTHY AIR"),
        F.when((aqi > 100) & (aqi <= 150), "Poor Air"),
        F.when(uv >= 11, "EXTREME UV"),
        F.when((uv >= 8) & (uv < 11), "Very High UV"),
        F.when(c("total_pollen") > 50, "High Pollen"),
        F.when(c("wind_gusts_10m") >= 40, "Dangerous Wind"),
    )
    snapshot = [
        "location_id", "hour", "temperature_2m", "apparent_temperature", "relative_humidity_2m", "pressure_msl",
        "pressure_change_3h", "wind_speed_10m", "wind_gusts_10m", "uv_index", "us_aqi", "pm2_5", "total_pollen",
        "exercise_score", "outdoor_score",
    ]
    return (
        combined.select(*snapshot, *[_flag(v).alias(k) for k, v in flags.items()],
                        F.coalesce(severity, F.lit(0)).alias("severity"), summary.alias("summary"))
        .filter(F.col("severity") > 0)
    )


def compare_locations(combined: DataFrame, locations: DataFrame, home_context: str = "home") -> DataFrame:
    """Per local date: five ranks across locations and differences from the home location.

    Ranking windows partition by date, so each task holds one day's
    locations; the home value is a windowed max over the same partition.
    """
    daily = combined.withColumn("date", F.to_date("hour")).groupBy("location_id", "date").agg(
        F.avg("outdoor_score").alias("avg_outdoor_score"),
        F.max("temperature_2m").alias("max_temp"),
        F.min("temperature_2m").alias("min_temp"),
        F.avg("temperature_2m").alias("avg_temp"),
        F.avg("us_aqi").alias("avg_aqi"),
        (F.max("pressure_msl") - F.min("pressure_msl")).alias("pressure_swing"),
    )
    home = locations.filter(F.col("context") == home_context).select("location_id", F.lit(True).alias("_home"))
    d = daily.join(home, on="location_id", how="left")
    by_date = Window.partitionBy("date")
    is_home = F.coalesce(F.col("_home"), F.lit(False))
    return d.select(
        "location_id", "date", "avg_outdoor_score", "max_temp", "min_temp", "avg_temp", "avg_aqi", "pressure_swing",
        F.rank().over(by_date.orderBy(F.col("avg_outdoor_score").desc_nulls_first())).alias("outdoor_rank"),
        F.rank().over(by_date.orderBy(F.col("max_temp").desc_nulls_first())).alias("heat_rank"),
        F.rank().over(by_date.orderBy(F.col("min_temp").asc_nulls_last())).alias("cold_rank"),
        F.rank().over(by_date.orderBy(F.col("avg_aqi").asc_nulls_last())).alias("air_rank"),
        F.rank().over(by_date.orderBy(F.col("pressure_swing").desc_nulls_first())).alias("pressure_rank"),
        (F.col("avg_temp") - F.max(F.when(is_home, F.col("avg_temp"))).over(by_date)).alias("temp_vs_home"),
        (F.col("avg_aqi") - F.max(F.when(is_home, F.col("avg_aqi"))).over(by_date)).alias("aqi_vs_home"),
    )


def best_location(comparison: DataFrame) -> DataFrame:
    """The top outdoor-ranked location(s) of each date with a known score."""
    return comparison.filter((F.col("outdoor_rank") == 1) & F.col("avg_outdoor_score").isNotNull()).select(
        "date", "location_id", "avg_outdoor_score"
    )


def describe_weather_codes(df: DataFrame, col: str = "weather_code", out: str = "weather_description") -> DataFrame:
    """Add the WMO description of a numeric code; unknown or NULL codes are 'Unknown'."""
    pairs = []
    for code, text in WMO_CODES.items():
        pairs += [F.lit(code), F.lit(text)]
    mapping = F.create_map(*pairs)
    return df.withColumn(out, F.coalesce(F.try_element_at(mapping, F.col(col).cast("int")), F.lit("Unknown")))


def freshness(messages: DataFrame, as_of) -> DataFrame:
    """Per topic: newest valid ``ingested_at``, its age in minutes and pass / warn / error (30 min / 2 h)."""
    spark = messages.sparkSession
    obs, _ = decode_messages(messages, "observations")
    aq, _ = decode_messages(messages, "air_quality")
    newest = (
        obs.select(F.lit(TOPIC_OBSERVATIONS).alias("topic"), "ingested_at")
        .unionByName(aq.select(F.lit(TOPIC_AIR_QUALITY).alias("topic"), "ingested_at"))
        .groupBy("topic").agg(F.max("ingested_at").alias("newest"))
    )
    topics = spark.createDataFrame([(TOPIC_OBSERVATIONS,), (TOPIC_AIR_QUALITY,)], "topic string")
    age_min = F.timestamp_diff("MICROSECOND", F.col("newest"), F.lit(as_of).cast("timestamp")).cast("double") / 6e7
    return topics.join(newest, on="topic", how="left").select(
        "topic", "newest", age_min.alias("age_minutes"),
        F.when(F.col("newest").isNull(), "error").when(age_min <= 30, "pass").when(age_min <= 120, "warn")
        .otherwise("error").alias("status"),
    )


# --------------------------------------------------------------------------------------------
# Provider responses to rows and rows to messages
# --------------------------------------------------------------------------------------------

def _block(names: list[str], with_code: bool = False) -> T.StructType:
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(n, T.ArrayType(T.DoubleType())) for n in names]
    if with_code:
        fields.append(T.StructField("weather_code", T.ArrayType(T.DoubleType())))
    return T.StructType(fields)


def _response_schema(kind: str) -> T.StructType:
    base = [
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()), T.StructField("timezone", T.StringType()),
    ]
    if kind == "weather":
        base += [T.StructField("minutely_15", _block(SHARED_VARS)),
                 T.StructField("hourly", _block(SHARED_VARS + HOURLY_ONLY_VARS, with_code=True))]
    else:
        base += [T.StructField("hourly", _block(AIR_VARS))]
    return T.StructType(base)


def _responses(responses: DataFrame, locations: DataFrame, kind: str) -> DataFrame:
    locs = locations.select("location_id", F.col("name").alias("location_name"), "context")
    parsed = F.from_json("body", _response_schema(kind)).alias("b")
    more = [c for c in responses.columns if c not in ("location_id", "kind", "fetched_at", "body")]
    return responses.filter(F.col("kind") == kind).join(locs, on="location_id", how="inner").select(
        "location_id", "location_name", "context", "fetched_at", parsed, *more)


def _explode_block(df: DataFrame, block: str, resolution: str, names: list[str], source: str,
                   extra: dict[str, Column], with_code: bool, all_names: list[str]) -> DataFrame:
    rows = df.select("*", F.posexplode(F.col(f"b.{block}.time")).alias("_pos", "_time"))
    cols = {
        "location_id": F.col("location_id"), "location_name": F.col("location_name"),
        "latitude": F.col("b.latitude"), "longitude": F.col("b.longitude"), "context": F.col("context"),
        "observation_time": F.col("_time").try_cast("timestamp_ntz"), "data_resolution": F.lit(resolution),
        "ingested_at": F.col("fetched_at"), "source": F.lit(source),
    }
    cols.update(extra)
    if with_code:
        cols["weather_code"] = F.get(F.col(f"b.{block}.weather_code"), F.col("_pos")).cast("int")
    elif "weather_code" in all_names:
        cols["weather_code"] = F.lit(None).cast("int")
    for n in all_names:
        if n in cols:
            continue
        cols[n] = F.get(F.col(f"b.{block}.{n}"), F.col("_pos")) if n in names else F.lit(None).cast("double")
    return rows.select(*[cols[n].alias(n) for n in all_names])


def flatten_forecast(responses: DataFrame, locations: DataFrame, **more: Column) -> DataFrame:
    """One row per weather response, block and position of ``time[]``.

    A missing array, a shorter array or a null element gives NULL; response
    coordinates override the configured ones.  ``more`` adds columns, over those of ``responses`` and the position ``_pos``.
    """
    df = _responses(responses, locations, "weather")
    extra = {"elevation_m": F.col("b.elevation"), "model": F.lit("best_match"), **more}
    names = [*OBSERVATION_COLUMNS, *more]
    quarter = _explode_block(df, "minutely_15", "15min", SHARED_VARS, "forecast-api", extra, False, names)
    hourly = _explode_block(df, "hourly", "hourly", SHARED_VARS + HOURLY_ONLY_VARS, "forecast-api", extra, True, names)
    return quarter.unionByName(hourly)


def flatten_air_quality(responses: DataFrame, locations: DataFrame, **more: Column) -> DataFrame:
    """One hourly row per air-quality response and position of ``hourly.time[]``; ``more`` as for the forecast."""
    df = _responses(responses, locations, "air_quality")
    return _explode_block(df, "hourly", "hourly", AIR_VARS, "forecast-api-air", more, False, [*AIR_QUALITY_COLUMNS, *more])


def replay_archive(messages: DataFrame, responses: DataFrame, locations: DataFrame, kind: str) -> DataFrame:
    """The observation table of one kind from its stream and the archived provider responses, with each row's ``origin``.

    Per location, time and resolution the row ingested last counts as a whole, wherever it comes from: the archive fills
    gaps and never overrides anything newer.  Of equally late rows the stream's count before the archive's, then the
    greatest partition and offset; in the archive the greatest body, then the later place in it.  So replaying again, or in
    another order, changes nothing.
    """
    valid, _ = decode_messages(messages, kind)
    streamed = valid.withColumn("origin", F.lit("stream")).withColumnsRenamed({"partition": "_major", "offset": "_minor"})
    # equally late responses are ranked by body before they become rows, so that no row carries its body along
    same_fetch = Window.partitionBy("kind", "location_id", "fetched_at").orderBy("body")
    ranked = responses.withColumn("_rank", F.row_number().over(same_fetch))
    flatten = flatten_forecast if kind == "observations" else flatten_air_quality
    archived = flatten(ranked, locations, origin=F.lit("archive"), _major=F.col("_rank"), _minor=F.col("_pos").cast("long"))
    both = streamed.unionByName(archived.where("observation_time IS NOT NULL"))
    order = [F.col("ingested_at").desc_nulls_last(), (F.col("origin") == "stream").desc(), F.col("_major").desc(), F.col("_minor").desc()]
    return latest_per_key(both, KEY, order).drop("_major", "_minor")


# ISO texts with microseconds, so that parsing a message gives back its row exactly.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_messages(df: DataFrame, topic: str, key: str = "location_id") -> DataFrame:
    """Rows as keyed JSON messages ``(topic, key, value)``; the key keeps one location's order.

    The value holds every column by name, NULL fields left out, times as ISO
    text.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_TIME_OPTIONS).alias("value"),
    )


def publish_forecasts(weather_rows: DataFrame, air_quality_rows: DataFrame) -> DataFrame:
    """Flattened forecast rows as messages: weather on the observation topic, air quality on its own."""
    return to_messages(weather_rows, TOPIC_OBSERVATIONS).unionByName(to_messages(air_quality_rows, TOPIC_AIR_QUALITY))


# --------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_messages")


def job_stage_weather(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root)
    return stage_weather(current_observations(m), current_air_quality(m))


def job_weather_replay(spark, root):
    """Replay archived responses into both observation tables, set invalid messages aside, and return what counts now."""
    messages, folder = read_table(spark, root, "weather_messages"), run_folder(spark, "weather_replay")
    responses, locations = read_table(spark, root, "forecast_responses"), read_table(spark, root, "weather_locations")
    quarantine(messages).write.parquet(f"{folder}/quarantine")
    shown = ["temperature_2m", "apparent_temperature", "precipitation", "pressure_msl", "us_aqi", "pm2_5"]
    tables = []
    for kind, name in (("observations", "weather"), ("air_quality", "air_quality")):
        replay_archive(messages, responses, locations, kind).write.parquet(f"{folder}/{kind}")
        table = spark.read.parquet(f"{folder}/{kind}")
        values = [(F.col(c) if c in table.columns else F.lit(None)).cast("double").alias(c) for c in shown]
        tables.append(table.select(F.lit(name).alias("kind"), *KEY, "ingested_at", "origin", *values))
    return tables[0].unionByName(tables[1])


def job_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_messages(spark, root))


def job_forecast_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_forecast(read_table(spark, root, "forecast_responses"), read_table(spark, root, "weather_locations"))


def job_air_quality_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_air_quality(read_table(spark, root, "forecast_responses"), read_table(spark, root, "weather_locations"))


def job_forecast_publish(spark: SparkSession, root: str, kafka: dict | None = None) -> DataFrame:
    """Publish the flattened responses to a message folder (or a broker) and return what was written."""
    responses, locations = read_table(spark, root, "forecast_responses"), read_table(spark, root, "weather_locations")
    messages = publish_forecasts(flatten_forecast(responses, locations), flatten_air_quality(responses, locations))
    if kafka is not None:
        write_messages(messages, kafka=kafka)
        return messages
    folder = run_folder(spark, "forecast_messages")
    write_messages(messages, path=folder)
    return spark.read.parquet(folder).select("topic", "key", "value")


def job_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return hourly_rollup(current_observations(_messages(spark, root)))


def job_hourly_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    return risk_bands(job_hourly_rollup(spark, root)).select(
        "location_id", "hour", "heat_risk", "cold_risk", "humidity_level", "uv_risk"
    )


def job_pressure_trend(spark: SparkSession, root: str) -> DataFrame:
    return pressure_change(job_hourly_rollup(spark, root)).select(
        "location_id", "hour", "pressure_msl", "pressure_change_1h", "pressure_change_3h"
    )


def job_exercise_score(spark: SparkSession, root: str) -> DataFrame:
    return exercise_score(job_hourly_rollup(spark, root)).select("location_id", "hour", "exercise_score")


def _combined(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root)
    return combined_hourly(current_observations(m), current_air_quality(m))


def job_weather_air_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _combined(spark, root).select(
        "location_id", "hour", "us_aqi", "pm2_5", "aqi_category", "total_pollen", "exercise_score", "outdoor_score"
    )


def job_daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    locs = read_table(spark, root, "weather_locations").select(
        "location_id", F.col("name").alias("location_name"), "context")
    return daily_summary(_combined(spark, root)).join(locs, on="location_id", how="left")


def job_weather_alerts(spark: SparkSession, root: str) -> DataFrame:
    return weather_alerts(_combined(spark, root))


def job_location_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_locations(_combined(spark, root), read_table(spark, root, "weather_locations"))


def job_best_outdoor_location_daily(spark: SparkSession, root: str) -> DataFrame:
    return best_location(job_location_comparison(spark, root))


def job_weather_code_text(spark: SparkSession, root: str) -> DataFrame:
    """Each weather code seen in the current observations, described, with its row count."""
    obs = current_observations(_messages(spark, root))
    counts = obs.groupBy("weather_code").agg(F.count(F.lit(1)).alias("observation_count"))
    return describe_weather_codes(counts).select("weather_code", "weather_description", "observation_count")


DEFAULT_AS_OF = "2025-04-01 00:00:00"


def job_weather_freshness(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return freshness(_messages(spark, root), as_of)
