"""Plain SQL statements of what the weather staging jobs return, for DuckDB over the landed message log.

The statements decode ``weather_messages`` themselves (UTF-8 JSON values),
keep valid messages, and pick the latest revision per key, restating the
jobs' rules independently of the DataFrame code.
"""

from tidewater.plans.weather import (
    AIR_VARS,
    HOURLY_ONLY_VARS,
    SHARED_VARS,
    TOPIC_AIR_QUALITY,
    TOPIC_OBSERVATIONS,
)


def _num(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(j->>'$.{name}' AS DOUBLE) END AS {name}")


def _current_sql(topic: str, extra: list[str]) -> str:
    cols = ",\n        ".join(extra)
    return f"""
WITH decoded AS (
    SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
    FROM weather_messages WHERE topic = '{topic}'
),
valid AS (
    SELECT * FROM decoded
    WHERE json_type(j) = 'OBJECT'
      AND length(j->>'$.location_id') > 0
      AND j->>'$.data_resolution' IN ('15min', 'hourly')
      AND regexp_matches(j->>'$.observation_time', '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?$')
      AND TRY_CAST(replace(j->>'$.observation_time', 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
typed AS (
    SELECT
        j->>'$.location_id' AS location_id,
        j->>'$.location_name' AS location_name,
        {_num("latitude")},
        {_num("longitude")},
        j->>'$.context' AS context,
        CAST(replace(j->>'$.observation_time', 'T', ' ') AS TIMESTAMP) AS observation_time,
        j->>'$.data_resolution' AS data_resolution,
        CAST(TRY_CAST(j->>'$.ingested_at' AS TIMESTAMPTZ) AS TIMESTAMP) AS ingested_at,
        j->>'$.source' AS source,
        {cols},
        "partition", "offset"
    FROM valid
)
SELECT * EXCLUDE (rn, "partition", "offset") FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, observation_time, data_resolution
                                 ORDER BY ingested_at DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
    FROM typed
) WHERE rn = 1
"""


WEATHER_STREAM_INGEST_SQL = _current_sql(
    TOPIC_OBSERVATIONS,
    [_num("elevation_m"), "j->>'$.model' AS model",
     "CASE WHEN json_type(j, '$.weather_code') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.weather_code' AS INT) END"
     " AS weather_code"]
    + [_num(v) for v in SHARED_VARS + HOURLY_ONLY_VARS],
)

AIR_QUALITY_STREAM_INGEST_SQL = _current_sql(TOPIC_AIR_QUALITY, [_num(v) for v in AIR_VARS])

_MEANS = ["temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature", "pressure_msl",
          "surface_pressure", "wind_speed_10m", "wind_direction_10m"]

HOURLY_ROLLUP_SQL = f"""
WITH obs AS ({WEATHER_STREAM_INGEST_SQL}),
quarter AS (
    SELECT *, date_trunc('hour', observation_time) AS hour FROM obs WHERE data_resolution = '15min'
),
agg AS (
    SELECT location_id, hour,
           {", ".join(f"avg({v}) AS {v}" for v in _MEANS)},
           max(wind_gusts_10m) AS wind_gusts_10m, sum(precipitation) AS precipitation, sum(rain) AS rain,
           count(*) AS reading_count
    FROM quarter GROUP BY location_id, hour
),
codes AS (
    SELECT location_id, hour, weather_code FROM (
        SELECT location_id, hour, weather_code,
               row_number() OVER (PARTITION BY location_id, hour ORDER BY count(*) DESC, weather_code ASC) AS rn
        FROM quarter WHERE weather_code IS NOT NULL GROUP BY location_id, hour, weather_code
    ) WHERE rn = 1
),
hourly AS (
    SELECT location_id, observation_time AS hour, {", ".join(HOURLY_ONLY_VARS)}
    FROM obs WHERE data_resolution = 'hourly'
)
SELECT agg.location_id, agg.hour, {", ".join(f"agg.{v}" for v in _MEANS)}, agg.wind_gusts_10m, agg.precipitation,
       agg.rain, codes.weather_code, agg.reading_count, {", ".join(f"hourly.{v}" for v in HOURLY_ONLY_VARS)}
FROM agg
LEFT JOIN codes ON codes.location_id = agg.location_id AND codes.hour = agg.hour
LEFT JOIN hourly ON hourly.location_id = agg.location_id AND hourly.hour = agg.hour
"""

HOURLY_RISK_BANDS_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL})
SELECT location_id, hour,
    CASE WHEN apparent_temperature >= 130 THEN 'extreme_danger' WHEN apparent_temperature >= 105 THEN 'danger'
         WHEN apparent_temperature >= 90 THEN 'extreme_caution' WHEN apparent_temperature >= 80 THEN 'caution'
         ELSE 'normal' END AS heat_risk,
    CASE WHEN apparent_temperature <= -20 THEN 'extreme_cold' WHEN apparent_temperature <= 0 THEN 'severe_cold'
         WHEN apparent_temperature <= 20 THEN 'cold_warning' WHEN apparent_temperature <= 32 THEN 'cold'
         ELSE 'normal' END AS cold_risk,
    CASE WHEN dew_point_2m >= 75 THEN 'oppressive' WHEN dew_point_2m >= 70 THEN 'very_humid'
         WHEN dew_point_2m >= 65 THEN 'humid' WHEN dew_point_2m >= 60 THEN 'comfortable'
         WHEN dew_point_2m >= 50 THEN 'dry' ELSE 'very_dry' END AS humidity_level,
    CASE WHEN uv_index >= 11 THEN 'extreme' WHEN uv_index >= 8 THEN 'very_high' WHEN uv_index >= 6 THEN 'high'
         WHEN uv_index >= 3 THEN 'moderate' ELSE 'low' END AS uv_risk
FROM h
"""

PRESSURE_TREND_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL})
SELECT location_id, hour, pressure_msl,
       pressure_msl - lag(pressure_msl, 1) OVER (PARTITION BY location_id ORDER BY hour) AS pressure_change_1h,
       pressure_msl - lag(pressure_msl, 3) OVER (PARTITION BY location_id ORDER BY hour) AS pressure_change_3h
FROM h
"""

EXERCISE_SCORE_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL})
SELECT location_id, hour,
    greatest(0.0, least(100.0, 100.0
        - coalesce(5 * greatest(apparent_temperature - 95, 0), 0)
        - coalesce(3 * greatest(20 - apparent_temperature, 0), 0)
        - coalesce(2 * greatest(wind_gusts_10m - 30, 0), 0)
        - CASE WHEN precipitation > 0 THEN 30 ELSE 0 END
        - coalesce(5 * greatest(uv_index - 8, 0), 0)
        - coalesce(2 * greatest(relative_humidity_2m - 85, 0), 0))) AS exercise_score
FROM h
"""

_POLLEN_SUM = " + ".join(f"coalesce(a.{p}_pollen, 0)" for p in
                         ("alder", "birch", "grass", "mugwort", "olive", "ragweed"))

_COMBINED_FULL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
e AS ({EXERCISE_SCORE_SQL}),
a AS (SELECT * FROM ({AIR_QUALITY_STREAM_INGEST_SQL}) WHERE data_resolution = 'hourly'),
j AS (
    SELECT h.*, e.exercise_score, a.us_aqi, a.pm2_5, {_POLLEN_SUM} AS total_pollen,
           coalesce(a.grass_pollen, 0) + coalesce(a.ragweed_pollen, 0) AS grass_ragweed
    FROM h
    JOIN e ON e.location_id = h.location_id AND e.hour = h.hour
    LEFT JOIN a ON a.location_id = h.location_id AND a.observation_time = h.hour
)
SELECT *,
    CASE WHEN us_aqi <= 50 THEN 'good' WHEN us_aqi <= 100 THEN 'moderate'
         WHEN us_aqi <= 150 THEN 'unhealthy_sensitive' WHEN us_aqi <= 200 THEN 'unhealthy'
         WHEN us_aqi <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS aqi_category,
    greatest(0.0, least(100.0, exercise_score
        - CASE WHEN us_aqi > 150 THEN 40 WHEN us_aqi > 100 THEN 20 WHEN us_aqi > 50 THEN 5 ELSE 0 END
        - CASE WHEN grass_ragweed > 50 THEN 15 WHEN grass_ragweed > 20 THEN 5 ELSE 0 END)) AS outdoor_score
FROM j
"""

WEATHER_AIR_QUALITY_HOURLY_SQL = f"""
SELECT location_id, hour, us_aqi, pm2_5, aqi_category, total_pollen, exercise_score, outdoor_score
FROM ({_COMBINED_FULL})
"""

LOCATION_COMPARISON_SQL = f"""
WITH c AS ({_COMBINED_FULL}),
daily AS (
    SELECT location_id, CAST(hour AS DATE) AS date, avg(outdoor_score) AS avg_outdoor_score,
           max(temperature_2m) AS max_temp, min(temperature_2m) AS min_temp, avg(temperature_2m) AS avg_temp,
           avg(us_aqi) AS avg_aqi, max(pressure_msl) - min(pressure_msl) AS pressure_swing
    FROM c GROUP BY 1, 2
),
home AS (
    SELECT d.date, d.avg_temp AS home_temp, d.avg_aqi AS home_aqi
    FROM daily d JOIN weather_locations l ON l.location_id = d.location_id AND l.context = 'home'
)
SELECT d.location_id, d.date, avg_outdoor_score, max_temp, min_temp, avg_temp, avg_aqi, pressure_swing,
    CAST(rank() OVER (PARTITION BY d.date ORDER BY avg_outdoor_score DESC NULLS FIRST) AS INT) AS outdoor_rank,
    CAST(rank() OVER (PARTITION BY d.date ORDER BY max_temp DESC NULLS FIRST) AS INT) AS heat_rank,
    CAST(rank() OVER (PARTITION BY d.date ORDER BY min_temp ASC NULLS LAST) AS INT) AS cold_rank,
    CAST(rank() OVER (PARTITION BY d.date ORDER BY avg_aqi ASC NULLS LAST) AS INT) AS air_rank,
    CAST(rank() OVER (PARTITION BY d.date ORDER BY pressure_swing DESC NULLS FIRST) AS INT) AS pressure_rank,
    avg_temp - home.home_temp AS temp_vs_home,
    avg_aqi - home.home_aqi AS aqi_vs_home
FROM daily d LEFT JOIN home ON home.date = d.date
"""

BEST_OUTDOOR_LOCATION_DAILY_SQL = f"""
SELECT date, location_id, avg_outdoor_score
FROM ({LOCATION_COMPARISON_SQL})
WHERE outdoor_rank = 1 AND avg_outdoor_score IS NOT NULL
"""


def _flatten_sql(kind: str, blocks: list[tuple[str, str, list[str], bool]], source: str, extra: str) -> str:
    """One row per response, block and position of the block's time[] array."""
    parts = []
    for block, resolution, names, with_code in blocks:
        values = [f"TRY_CAST((body->'$.{block}.{v}')->>CAST(i AS INT) AS DOUBLE) AS {v}" for v in names]
        if with_code:
            values.insert(0, f"TRY_CAST((body->'$.{block}.weather_code')->>CAST(i AS INT) AS INT) AS weather_code")
        parts.append(f"""
    SELECT r.location_id, l.name AS location_name, CAST(body->>'$.latitude' AS DOUBLE) AS latitude,
           CAST(body->>'$.longitude' AS DOUBLE) AS longitude, l.context,
           TRY_CAST(replace((body->'$.{block}.time')->>CAST(i AS INT), 'T', ' ') AS TIMESTAMP) AS observation_time,
           '{resolution}' AS data_resolution, r.fetched_at AS ingested_at, '{source}' AS source{extra},
           {", ".join(values)}
    FROM (SELECT *, CAST(body AS JSON) AS body FROM forecast_responses WHERE kind = '{kind}') AS r
    JOIN weather_locations l ON l.location_id = r.location_id,
         unnest(range(CAST(coalesce(json_array_length(r.body, '$.{block}.time'), 0) AS BIGINT))) AS t(i)""")
    return "\nUNION ALL BY NAME\n".join(parts)


FORECAST_FLATTEN_SQL = _flatten_sql(
    "weather",
    [("minutely_15", "15min", SHARED_VARS, False), ("hourly", "hourly", SHARED_VARS + HOURLY_ONLY_VARS, True)],
    "forecast-api",
    ", CAST(body->>'$.elevation' AS DOUBLE) AS elevation_m, 'best_match' AS model",
)

AIR_QUALITY_FLATTEN_SQL = _flatten_sql("air_quality", [("hourly", "hourly", AIR_VARS, False)], "forecast-api-air", "")

# Keys of the undecodable messages (the reason wording is open, so it is left out).
QUARANTINE_KEYS_SQL = f"""
WITH decoded AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
    FROM weather_messages WHERE topic IN ('{TOPIC_OBSERVATIONS}', '{TOPIC_AIR_QUALITY}')
)
SELECT topic, "partition", "offset" FROM decoded
WHERE NOT coalesce(
    json_type(j) = 'OBJECT'
    AND length(j->>'$.location_id') > 0
    AND j->>'$.data_resolution' IN ('15min', 'hourly')
    AND regexp_matches(j->>'$.observation_time', '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?$')
    AND TRY_CAST(replace(j->>'$.observation_time', 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
"""

_AIR_ONLY = [v for v in AIR_VARS if v not in ("uv_index", "uv_index_clear_sky")]
_DESCRIPTIVE = ["location_name", "latitude", "longitude", "context", "ingested_at", "source"]

# stage_weather without its text key (whose form is open); tests check the key's distinctness separately.
STAGE_WEATHER_ROWS_SQL = f"""
WITH o AS ({WEATHER_STREAM_INGEST_SQL}),
a AS ({AIR_QUALITY_STREAM_INGEST_SQL})
SELECT coalesce(o.location_id, a.location_id) AS location_id,
       {", ".join(f"coalesce(o.{c}, a.{c}) AS {c}" for c in _DESCRIPTIVE[:4])},
       coalesce(o.observation_time, a.observation_time) AS observation_time,
       coalesce(o.data_resolution, a.data_resolution) AS data_resolution,
       {", ".join(f"coalesce(o.{c}, a.{c}) AS {c}" for c in _DESCRIPTIVE[4:])},
       o.elevation_m, o.model, o.weather_code, {", ".join(f"o.{v}" for v in SHARED_VARS + HOURLY_ONLY_VARS)},
       {", ".join(f"a.{v}" for v in _AIR_ONLY)}, a.uv_index AS air_uv_index
FROM o FULL OUTER JOIN a
  ON a.location_id = o.location_id AND a.observation_time = o.observation_time
 AND a.data_resolution = o.data_resolution
"""

# weather_freshness as of 2025-04-01 00:00 UTC (the job's default).
WEATHER_FRESHNESS_SQL = f"""
WITH o AS ({WEATHER_STREAM_INGEST_SQL}),
a AS ({AIR_QUALITY_STREAM_INGEST_SQL}),
newest AS (
    SELECT '{TOPIC_OBSERVATIONS}' AS topic, (SELECT max(ingested_at) FROM o) AS newest
    UNION ALL SELECT '{TOPIC_AIR_QUALITY}', (SELECT max(ingested_at) FROM a)
)
SELECT topic, newest, epoch(TIMESTAMP '2025-04-01 00:00:00' - newest) / 60.0 AS age_minutes,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2025-04-01 00:00:00' - newest) / 60.0 <= 30 THEN 'pass'
            WHEN epoch(TIMESTAMP '2025-04-01 00:00:00' - newest) / 60.0 <= 120 THEN 'warn' ELSE 'error' END AS status
FROM newest
"""
