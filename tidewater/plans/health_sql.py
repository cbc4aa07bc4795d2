"""Plain SQL statements of what several health jobs return, for DuckDB over the landed export tables.

Each statement reads ``health_exports`` under its own name and restates the
job's rules independently of the DataFrame code, so tests can compare them.
"""

# Every point of every export file, with the owner from the file key and the wall-clock time (offset dropped).
_EXPORT_POINTS = """
points AS (
    SELECT
        split_part(_ab_source_file_url, '/', 3) AS person,
        m.name AS metric,
        TRY_CAST(regexp_extract(p.date, '^(\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}(:\\d{2})?)', 1) AS TIMESTAMP) AS point_time,
        p.qty AS qty, p.units AS units, p.source AS source, p."Min" AS min, p."Max" AS max, p."Avg" AS avg
    FROM health_exports, unnest(data.metrics) AS t(m), unnest(m.data) AS u(p)
)"""

HEALTH_EXPORT_INGEST_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, metric, point_time, qty, units, source, min, max, avg
FROM points
WHERE metric <> 'sleep_analysis' AND point_time IS NOT NULL
"""

STEP_POINTS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, point_time AS record_time, qty AS steps, source AS data_source
FROM points
WHERE metric = 'step_count' AND point_time IS NOT NULL
"""

DAILY_STEPS_SQL = f"""
WITH steps AS ({STEP_POINTS_SQL})
SELECT CAST(record_time AS DATE) AS date, person, sum(steps) AS total_steps, count(*) AS point_count
FROM steps
WHERE steps > 0
GROUP BY 1, 2
"""

# Wall-clock part of a point or workout time text, the offset dropped.
_WALL = "TRY_CAST(regexp_extract({x}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}})?)', 1) AS TIMESTAMP)"

WORKOUTS_SQL = f"""
SELECT
    _ab_source_file_url AS source_file,
    split_part(_ab_source_file_url, '/', 3) AS person,
    w.id AS workout_id,
    w.name AS workout_type,
    {_WALL.format(x="w.start")} AS start_time,
    {_WALL.format(x='w."end"')} AS end_time,
    round(CAST(w.duration AS DECIMAL(38, 12)) / 60, 2)::DOUBLE AS duration_mins,
    round(CAST(w.activeEnergyBurned.qty AS DECIMAL(38, 12)), 2)::DOUBLE AS calories,
    w.activeEnergyBurned.units AS calories_units,
    w.intensity.qty AS intensity
FROM workout_exports, unnest(data.workouts) AS t(w)
"""

SLEEP_NIGHTS_SQL = f"""
SELECT DISTINCT
    split_part(_ab_source_file_url, '/', 3) AS person,
    CAST({_WALL.format(x="p.date")} AS DATE) AS record_date,
    p.rem AS rem, p.core AS core, p.deep AS deep, p.awake AS awake,
    coalesce(p.rem, 0) + coalesce(p.core, 0) + coalesce(p.deep, 0) + coalesce(p.awake, 0) AS total_sleep,
    {_WALL.format(x='p."inBedStart"')} AS in_bed_start,
    {_WALL.format(x='p."sleepStart"')} AS sleep_start,
    {_WALL.format(x='p."sleepEnd"')} AS sleep_end,
    {_WALL.format(x='p."inBedEnd"')} AS in_bed_end,
    p.source AS data_source
FROM health_exports, unnest(data.metrics) AS t(m), unnest(m.data) AS u(p)
WHERE m.name = 'sleep_analysis'
"""

HEART_RATE_POINTS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, point_time AS record_time, min, max, avg, source AS data_source
FROM points
WHERE metric = 'heart_rate' AND point_time IS NOT NULL
"""

HRV_READINGS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, point_time AS record_time, qty AS hrv
FROM points
WHERE metric = 'heart_rate_variability' AND point_time IS NOT NULL
"""

ENERGY_POINTS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT
    person, metric, point_time AS record_time,
    CASE WHEN units = 'kJ' THEN CAST(round(CAST(qty AS DECIMAL(10, 3)) / 4.184, 3) AS DECIMAL(10, 3))
         ELSE CAST(qty AS DECIMAL(10, 3)) END AS calories,
    source AS data_source
FROM points
WHERE metric IN ('active_energy', 'basal_energy_burned') AND point_time IS NOT NULL
"""

DAILY_DAYLIGHT_SQL = f"""
WITH {_EXPORT_POINTS},
daylight AS (
    SELECT DISTINCT person, point_time AS record_time, qty AS value, units, source AS data_source
    FROM points
    WHERE metric = 'time_in_daylight' AND point_time IS NOT NULL
)
SELECT CAST(record_time AS DATE) AS date, person, sum(value) AS daylight_minutes, count(*) AS point_count
FROM daylight
WHERE value > 0
GROUP BY 1, 2
"""

SLEEP_STAGES_SQL = f"""
WITH n AS ({SLEEP_NIGHTS_SQL})
SELECT person, record_date, s.stage, s.hours
FROM n, (SELECT 'rem' AS stage, n.rem AS hours UNION ALL SELECT 'core', n.core UNION ALL SELECT 'deep', n.deep
         UNION ALL SELECT 'awake', n.awake) AS s
WHERE total_sleep > 0
"""

# resting_hr_facts without its text key (whose form is open).
RESTING_HR_ROWS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, point_time AS record_time, CAST(point_time AS DATE) AS record_date, qty AS resting_hr
FROM points
WHERE metric = 'resting_heart_rate' AND point_time IS NOT NULL
"""

DAILY_WORKOUT_STATS_SQL = f"""
WITH w AS ({WORKOUTS_SQL}),
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workout_id ORDER BY source_file) AS rn FROM w
    ) WHERE rn = 1 AND duration_mins > 5
)
SELECT CAST(start_time AS DATE) AS date, person, count(*) AS workout_count, sum(duration_mins) AS total_workout_mins,
       sum(calories) AS total_workout_calories, avg(calories / duration_mins) AS avg_cal_per_min
FROM one GROUP BY 1, 2
"""

def _half_up_mean(condition: str) -> str:
    """Mean of positive two-decimal readings rounded half-up to two places, in exact integer hundredths."""
    hundredths = f"sum(CAST(round(hrv * 100) AS BIGINT)) FILTER (WHERE {condition})"
    n = f"count(*) FILTER (WHERE {condition})"
    return f"CASE WHEN {n} > 0 THEN ((2 * {hundredths} + {n}) // (2 * {n})) / 100.0 END"


HRV_DAILY_SQL = f"""
WITH {_EXPORT_POINTS},
hrv AS (
    SELECT DISTINCT person, point_time AS record_time, qty AS hrv
    FROM points WHERE metric = 'heart_rate_variability' AND point_time IS NOT NULL
),
nights AS ({SLEEP_NIGHTS_SQL}),
matched AS (
    SELECT h.person, h.record_time, h.hrv, n.sleep_end,
           row_number() OVER (PARTITION BY h.person, h.record_time, h.hrv ORDER BY n.sleep_end ASC NULLS LAST) AS rn
    FROM hrv h LEFT JOIN nights n
      ON n.person = h.person AND n.sleep_start <= h.record_time
     AND h.record_time <= n.sleep_end + INTERVAL 2 HOUR
    WHERE h.hrv BETWEEN 1 AND 300
),
labelled AS (
    SELECT *, CASE WHEN sleep_end IS NULL THEN 'daytime' WHEN record_time <= sleep_end THEN 'overnight'
                   ELSE 'morning' END AS period
    FROM matched WHERE rn = 1
)
SELECT CAST(record_time AS DATE) AS date, person,
       {_half_up_mean("TRUE")} AS avg_hrv, round(min(hrv), 2) AS min_hrv, round(max(hrv), 2) AS max_hrv,
       count(*) AS reading_count,
       {_half_up_mean("period = 'morning'")} AS morning_avg,
       count(*) FILTER (WHERE period = 'morning') AS morning_count,
       {_half_up_mean("period = 'overnight'")} AS overnight_avg,
       round(min(hrv) FILTER (WHERE period = 'overnight'), 2) AS overnight_min,
       count(*) FILTER (WHERE period = 'overnight') AS overnight_count
FROM labelled GROUP BY 1, 2
"""

HRV_RESTING_HR_SQL = f"""
WITH d AS ({HRV_DAILY_SQL}),
r AS ({RESTING_HR_ROWS_SQL})
SELECT d.date, d.person, d.overnight_avg, d.overnight_count, r.resting_hr
FROM d JOIN r ON r.person = d.person AND r.record_date = d.date
WHERE d.overnight_avg IS NOT NULL
"""

ENERGY_CURVE_SQL = f"""
WITH readings AS (
    SELECT DISTINCT
        split_part(_ab_source_file_url, '/', 3) AS person,
        w.id AS workout_id,
        {_WALL.format(x="e.date")} AS reading_time,
        e.qty AS kcal,
        e.source AS data_source
    FROM workout_exports, unnest(data.workouts) AS t(w), unnest(w.activeEnergy) AS u(e)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workout_id ORDER BY reading_time, kcal, data_source, person) AS reading_no
    FROM readings
),
averaged AS (
    SELECT *, CASE WHEN reading_no >= 4 THEN avg(kcal) OVER (PARTITION BY workout_id ORDER BY reading_no
                                                              ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS moving_avg
    FROM numbered
)
SELECT person, workout_id, CAST(reading_no AS INT) AS reading_no, reading_time, kcal, data_source, moving_avg,
       CASE WHEN lag(moving_avg) OVER w <> 0 THEN (lag(moving_avg) OVER w - moving_avg) / lag(moving_avg) OVER w
       END AS perc_diff_prev
FROM averaged
WINDOW w AS (PARTITION BY workout_id ORDER BY reading_no)
"""

ENERGY_SUMMARY_SQL = f"""
WITH c AS ({ENERGY_CURVE_SQL})
SELECT person, workout_id, data_source, min(reading_time) AS first_time, max(reading_time) AS last_time,
       CAST(round(sum(CAST(kcal AS DECIMAL(18, 6))), 2) AS DECIMAL(20, 2)) AS total_kcal, count(*) AS reading_count
FROM c GROUP BY person, workout_id, data_source
"""

WORKOUT_END_ADJUSTMENT_SQL = f"""
WITH c AS ({ENERGY_CURVE_SQL}),
bounds AS (
    SELECT min(person) AS person, workout_id, min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM c GROUP BY workout_id
),
drops AS (
    SELECT workout_id, perc_diff_prev AS max_drop, reading_time AS drop_time FROM (
        SELECT *, row_number() OVER (PARTITION BY workout_id ORDER BY perc_diff_prev DESC, reading_time ASC) AS rn
        FROM c WHERE perc_diff_prev IS NOT NULL
    ) WHERE rn = 1
)
SELECT b.person, b.workout_id, b.first_time, b.last_time, d.max_drop, d.drop_time,
       CASE WHEN abs(d.max_drop) > 0.15 THEN d.drop_time END AS updated_end_time
FROM bounds b LEFT JOIN drops d ON d.workout_id = b.workout_id
"""

TOP_STEP_DAYS_LOCAL_SQL = f"""
WITH pts AS (
    SELECT DISTINCT split_part(_ab_source_file_url, '/', 3) AS person, p.date AS time_text, p.qty AS steps,
                    p.source AS data_source
    FROM health_exports, unnest(data.metrics) AS t(m), unnest(m.data) AS u(p)
    WHERE m.name = 'step_count'
),
local AS (
    SELECT person, steps,
           CAST(timezone('America/New_York', strptime(time_text, '%Y-%m-%d %H:%M:%S %z')) AS DATE) AS local_date
    FROM pts WHERE steps > 0
),
daily AS (SELECT person, local_date, sum(steps) AS total_steps FROM local GROUP BY 1, 2)
SELECT person, local_date, total_steps, CAST(rank AS INT) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY total_steps DESC, local_date ASC) AS rank FROM daily
) WHERE rank <= 10
"""

_DISTINCT_WORKOUTS = f"""
dw AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workout_id ORDER BY source_file) AS rn FROM ({WORKOUTS_SQL})
    ) WHERE rn = 1
)"""

HR_ZONE_MINUTES_SQL = f"""
WITH hr AS ({HEART_RATE_POINTS_SQL}),
{_DISTINCT_WORKOUTS.strip()},
matched AS (
    SELECT hr.*, dw.workout_id, dw.workout_type, p.birth_date
    FROM hr
    JOIN dw ON dw.person = hr.person AND date_trunc('minute', dw.start_time) <= hr.record_time
           AND hr.record_time <= dw.end_time
    LEFT JOIN people p ON p.person = hr.person
),
zoned AS (
    SELECT *,
        220 - (year(record_time) - year(birth_date)
               - CASE WHEN month(record_time) < month(birth_date)
                        OR (month(record_time) = month(birth_date) AND day(record_time) < day(birth_date))
                      THEN 1 ELSE 0 END) AS max_hr,
        coalesce(epoch(lead(record_time) OVER (PARTITION BY workout_id
                                              ORDER BY record_time, avg, min, max, data_source)
                       - record_time) / 60.0, 0.0) AS minutes
    FROM matched
)
SELECT CAST(record_time AS DATE) AS date, person, workout_type,
    CASE WHEN round(avg, 2) IS NULL OR max_hr IS NULL THEN 'Unknown'
         WHEN round(avg, 2) < max_hr * 0.6 THEN 'Recovery' WHEN round(avg, 2) < max_hr * 0.7 THEN 'Fat Burn'
         WHEN round(avg, 2) < max_hr * 0.8 THEN 'Cardio' WHEN round(avg, 2) < max_hr * 0.9 THEN 'Threshold'
         ELSE 'Peak' END AS zone,
    sum(minutes) AS minutes, count(*) AS reading_count
FROM zoned GROUP BY 1, 2, 3, 4
"""

SLEEP_CALORIES_SQL = f"""
WITH {_DISTINCT_WORKOUTS.strip()},
kcal AS (SELECT person, CAST(start_time AS DATE) AS date, sum(calories) AS workout_kcal FROM dw GROUP BY 1, 2),
n AS ({SLEEP_NIGHTS_SQL})
SELECT n.person, n.record_date, n.total_sleep, n.deep, n.rem, kcal.workout_kcal
FROM n JOIN kcal ON kcal.person = n.person AND kcal.date = n.record_date
"""

METRIC_POINTS_SQL = f"""
WITH {_EXPORT_POINTS}
SELECT DISTINCT person, point_time AS record_time, qty AS value, units, source AS data_source
FROM points
WHERE metric = 'walking_running_distance' AND point_time IS NOT NULL
"""

WORKOUT_ROUTES_SQL = """
SELECT _ab_source_file_url AS source_file, split_part(_ab_source_file_url, '/', 3) AS person, w.id AS workout_id,
       CAST(r.pos AS INT) AS point_no, r.pt.speed AS speed, r.pt.altitude AS altitude, r.pt.latitude AS latitude,
       r.pt.longitude AS longitude
FROM workout_exports, unnest(data.workouts) AS t(w), unnest(w.route) WITH ORDINALITY AS r(pt, pos)
"""

WORKOUT_RECOVERY_AND_DISTANCE_SQL = f"""
SELECT _ab_source_file_url AS source_file, split_part(_ab_source_file_url, '/', 3) AS person, w.id AS workout_id,
       'recovery' AS kind, {_WALL.format(x="h.date")} AS record_time, CAST(NULL AS DOUBLE) AS qty,
       h."Min" AS min, h."Max" AS max, h."Avg" AS avg, h.units AS units
FROM workout_exports, unnest(data.workouts) AS t(w), unnest(w.heartRateRecovery) AS u(h)
UNION ALL
SELECT _ab_source_file_url, split_part(_ab_source_file_url, '/', 3), w.id, 'distance',
       {_WALL.format(x="d.date")}, d.qty, NULL, NULL, NULL, d.units
FROM workout_exports, unnest(data.workouts) AS t(w), unnest(w.walkingAndRunningDistance) AS u(d)
"""

HEALTH_QUALITY_REPORT_SQL = f"""
WITH checks AS (
    SELECT 'hrv_range' AS check_name, count(*) AS failures
    FROM ({HRV_READINGS_SQL}) WHERE hrv < 1 OR hrv > 300
    UNION ALL
    SELECT 'resting_hr_range', count(*) FROM ({RESTING_HR_ROWS_SQL}) WHERE resting_hr < 30 OR resting_hr > 120
    UNION ALL
    SELECT 'kcal_per_min_range', count(*) FROM ({WORKOUTS_SQL})
    WHERE duration_mins <> 0 AND (calories / duration_mins < 0 OR calories / duration_mins > 100)
    UNION ALL
    SELECT 'total_sleep_range', count(*) FROM ({SLEEP_NIGHTS_SQL}) WHERE total_sleep < 0 OR total_sleep > 1440
    UNION ALL
    SELECT 'resting_hr_unique', count(*) FROM (
        SELECT record_time, person, resting_hr FROM ({RESTING_HR_ROWS_SQL}) GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'sleep_not_null', count(*) FROM ({SLEEP_NIGHTS_SQL}) WHERE record_date IS NULL
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
"""

# health_freshness as of 2025-04-01 00:00 UTC (the job's default); modified texts carry their own offsets.
HEALTH_FRESHNESS_SQL = """
WITH newest AS (
    SELECT 'health_exports' AS source,
           (SELECT max(strptime(_ab_source_file_last_modified, '%Y-%m-%d %H:%M:%S %z')) FROM health_exports) AS t
    UNION ALL
    SELECT 'workout_exports',
           (SELECT max(strptime(_ab_source_file_last_modified, '%Y-%m-%d %H:%M:%S %z')) FROM workout_exports)
)
SELECT source, timezone('UTC', t) AS newest, epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - t) / 3600.0 AS age_hours,
       CASE WHEN t IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - t) / 3600.0 <= 72 THEN 'pass'
            WHEN epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - t) / 3600.0 <= 168 THEN 'warn' ELSE 'error' END AS status
FROM newest
"""
