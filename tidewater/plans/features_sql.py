"""Plain SQL statements of the daily feature rows and what is derived from them, for DuckDB.

They build on the health statements (sleep nights, resting heart rate, HRV,
workout statistics, daily steps) and restate the feature rules independently
of the DataFrame code, so tests can compare them.
"""

from tidewater.plans.health_sql import (
    DAILY_STEPS_SQL,
    DAILY_WORKOUT_STATS_SQL,
    HRV_DAILY_SQL,
    RESTING_HR_ROWS_SQL,
    SLEEP_NIGHTS_SQL,
)

FEATURE_COLUMNS = [
    "rem_hours", "core_hours", "deep_hours", "awake_hours", "total_sleep_hours", "sleep_start_hour",
    "resting_heart_rate", "overnight_avg_hrv", "workout_count", "total_workout_mins", "total_workout_calories",
    "avg_cal_per_min", "step_count",
]

DAILY_FEATURES_SQL = f"""
WITH nights AS ({SLEEP_NIGHTS_SQL}),
base AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY person, record_date ORDER BY total_sleep DESC) AS rn
        FROM nights WHERE total_sleep > 0
    ) WHERE rn = 1
),
rhr AS (
    SELECT person, record_date, avg(resting_hr) AS resting_heart_rate
    FROM ({RESTING_HR_ROWS_SQL}) WHERE resting_hr BETWEEN 30 AND 120 GROUP BY 1, 2
),
hrv AS ({HRV_DAILY_SQL}),
ws AS ({DAILY_WORKOUT_STATS_SQL}),
steps AS ({DAILY_STEPS_SQL})
SELECT b.record_date, b.person,
       coalesce(b.rem, 0) AS rem_hours, coalesce(b.core, 0) AS core_hours, coalesce(b.deep, 0) AS deep_hours,
       coalesce(b.awake, 0) AS awake_hours, b.total_sleep AS total_sleep_hours,
       hour(b.sleep_start) + minute(b.sleep_start) / 60.0 AS sleep_start_hour,
       rhr.resting_heart_rate, hrv.overnight_avg AS overnight_avg_hrv,
       coalesce(ws.workout_count, 0) AS workout_count, coalesce(ws.total_workout_mins, 0) AS total_workout_mins,
       coalesce(ws.total_workout_calories, 0) AS total_workout_calories,
       coalesce(ws.avg_cal_per_min, 0) AS avg_cal_per_min, steps.total_steps AS step_count
FROM base b
LEFT JOIN rhr ON rhr.person = b.person AND rhr.record_date = b.record_date
LEFT JOIN hrv ON hrv.person = b.person AND hrv.date = b.record_date
LEFT JOIN ws ON ws.person = b.person AND ws.date = b.record_date
LEFT JOIN steps ON steps.person = b.person AND steps.date = b.record_date
WHERE rhr.resting_heart_rate IS NOT NULL AND hrv.overnight_avg IS NOT NULL AND steps.total_steps IS NOT NULL
"""

NEXT_NIGHT_TARGETS_SQL = f"""
WITH f AS ({DAILY_FEATURES_SQL}),
n AS (
    SELECT record_date, person,
           lead(total_sleep_hours) OVER w AS next_total_sleep, lead(deep_hours) OVER w AS next_deep_hours,
           lead(rem_hours) OVER w AS next_rem_hours, lead(record_date) OVER w AS next_date
    FROM f WINDOW w AS (PARTITION BY person ORDER BY record_date)
)
SELECT record_date, person, next_total_sleep, next_deep_hours, next_rem_hours FROM n WHERE next_date IS NOT NULL
"""

ORDERED_SPLIT_SQL = f"""
WITH t AS ({NEXT_NIGHT_TARGETS_SQL}),
r AS (
    SELECT record_date, person, row_number() OVER (ORDER BY record_date, person) AS i, count(*) OVER () AS n FROM t
)
SELECT record_date, person, CASE WHEN i > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({DAILY_FEATURES_SQL})
SELECT record_date, person,
       {", ".join(f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in FEATURE_COLUMNS)}
FROM f
"""

TARGET_COLUMNS = ["next_total_sleep", "next_deep_hours", "next_rem_hours"]


def _long(source: str, cols: list[str], name: str = "feature") -> str:
    """Rows of ``source`` unpivoted to (record_date, person, <name>, value)."""
    return " UNION ALL ".join(
        f"SELECT record_date, person, '{c}' AS {name}, CAST({c} AS DOUBLE) AS value FROM ({source})" for c in cols)


FEATURE_SUMMARY_SQL = f"""
WITH v AS ({_long(DAILY_FEATURES_SQL, FEATURE_COLUMNS)})
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM v GROUP BY feature
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_long(DAILY_FEATURES_SQL, FEATURE_COLUMNS)}) WHERE value IS NOT NULL),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30.0 AS width FROM v GROUP BY 1),
binned AS (
    SELECT v.feature,
           CASE WHEN r.width = 0 THEN 1 ELSE least(CAST(floor((v.value - r.lo) / r.width) AS INT) + 1, 30) END AS bin
    FROM v JOIN r USING (feature)
),
counts AS (SELECT feature, bin, count(*) AS count FROM binned GROUP BY 1, 2)
SELECT r.feature, CAST(b.bin AS INT) AS bin, r.lo + (b.bin - 1) * r.width AS lower,
       CASE WHEN b.bin = 30 THEN r.hi ELSE r.lo + b.bin * r.width END AS upper, coalesce(c.count, 0) AS count
FROM r, range(1, 31) AS b(bin)
LEFT JOIN counts c ON c.feature = r.feature AND c.bin = b.bin
"""

MINMAX_FEATURES_SQL = f"""
WITH f AS ({DAILY_FEATURES_SQL})
SELECT record_date, person,
       {", ".join(f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN CASE WHEN {c} IS NOT NULL THEN 0.5 END ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in FEATURE_COLUMNS)}
FROM f
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH rows AS (
    SELECT f.*, {", ".join(f"t.{c}" for c in TARGET_COLUMNS)}
    FROM ({DAILY_FEATURES_SQL}) f JOIN ({NEXT_NIGHT_TARGETS_SQL}) t USING (record_date, person)
),
a AS ({_long("SELECT * FROM rows", FEATURE_COLUMNS + TARGET_COLUMNS, "name")}),
pairs AS (
    SELECT l.name AS "left", r.name AS "right",
           CASE WHEN count(*) FILTER (WHERE l.value IS NOT NULL AND r.value IS NOT NULL) < 2 THEN NULL
                WHEN stddev_pop(l.value) FILTER (WHERE r.value IS NOT NULL) = 0
                  OR stddev_pop(r.value) FILTER (WHERE l.value IS NOT NULL) = 0 THEN NULL
                ELSE corr(l.value, r.value) END AS correlation
    FROM a l JOIN a r ON l.record_date = r.record_date AND l.person = r.person
    GROUP BY 1, 2
)
SELECT "left", "right", correlation,
       CASE WHEN "right" = 'next_total_sleep' AND "left" IN ({", ".join(f"'{c}'" for c in FEATURE_COLUMNS)})
            AND rk <= 8 THEN CAST(rk AS INT) END AS rank_for_target
FROM (
    SELECT *, row_number() OVER (PARTITION BY ("right" = 'next_total_sleep'
                                               AND "left" IN ({", ".join(f"'{c}'" for c in FEATURE_COLUMNS)}))
                                 ORDER BY abs(correlation) DESC NULLS LAST, "left") AS rk
    FROM pairs
)
"""

KNN_TARGET_ESTIMATE_SQL = f"""
WITH rows AS (
    SELECT f.*, t.next_total_sleep
    FROM ({DAILY_FEATURES_SQL}) f JOIN ({NEXT_NIGHT_TARGETS_SQL}) t USING (record_date, person)
),
z AS (
    SELECT record_date, person, next_total_sleep,
           {", ".join(f"coalesce(CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END, 0.0) AS {c}" for c in FEATURE_COLUMNS)}
    FROM rows
),
pairs AS (
    SELECT q.record_date, q.person, r.next_total_sleep,
           row_number() OVER (PARTITION BY q.record_date, q.person
                              ORDER BY sqrt({" + ".join(f"(q.{c} - r.{c}) ^ 2" for c in FEATURE_COLUMNS)}),
                                       r.record_date, r.person) AS k
    FROM z q JOIN z r ON r.record_date < q.record_date
),
near AS (SELECT record_date, person, avg(next_total_sleep) AS est, count(*) AS n FROM pairs WHERE k <= 5 GROUP BY 1, 2)
SELECT z.record_date, z.person, coalesce(near.est, (SELECT avg(next_total_sleep) FROM rows)) AS knn_estimate,
       CAST(coalesce(near.n, 0) AS INT) AS neighbour_count
FROM z LEFT JOIN near USING (record_date, person)
"""
