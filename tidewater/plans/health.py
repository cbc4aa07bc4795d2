"""Health: nested wearable exports to point tables, workout facts, sleep, heart-rate zones and HRV.

Inputs are ``health_exports`` and ``workout_exports`` (one row per landed
export file with its key and modified time) and ``people``.  Exports
overlap, so every point table is DISTINCT over its output columns; point
times are the text's wall clock with the offset dropped (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.keys import surrogate_key
from tidewater.functions.timeparse import floor_hour, floor_minute, instant, seconds_between, wall_clock
from tidewater.operators.intervals import interval_join
from tidewater.operators.merge import latest_per_key
from tidewater.operators import quality as Q
from tidewater.sources.exports import owner_of
from tidewater.sources.tables import read_table

# Metric names found in metric exports.
POINT_METRICS = [
    "active_energy", "basal_energy_burned", "walking_running_distance", "heart_rate", "heart_rate_variability",
    "resting_heart_rate", "physical_effort", "step_count", "time_in_daylight", "walking_speed",
    "walking_step_length",
]
SLEEP_METRIC = "sleep_analysis"
SIMPLE_METRICS = ["walking_running_distance", "physical_effort", "time_in_daylight", "walking_speed", "walking_step_length"]
KJ_PER_KCAL = 4.184
ZONES = [(0.6, "Recovery"), (0.7, "Fat Burn"), (0.8, "Cardio"), (0.9, "Threshold")]


# --------------------------------------------------------------------------------------------
# Metric points
# --------------------------------------------------------------------------------------------

def metric_points(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Flatten exports to one row per (file, metric, point) with ``person`` and ``metric``.

    The metric filter sits between the two explodes, so unwanted metrics'
    point arrays are never expanded.
    """
    m = raw.select(owner_of(F.col("_ab_source_file_url")).alias("person"), F.explode("data.metrics").alias("m"))
    if names is not None:
        m = m.filter(F.col("m.name").isin(names))
    return m.select("person", F.col("m.name").alias("metric"), F.explode("m.data").alias("p"))


def land_points(raw: DataFrame) -> DataFrame:
    """Distinct points of every metric except sleep: the staged point table."""
    pts = metric_points(raw).filter(F.col("metric") != SLEEP_METRIC)
    return pts.select(
        "person", "metric", wall_clock(F.col("p.date")).alias("point_time"),
        F.col("p.qty").alias("qty"), F.col("p.units").alias("units"), F.col("p.source").alias("source"),
        F.col("p.Min").alias("min"), F.col("p.Max").alias("max"), F.col("p.Avg").alias("avg"),
    ).filter(F.col("point_time").isNotNull()).distinct()


def _points(raw: DataFrame, names: list[str]) -> DataFrame:
    return metric_points(raw, names).withColumn("record_time", wall_clock(F.col("p.date"))).filter(
        F.col("record_time").isNotNull())


def kcal(qty: Column, units: Column) -> Column:
    """Energy in kcal as decimal(10,3): kJ are divided by 4.184 and rounded to 3 places."""
    q = qty.cast("decimal(10,3)")
    return F.when(units == "kJ", F.round(q / F.lit(KJ_PER_KCAL).cast("decimal(4,3)"), 3)).otherwise(q).cast("decimal(10,3)")


def energy_points(raw: DataFrame) -> DataFrame:
    return _points(raw, ["active_energy", "basal_energy_burned"]).select(
        "person", "metric", "record_time", kcal(F.col("p.qty"), F.col("p.units")).alias("calories"),
        F.col("p.source").alias("data_source"),
    ).distinct()


def heart_rate_points(raw: DataFrame) -> DataFrame:
    return _points(raw, ["heart_rate"]).select(
        "person", "record_time", F.col("p.Min").alias("min"), F.col("p.Max").alias("max"),
        F.col("p.Avg").alias("avg"), F.col("p.source").alias("data_source"),
    ).distinct()


def hrv_readings(raw: DataFrame) -> DataFrame:
    return _points(raw, ["heart_rate_variability"]).select("person", "record_time", F.col("p.qty").alias("hrv")).distinct()


def resting_hr_facts(raw: DataFrame) -> DataFrame:
    pts = _points(raw, ["resting_heart_rate"]).select("person", "record_time", F.col("p.qty").alias("resting_hr")).distinct()
    return pts.select(
        surrogate_key("record_time", "person", "resting_hr", sep="|").alias("id"), "person", "record_time",
        F.to_date("record_time").alias("record_date"), "resting_hr",
    )


def step_points(raw: DataFrame) -> DataFrame:
    return _points(raw, ["step_count"]).select(
        "person", "record_time", F.col("p.qty").alias("steps"), F.col("p.source").alias("data_source")
    ).distinct()


def simple_metric_points(raw: DataFrame, metric: str) -> DataFrame:
    """Distance, effort, daylight, walking speed or step length points of one metric."""
    if metric not in SIMPLE_METRICS:
        return _points(raw, []).select("person", "record_time", F.lit(None).cast("double").alias("value"),
                                       F.lit(None).cast("string").alias("units"),
                                       F.lit(None).cast("string").alias("data_source"))
    return _points(raw, [metric]).select(
        "person", "record_time", F.col("p.qty").alias("value"), F.col("p.units").alias("units"),
        F.col("p.source").alias("data_source"),
    ).distinct()


def sleep_nights(raw: DataFrame) -> DataFrame:
    """One row per distinct night; total sleep adds all four stages (awake included), NULL as 0."""
    pts = metric_points(raw, [SLEEP_METRIC])
    stages = ["rem", "core", "deep", "awake"]
    total = sum((F.coalesce(F.col(f"p.{s}"), F.lit(0.0)) for s in stages[1:]), F.coalesce(F.col("p.rem"), F.lit(0.0)))
    return pts.select(
        "person", F.to_date(wall_clock(F.col("p.date"))).alias("record_date"),
        *[F.col(f"p.{s}").alias(s) for s in stages], total.alias("total_sleep"),
        wall_clock(F.col("p.inBedStart")).alias("in_bed_start"),
        wall_clock(F.col("p.sleepStart")).alias("sleep_start"),
        wall_clock(F.col("p.sleepEnd")).alias("sleep_end"),
        wall_clock(F.col("p.inBedEnd")).alias("in_bed_end"),
        F.col("p.source").alias("data_source"),
    ).distinct()


# --------------------------------------------------------------------------------------------
# Workouts
# --------------------------------------------------------------------------------------------

def _workout_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_ab_source_file_url").alias("source_file"), owner_of(F.col("_ab_source_file_url")).alias("person"),
        F.explode("data.workouts").alias("w"),
    )


def workouts(raw: DataFrame, *more: Column) -> DataFrame:
    """One row per exported workout per file (no dedup), with ``more`` columns taken from the raw workout ``w``."""
    return _workout_rows(raw).select(
        "source_file", "person", F.col("w.id").alias("workout_id"), F.col("w.name").alias("workout_type"),
        wall_clock(F.col("w.start")).alias("start_time"), wall_clock(F.col("w.end")).alias("end_time"),
        F.round(F.col("w.duration") / 60, 2).alias("duration_mins"),
        F.round(F.col("w.activeEnergyBurned.qty"), 2).alias("calories"),
        F.col("w.activeEnergyBurned.units").alias("calories_units"),
        F.col("w.intensity.qty").alias("intensity"), *more,
    )


def distinct_workouts(ws: DataFrame) -> DataFrame:
    """One row per workout id: the copy from the first source file."""
    return latest_per_key(ws, ["workout_id"], [F.col("source_file").asc()])


def workout_routes(raw: DataFrame) -> DataFrame:
    w = _workout_rows(raw)
    return w.select("source_file", "person", F.col("w.id").alias("workout_id"),
                    F.posexplode("w.route").alias("pos", "r")).select(
        "source_file", "person", "workout_id", (F.col("pos") + 1).cast("int").alias("point_no"),
        F.col("r.speed").alias("speed"), F.col("r.altitude").alias("altitude"),
        F.col("r.latitude").alias("latitude"), F.col("r.longitude").alias("longitude"),
    )


def workout_recovery_and_distance(raw: DataFrame) -> DataFrame:
    w = _workout_rows(raw)
    base = ["source_file", "person", F.col("w.id").alias("workout_id")]
    rec = w.select(*base, F.explode("w.heartRateRecovery").alias("e")).select(
        "source_file", "person", "workout_id", F.lit("recovery").alias("kind"),
        wall_clock(F.col("e.date")).alias("record_time"), F.lit(None).cast("double").alias("qty"),
        F.col("e.Min").alias("min"), F.col("e.Max").alias("max"), F.col("e.Avg").alias("avg"),
        F.col("e.units").alias("units"),
    )
    dist = w.select(*base, F.explode("w.walkingAndRunningDistance").alias("e")).select(
        "source_file", "person", "workout_id", F.lit("distance").alias("kind"),
        wall_clock(F.col("e.date")).alias("record_time"), F.col("e.qty").alias("qty"),
        F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"),
        F.lit(None).cast("double").alias("avg"), F.col("e.units").alias("units"),
    )
    return rec.unionByName(dist)


def energy_readings(raw: DataFrame) -> DataFrame:
    """Distinct per-minute energy readings of all workouts; re-exports count once."""
    return _workout_rows(raw).select(
        "person", F.col("w.id").alias("workout_id"), F.explode("w.activeEnergy").alias("e")
    ).select(
        "person", "workout_id", wall_clock(F.col("e.date")).alias("reading_time"), F.col("e.qty").alias("kcal"),
        F.col("e.source").alias("data_source"),
    ).distinct()


def energy_curve(readings: DataFrame, n: int = 4) -> DataFrame:
    """Moving mean of ``n`` readings (NULL until ``n`` exist) and its relative drop from the previous one."""
    w = Window.partitionBy("workout_id").orderBy("reading_time", "kcal", "data_source", "person")
    df = readings.withColumn("reading_no", F.row_number().over(w))
    ma = F.when(F.col("reading_no") >= n, F.avg("kcal").over(w.rowsBetween(-(n - 1), 0)))
    df = df.withColumn("moving_avg", ma)
    prev = F.lag("moving_avg", 1).over(w)
    return df.withColumn("perc_diff_prev", F.try_divide(prev - F.col("moving_avg"), prev)).select(
        "person", "workout_id", F.col("reading_no").cast("int").alias("reading_no"), "reading_time", "kcal",
        "data_source", "moving_avg", "perc_diff_prev",
    )


def energy_summary(readings: DataFrame) -> DataFrame:
    """First and last reading and total kcal (summed in decimal) per workout and source."""
    return readings.groupBy("person", "workout_id", "data_source").agg(
        F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time"),
        F.round(F.sum(F.col("kcal").cast("decimal(18,6)")), 2).cast("decimal(20,2)").alias("total_kcal"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def workout_end_adjustment(curve: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Largest energy drop per workout; its time becomes the adjusted end if the drop exceeds ``threshold``.

    One row per workout id; should one id appear under several people, the
    row names the first of them in name order.
    """
    order = F.struct(F.col("perc_diff_prev"), (-F.col("reading_no")).alias("r"))
    agg = curve.groupBy("workout_id").agg(
        F.min("person").alias("person"),
        F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time"),
        F.max("perc_diff_prev").alias("max_drop"), F.max_by("reading_time", order).alias("_t"),
    )
    drop_time = F.when(F.col("max_drop").isNotNull(), F.col("_t"))
    return agg.select(
        "person", "workout_id", "first_time", "last_time", "max_drop", drop_time.alias("drop_time"),
        F.when(F.abs(F.col("max_drop")) > threshold, drop_time).alias("updated_end_time"),
    )


def round_to_half_hour(ts: Column) -> Column:
    """Start rounded to the nearest 30 minutes from its minute (:15 and :45 round up; seconds ignored)."""
    steps = F.round(F.minute(ts) / 30.0, 0).cast("int")
    return floor_hour(ts) + F.make_dt_interval(F.lit(0), F.lit(0), steps * 30, F.lit(0))


def workout_summary(ws: DataFrame, adjustment: DataFrame, summary: DataFrame, run_floor: float = 13.0) -> DataFrame:
    """One row per person, type and start: adjusted end and duration, source label, kcal per minute.

    A workout whose energy source contains 'ifit' uses the summed per-minute
    kcal; ``Run`` under ``run_floor`` kcal/min is relabelled ``Hiking``.
    Among copies of the same (person, type, start) iFIT wins, then the
    source name, then the workout id.
    """
    w = distinct_workouts(ws)
    adj = adjustment.filter(F.col("updated_end_time").isNotNull()).select("workout_id", "updated_end_time")
    is_ifit = F.lower(F.col("data_source")).contains("ifit")
    es = latest_per_key(summary.withColumn("_ifit", is_ifit), ["workout_id"],
                        [F.col("_ifit").desc(), F.col("data_source").asc_nulls_last()]).select(
        "workout_id", "data_source", "total_kcal", "_ifit")
    j = w.join(adj, "workout_id", "left").join(es, "workout_id", "left")
    ifit = F.coalesce(F.col("_ifit"), F.lit(False))
    total = F.when(ifit, F.col("total_kcal").cast("double")).otherwise(F.col("calories"))
    duration = F.when(F.col("updated_end_time").isNotNull(),
                      seconds_between(F.col("updated_end_time"), F.col("start_time")) / 60).otherwise(F.col("duration_mins"))
    label = (F.when(ifit, "iFIT").when(F.col("data_source").contains("Apple Watch"), "Apple Watch")
             .otherwise(F.col("data_source")))
    df = j.select(
        "workout_id", "person", F.col("workout_type").alias("_type"), label.alias("data_source"),
        F.col("start_time").alias("workout_start"), round_to_half_hour(F.col("start_time")).alias("start_nearest_30min"),
        F.coalesce(F.col("updated_end_time"), F.col("end_time")).alias("workout_end"),
        total.alias("total_calories"), duration.alias("duration_mins"), "intensity", ifit.alias("_ifit"),
    ).withColumn("calories_per_minute", F.try_divide(F.col("total_calories"), F.col("duration_mins")))
    df = latest_per_key(df, ["person", "_type", "workout_start"],
                        [F.col("_ifit").desc(), F.col("data_source").asc_nulls_last(), F.col("workout_id").asc()])
    wtype = F.when((F.col("_type") == "Run") & (F.col("calories_per_minute") < run_floor), "Hiking").otherwise(F.col("_type"))
    return df.select(
        "workout_id", "person", wtype.alias("workout_type"), "data_source", "workout_start", "start_nearest_30min",
        "workout_end", "total_calories", "duration_mins", "calories_per_minute", "intensity",
    )


# --------------------------------------------------------------------------------------------
# Heart-rate zones, HRV and sleep marts
# --------------------------------------------------------------------------------------------

def age_years(birth: Column, on: Column) -> Column:
    """Age in whole years on a date."""
    return F.floor(F.months_between(on, birth) / 12).cast("int")


def hr_zone(hr: Column, max_hr: Column) -> Column:
    expr = F.when(hr.isNull() | max_hr.isNull(), "Unknown")
    for frac, label in ZONES:
        expr = expr.when(hr < max_hr * frac, label)
    return expr.otherwise("Peak")


def hr_zone_minutes(hr: DataFrame, ws: DataFrame, people: DataFrame) -> DataFrame:
    """Minutes per heart-rate zone by date, person and workout type.

    Readings join workouts of the same person whose minute-floored start and
    end contain them (bucketed range join); each reading counts the minutes
    to the next matched reading of the same workout.
    """
    w = distinct_workouts(ws).select("person", "workout_id", "workout_type", "start_time", "end_time")
    j = interval_join(hr, w, ["person"], "record_time", floor_minute(F.col("start_time")), F.col("end_time"))
    j = j.join(people.select("person", "birth_date"), "person", "left")
    max_hr = 220 - age_years(F.col("birth_date"), F.to_date("record_time"))
    hr_val = F.round(F.col("avg"), 2)
    order = Window.partitionBy("iv_workout_id").orderBy("record_time", "avg", "min", "max", "data_source")
    gap = seconds_between(F.lead("record_time").over(order), F.col("record_time")) / 60
    z = j.select(
        F.to_date("record_time").alias("date"), "person", F.col("iv_workout_type").alias("workout_type"),
        hr_zone(hr_val, max_hr).alias("zone"), F.coalesce(gap, F.lit(0.0)).alias("minutes"),
    )
    return z.groupBy("date", "person", "workout_type", "zone").agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("reading_count"))


def hrv_daily(hrv: DataFrame, nights: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Daily HRV statistics split into overnight, morning and daytime readings.

    A reading matches the person's earliest-ending sleep session with
    ``sleep_start <= t <= sleep_end + grace``: overnight up to the end,
    morning after it, daytime when nothing matches.
    """
    r = hrv.filter(F.col("hrv").between(1, 300)).select("person", "record_time", "hrv")
    sessions = nights.filter(F.col("sleep_start").isNotNull() & F.col("sleep_end").isNotNull()).select(
        "person", "sleep_start", "sleep_end").distinct()
    grace_end = F.col("sleep_end") + F.make_dt_interval(F.lit(0), F.lit(grace_hours), F.lit(0), F.lit(0))
    j = interval_join(r, sessions, ["person"], "record_time", F.col("sleep_start"), grace_end, how="left")
    j = latest_per_key(j, ["person", "record_time", "hrv"], [F.col("iv_sleep_end").asc_nulls_last(), F.col("iv_sleep_start").asc_nulls_last()])
    period = (F.when(F.col("iv_sleep_end").isNull(), "daytime")
              .when(F.col("record_time") <= F.col("iv_sleep_end"), "overnight").otherwise("morning"))
    d = j.select(F.to_date("record_time").alias("date"), "person", "hrv", period.alias("period"))
    # averaged and rounded in decimal, so a mean that lands on a half rounds up exactly
    v, p = F.col("hrv").cast("decimal(18,6)"), F.col("period")

    def r2(c: Column) -> Column:
        return F.round(c, 2).cast("double")

    return d.groupBy("date", "person").agg(
        r2(F.avg(v)).alias("avg_hrv"), r2(F.min(v)).alias("min_hrv"),
        r2(F.max(v)).alias("max_hrv"), F.count(F.lit(1)).alias("reading_count"),
        r2(F.avg(F.when(p == "morning", v))).alias("morning_avg"),
        F.count_if(p == "morning").alias("morning_count"),
        r2(F.avg(F.when(p == "overnight", v))).alias("overnight_avg"),
        r2(F.min(F.when(p == "overnight", v))).alias("overnight_min"),
        F.count_if(p == "overnight").alias("overnight_count"),
    )


def hrv_with_resting_hr(daily: DataFrame, rhr: DataFrame) -> DataFrame:
    return daily.filter(F.col("overnight_avg").isNotNull()).join(
        rhr.select("person", F.col("record_date").alias("date"), "resting_hr"), ["person", "date"], "inner"
    ).select("date", "person", "overnight_avg", "overnight_count", "resting_hr")


def sleep_stages(nights: DataFrame) -> DataFrame:
    return nights.filter(F.col("total_sleep") > 0).select(
        "person", "record_date",
        F.expr("stack(4, 'rem', rem, 'core', core, 'deep', deep, 'awake', awake) as (stage, hours)"),
    )


def workout_kcal_by_day(ws: DataFrame) -> DataFrame:
    return distinct_workouts(ws).groupBy("person", F.to_date("start_time").alias("record_date")).agg(
        F.sum("calories").alias("workout_kcal"))


def sleep_calories(nights: DataFrame, ws: DataFrame) -> DataFrame:
    return nights.join(workout_kcal_by_day(ws), ["person", "record_date"], "inner").select(
        "person", "record_date", "total_sleep", "deep", "rem", "workout_kcal")


def daily_sum(points: DataFrame, value: str, total_name: str) -> DataFrame:
    """Sum of positive values and point count per date and person."""
    return points.filter(F.col(value) > 0).groupBy(F.to_date("record_time").alias("date"), "person").agg(
        F.sum(value).alias(total_name), F.count(F.lit(1)).alias("point_count"))


def daily_steps(steps: DataFrame) -> DataFrame:
    return daily_sum(steps, "steps", "total_steps")


def daily_daylight(daylight: DataFrame) -> DataFrame:
    return daily_sum(daylight, "value", "daylight_minutes")


def top_step_days_local(raw: DataFrame, zone: str = "America/New_York", k: int = 10) -> DataFrame:
    """Each person's ``k`` biggest step days in one named zone (ties to the earlier date)."""
    pts = metric_points(raw, ["step_count"]).select(
        "person", F.col("p.date").alias("t"), F.col("p.qty").alias("steps"), F.col("p.source").alias("src")
    ).distinct()
    local = F.convert_timezone(None, F.lit(zone), instant(F.col("t")).cast("timestamp_ntz"))
    days = pts.filter(F.col("steps") > 0).withColumn("local_date", F.to_date(local)).filter(
        F.col("local_date").isNotNull()).groupBy("person", "local_date").agg(F.sum("steps").alias("total_steps"))
    w = Window.partitionBy("person").orderBy(F.col("total_steps").desc(), F.col("local_date").asc())
    return days.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "person", "local_date", "total_steps", F.col("rank").cast("int"))


def daily_workout_stats(ws: DataFrame, min_minutes: float = 5.0) -> DataFrame:
    w = distinct_workouts(ws).filter(F.col("duration_mins") > min_minutes)
    return w.groupBy(F.to_date("start_time").alias("date"), "person").agg(
        F.count(F.lit(1)).alias("workout_count"), F.sum("duration_mins").alias("total_workout_mins"),
        F.sum("calories").alias("total_workout_calories"),
        F.avg(F.try_divide(F.col("calories"), F.col("duration_mins"))).alias("avg_cal_per_min"),
    )


# --------------------------------------------------------------------------------------------
# Freshness and checks on health marts
# --------------------------------------------------------------------------------------------

def recovery_measures(rhr: DataFrame, daily_hrv: DataFrame, nights: DataFrame, steps: DataFrame) -> DataFrame:
    """``(person, date, measure, value)``: resting heart rate, overnight HRV, sleep and steps of each day that has them."""
    day = F.col("date")
    parts = [
        ("resting_hr", rhr.where("resting_hr BETWEEN 30 AND 120").groupBy("person", F.col("record_date").alias("date")).agg(
            F.avg("resting_hr").alias("value"))),
        ("overnight_hrv", daily_hrv.select("person", day, F.col("overnight_avg").alias("value"))),
        ("total_sleep", nights.where("total_sleep > 0").groupBy("person", F.col("record_date").alias("date")).agg(F.max("total_sleep").alias("value"))),
        ("steps", steps.select("person", day, F.col("total_steps").alias("value"))),
    ]
    frames = [df.select("person", "date", F.lit(name).alias("measure"), F.col("value").cast("double").alias("value")) for name, df in parts]
    return reduce(DataFrame.unionByName, frames).where("value IS NOT NULL AND date IS NOT NULL")


def recovery_baselines(measures: DataFrame, days: int = 28) -> DataFrame:
    """Each value against the same person's values of that measure on the ``days`` calendar days before.

    ``deviation`` counts sample standard deviations; it is NULL below two earlier values and where these are all equal.
    """
    before = Window.partitionBy("person", "measure").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    same = F.min("value").over(before) == F.max("value").over(before)
    spread = F.stddev_samp("value").over(before)
    based = measures.select("*", F.count("value").over(before).alias("baseline_days"), F.avg("value").over(before).alias("baseline_mean"),
                            spread.alias("baseline_sd"), same.alias("_same"))
    deviation = F.when(~F.col("_same"), F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_sd")))
    return based.withColumn("deviation", deviation).drop("_same")


def freshness(sources: dict[str, DataFrame], as_of) -> DataFrame:
    """Newest export modified time per source: pass within 72 h, warn within 168 h, else error."""
    parts = [
        Q.freshness(df, instant(F.col("_ab_source_file_last_modified")), as_of, 72 * 3600, 168 * 3600, 3600,
                    name, "age_hours")
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(raw: DataFrame, workout_raw: DataFrame) -> DataFrame:
    """Range, uniqueness and not-null checks of the health marts as failing-row counts."""
    spark = raw.sparkSession
    rhr = resting_hr_facts(raw)
    ws = workouts(workout_raw)
    nights = sleep_nights(raw)
    kpm = F.when(F.col("duration_mins") != 0, F.try_divide(F.col("calories"), F.col("duration_mins")))
    parts = [
        Q.count_failures(hrv_readings(raw), {"hrv_range": Q.range_violation(F.col("hrv"), 1, 300)}),
        Q.count_failures(rhr, {"resting_hr_range": Q.range_violation(F.col("resting_hr"), 30, 120)}),
        Q.count_failures(ws, {"kcal_per_min_range": Q.range_violation(kpm, 0, 100)}),
        Q.count_failures(nights, {"total_sleep_range": Q.range_violation(F.col("total_sleep"), 0, 1440),
                                  "sleep_not_null": F.col("record_date").isNull()}),
        Q.count_rows(Q.unique(rhr, ["id"]), "resting_hr_unique"),
    ]
    return Q.quality_report(spark, parts)


# --------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "health_exports")


def _wraw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workout_exports")


def job_energy_points(spark, root):
    return energy_points(_raw(spark, root))


def job_heart_rate_points(spark, root):
    return heart_rate_points(_raw(spark, root))


def job_hrv_readings(spark, root):
    return hrv_readings(_raw(spark, root))


def job_resting_hr_facts(spark, root):
    return resting_hr_facts(_raw(spark, root))


def job_step_points(spark, root):
    return step_points(_raw(spark, root))


def job_metric_points(spark, root, metric: str = "walking_running_distance"):
    return simple_metric_points(_raw(spark, root), metric)


def job_sleep_nights(spark, root):
    return sleep_nights(_raw(spark, root))


def job_workouts(spark, root):
    return workouts(_wraw(spark, root))


def job_workout_routes(spark, root):
    return workout_routes(_wraw(spark, root))


def job_workout_recovery_and_distance(spark, root):
    return workout_recovery_and_distance(_wraw(spark, root))


def job_energy_curve(spark, root):
    return energy_curve(energy_readings(_wraw(spark, root)))


def job_energy_summary(spark, root):
    return energy_summary(energy_readings(_wraw(spark, root)))


def job_workout_end_adjustment(spark, root):
    return workout_end_adjustment(job_energy_curve(spark, root))


def job_workout_summary(spark, root):
    wraw = _wraw(spark, root)
    readings = energy_readings(wraw)
    return workout_summary(workouts(wraw), workout_end_adjustment(energy_curve(readings)), energy_summary(readings))


def job_hr_zone_minutes(spark, root):
    return hr_zone_minutes(heart_rate_points(_raw(spark, root)), workouts(_wraw(spark, root)),
                           read_table(spark, root, "people"))


def job_hrv_daily(spark, root):
    raw = _raw(spark, root)
    return hrv_daily(hrv_readings(raw), sleep_nights(raw))


def job_hrv_resting_hr(spark, root):
    raw = _raw(spark, root)
    return hrv_with_resting_hr(hrv_daily(hrv_readings(raw), sleep_nights(raw)), resting_hr_facts(raw))


def job_sleep_stages(spark, root):
    return sleep_stages(sleep_nights(_raw(spark, root)))


def job_sleep_calories(spark, root):
    return sleep_calories(sleep_nights(_raw(spark, root)), workouts(_wraw(spark, root)))


def job_daily_steps(spark, root):
    return daily_steps(step_points(_raw(spark, root)))


def job_daily_daylight(spark, root):
    return daily_daylight(simple_metric_points(_raw(spark, root), "time_in_daylight"))


def job_top_step_days_local(spark, root, zone: str = "America/New_York", k: int = 10):
    return top_step_days_local(_raw(spark, root), zone, k)


def job_daily_workout_stats(spark, root):
    return daily_workout_stats(workouts(_wraw(spark, root)))


DEFAULT_AS_OF = "2025-04-01 00:00:00"


def job_health_freshness(spark, root, as_of: str = DEFAULT_AS_OF):
    return freshness({"health_exports": _raw(spark, root), "workout_exports": _wraw(spark, root)}, as_of)


def job_health_quality_report(spark, root):
    return quality_report(_raw(spark, root), _wraw(spark, root))


# --------------------------------------------------------------------------------------------
# Landing, incremental refresh and the scheduled build
# --------------------------------------------------------------------------------------------

LANDED_POINT_COLUMNS = ["person", "metric", "point_time", "qty", "units", "source", "min", "max", "avg"]


def land_exports(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Write the distinct points as staged tables partitioned by metric and return them."""
    land_points(raw).write.mode("overwrite").partitionBy("metric").parquet(f"{folder}/points")
    return spark.read.parquet(f"{folder}/points").select(*LANDED_POINT_COLUMNS)


def daily_steps_refresher(spark: SparkSession, folder: str):
    """Incremental daily steps kept under ``folder`` (see ``streaming.refresh``)."""
    from tidewater.streaming.refresh import DatePartitionedRefresh

    def points_of(files: DataFrame) -> DataFrame:
        return step_points(files).withColumn("date", F.to_date("record_time"))

    def mart_of(points: DataFrame) -> DataFrame:
        return daily_steps(points.drop("date"))

    return DatePartitionedRefresh(spark, folder, points_of, mart_of,
                                  lambda: instant(F.col("_ab_source_file_last_modified")), "_ab_source_file_url")


def read_daily_steps(refresher) -> DataFrame:
    return refresher.read().select("date", "person", "total_steps", "point_count")


def build_health_marts(spark: SparkSession, raw: DataFrame, wraw: DataFrame, people: DataFrame, folder: str,
                       as_of=None, gate_sources: tuple[str, ...] = ("health_exports",)) -> DataFrame:
    """Freshness gate, staging of every metric and workout, all health marts, then their checks.

    Returns one row per step ``(step, name, rows, status)``.  A gate source
    in error stops the build; the marts are then reported as skipped.
    ``as_of`` defaults to the newest export time in the data.
    """
    if as_of is None:
        as_of = raw.select(instant(F.col("_ab_source_file_last_modified")).alias("t")).unionByName(
            wraw.select(instant(F.col("_ab_source_file_last_modified")).alias("t"))).agg(F.max("t")).first()[0]
    fresh = freshness({"health_exports": raw, "workout_exports": wraw}, as_of).collect()
    report = [("freshness", r["source"], None, r["status"]) for r in fresh]
    blocked = any(r["status"] == "error" and r["source"] in gate_sources for r in fresh)
    readings = energy_readings(wraw)
    curve = energy_curve(readings)
    ws = workouts(wraw)
    nights = sleep_nights(raw)
    summary = energy_summary(readings)
    adjustment = workout_end_adjustment(curve)
    daily_hrv = hrv_daily(hrv_readings(raw), nights)
    marts = {
        "points": land_points(raw), "workouts": ws, "sleep_nights": nights, "energy_curve": curve,
        "energy_summary": summary, "workout_end_adjustment": adjustment,
        "workout_summary": workout_summary(ws, adjustment, summary),
        "hr_zone_minutes": hr_zone_minutes(heart_rate_points(raw), ws, people),
        "hrv_daily": daily_hrv, "hrv_resting_hr": hrv_with_resting_hr(daily_hrv, resting_hr_facts(raw)),
        "sleep_stages": sleep_stages(nights), "sleep_calories": sleep_calories(nights, ws),
        "daily_steps": daily_steps(step_points(raw)),
        "daily_daylight": daily_daylight(simple_metric_points(raw, "time_in_daylight")),
        "daily_workout_stats": daily_workout_stats(ws),
    }
    for name, df in marts.items():
        if blocked:
            report.append(("mart", name, None, "skipped"))
            continue
        path = f"{folder}/{name}"
        written = Observation(name)  # counted by the job that writes the mart
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        report.append(("mart", name, written.get["rows"], "built"))
    if not blocked:
        for r in quality_report(raw, wraw).collect():
            report.append(("check", r["check_name"], r["failures"], r["status"]))
    return spark.createDataFrame(report, "step string, name string, rows long, status string")


def job_recovery_baselines(spark, root):
    raw = _raw(spark, root)
    nights = sleep_nights(raw)
    return recovery_baselines(recovery_measures(resting_hr_facts(raw), hrv_daily(hrv_readings(raw), nights), nights, daily_steps(step_points(raw))))


def job_health_export_ingest(spark, root):
    from tidewater.session import run_folder
    return land_exports(spark, _raw(spark, root), run_folder(spark, "health_export_ingest"))


def job_health_marts_build(spark, root):
    from tidewater.session import run_folder
    return build_health_marts(spark, _raw(spark, root), _wraw(spark, root), read_table(spark, root, "people"),
                              run_folder(spark, "health_marts"))
