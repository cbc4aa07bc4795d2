"""Daily feature vectors, their statistics, nearest neighbours and next-night sleep models.

One row per person and night joins sleep, resting heart rate, overnight
HRV, workouts and steps (all from the health jobs).  Models predict the
next surviving night's total sleep and are scored on the latest fifth of
the rows by date.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import stats
from tidewater.operators.merge import latest_per_key
from tidewater.operators.neighbours import nearest
from tidewater.plans import health
from tidewater.session import run_folder

FEATURES = [
    "rem_hours", "core_hours", "deep_hours", "awake_hours", "total_sleep_hours", "sleep_start_hour",
    "resting_heart_rate", "overnight_avg_hrv", "workout_count", "total_workout_mins", "total_workout_calories",
    "avg_cal_per_min", "step_count",
]
TARGETS = ["next_total_sleep", "next_deep_hours", "next_rem_hours"]
KEY = ["record_date", "person"]
TARGET = "next_total_sleep"
SEED = 42


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def daily_features(nights: DataFrame, rhr: DataFrame, hrv_daily: DataFrame, workout_stats: DataFrame,
                   steps: DataFrame) -> DataFrame:
    """One row per person and night with the 13 features; rows missing HR, HRV or steps are dropped."""
    base = latest_per_key(nights.filter(F.col("total_sleep") > 0), ["person", "record_date"],
                          [F.col("total_sleep").desc(), F.col("sleep_start").asc_nulls_last(),
                           F.col("data_source").asc_nulls_last()])
    hr = rhr.filter(F.col("resting_hr").between(30, 120)).groupBy("person", "record_date").agg(
        F.avg("resting_hr").alias("resting_heart_rate"))
    hv = hrv_daily.select("person", F.col("date").alias("record_date"), F.col("overnight_avg").alias("overnight_avg_hrv"))
    wk = workout_stats.select("person", F.col("date").alias("record_date"), "workout_count", "total_workout_mins",
                              "total_workout_calories", "avg_cal_per_min")
    st = steps.select("person", F.col("date").alias("record_date"), F.col("total_steps").alias("step_count"))
    j = base.join(hr, ["person", "record_date"], "left").join(hv, ["person", "record_date"], "left").join(
        wk, ["person", "record_date"], "left").join(st, ["person", "record_date"], "left")
    j = j.filter(F.col("resting_heart_rate").isNotNull() & F.col("overnight_avg_hrv").isNotNull()
                 & F.col("step_count").isNotNull())
    return j.select(
        "record_date", "person", _zero("rem").alias("rem_hours"), _zero("core").alias("core_hours"),
        _zero("deep").alias("deep_hours"), _zero("awake").alias("awake_hours"), F.col("total_sleep").alias("total_sleep_hours"),
        (F.hour("sleep_start") + F.minute("sleep_start") / 60.0).alias("sleep_start_hour"),
        "resting_heart_rate", "overnight_avg_hrv",
        F.coalesce(F.col("workout_count"), F.lit(0)).cast("bigint").alias("workout_count"),
        _zero("total_workout_mins").alias("total_workout_mins"), _zero("total_workout_calories").alias("total_workout_calories"),
        _zero("avg_cal_per_min").alias("avg_cal_per_min"), F.col("step_count").cast("double").alias("step_count"),
    )


def next_targets(features: DataFrame) -> DataFrame:
    """The next surviving row's sleep per person, whatever the gap; each person's last row is dropped."""
    w = Window.partitionBy("person").orderBy("record_date")
    return features.select(
        "record_date", "person",
        F.lead("total_sleep_hours").over(w).alias("next_total_sleep"),
        F.lead("deep_hours").over(w).alias("next_deep_hours"),
        F.lead("rem_hours").over(w).alias("next_rem_hours"),
        F.lead("record_date").over(w).alias("_next"),
    ).filter(F.col("_next").isNotNull()).drop("_next")


def ordered_split(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Label rows train / test by (record_date, person) order; the last ceil(f n) are test.

    The global position comes from per-date counts (a small table) plus a
    rank within the date, so no single task orders the whole frame.
    """
    per_date = rows.groupBy("record_date").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_date.withColumns({
        "_before": F.coalesce(F.sum("_c").over(Window.orderBy("record_date").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)),
        "_n": F.sum("_c").over(Window.partitionBy()),
    })
    r = rows.withColumn("_r", F.row_number().over(Window.partitionBy("record_date").orderBy("person")))
    j = r.join(offsets.select("record_date", "_before", "_n"), "record_date")
    pos = F.col("_before") + F.col("_r")
    cut = F.col("_n") - F.ceil(F.col("_n") * test_fraction)
    return j.withColumn("split", F.when(pos > cut, "test").otherwise("train")).drop("_r", "_before", "_n")


def nearest_days(features: DataFrame, k: int = 6) -> DataFrame:
    z = stats.standardize(features, FEATURES)
    nb = nearest(z, KEY, FEATURES, k, payload_cols=["total_sleep_hours"])
    raw = features.select(F.col("record_date").alias("nb_record_date"), F.col("person").alias("nb_person"),
                          F.col("total_sleep_hours").alias("_raw_sleep"))
    return nb.join(raw, ["nb_record_date", "nb_person"], "left").select(
        "record_date", "person", F.col("neighbour_rank").cast("int"), F.col("nb_record_date").alias("neighbour_date"),
        F.col("nb_person").alias("neighbour_person"), "distance", F.col("_raw_sleep").alias("neighbour_total_sleep"))


def modelling_rows(features: DataFrame) -> DataFrame:
    return features.join(next_targets(features), KEY, "inner")


def knn_estimate(features: DataFrame, k: int = 5) -> DataFrame:
    """Mean next-night sleep of each row's ``k`` nearest earlier rows; the global mean when none exist.

    The rows are the feature days that have a next-night target, standardized
    over those rows.
    """
    z = stats.standardize(modelling_rows(features), FEATURES)
    nb = nearest(z, KEY, FEATURES, k, payload_cols=[TARGET], order_col="record_date")
    est = nb.groupBy(*KEY).agg(F.avg(f"nb_{TARGET}").alias("_est"), F.count(F.lit(1)).alias("neighbour_count"))
    overall = z.agg(F.avg(TARGET)).first()[0]
    return z.select(*KEY).join(est, KEY, "left").select(
        *KEY, F.coalesce(F.col("_est"), F.lit(overall)).alias("knn_estimate"),
        F.coalesce(F.col("neighbour_count"), F.lit(0)).cast("int").alias("neighbour_count"))


def _assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
    return VectorAssembler(inputCols=cols, outputCol="features").transform(filled)


def linear_model(split_rows: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """OLS with intercept on train rows standardised by train statistics; predictions for test rows."""
    train = split_rows.filter(F.col("split") == "train")
    z = stats.standardize(split_rows, cols, fit_on=train)
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, solver="normal", regParam=0.0,
                          standardization=False, fitIntercept=True)
    fit_rows = _assemble(z.filter(F.col("split") == "train"), cols)
    test_rows = z.filter(F.col("split") == "test")
    if fit_rows.isEmpty():
        pred = test_rows.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    else:
        pred = lr.fit(fit_rows).transform(_assemble(test_rows, cols))
    return pred.select(*KEY, F.col(TARGET).cast("double").alias("actual"), "prediction",
                       (F.col(TARGET) - F.col("prediction")).alias("residual"))


def fit_forest(split_rows: DataFrame, cols: list[str], trees: int = 200) -> RandomForestRegressionModel | None:
    """The forest fitted on the train rows; None without any."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=trees, maxDepth=6,
                               minInstancesPerNode=4, featureSubsetStrategy="all", seed=SEED)
    fit_rows = _assemble(split_rows.filter(F.col("split") == "train"), cols)
    return None if fit_rows.isEmpty() else rf.fit(fit_rows)


def forest_model(split_rows: DataFrame, cols: list[str], variant: str, trees: int = 200) -> DataFrame:
    """Predictions of the test rows by the forest fitted on the train rows."""
    test_rows, forest = split_rows.filter(F.col("split") == "test"), fit_forest(split_rows, cols, trees)
    if forest is None:
        pred = test_rows.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    else:
        pred = forest.transform(_assemble(test_rows, cols))
    return pred.select(F.lit(variant).alias("variant"), *KEY, F.col(TARGET).cast("double").alias("actual"),
                       "prediction")


def evaluate(predictions: DataFrame) -> DataFrame:
    """RMSE, R² about the test mean, mean error and row count per model; lowest RMSE is best."""
    g = predictions.groupBy("model").agg(
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))).alias("rmse"),
        F.sum(F.pow(F.col("actual") - F.col("prediction"), 2)).alias("_sse"),
        (F.var_pop("actual") * F.count("actual")).alias("_sst"),
        F.avg(F.col("actual") - F.col("prediction")).alias("mean_error"),
        F.count(F.lit(1)).alias("test_rows"))
    best = F.col("rmse") == F.min("rmse").over(Window.partitionBy())
    return g.select("model", "rmse", (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "mean_error",
                    "test_rows", best.alias("best"))


# --------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------------------------

def features_from(spark: SparkSession, root: str) -> DataFrame:
    raw, wraw = health._raw(spark, root), health._wraw(spark, root)
    nights = health.sleep_nights(raw)
    return daily_features(nights, health.resting_hr_facts(raw), health.hrv_daily(health.hrv_readings(raw), nights),
                          health.daily_workout_stats(health.workouts(wraw)), health.daily_steps(health.step_points(raw)))


def _written(spark, rows, job):
    folder = f"{run_folder(spark, job)}/rows"
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _written_features(spark, root):
    """The feature rows, computed once and read back by every statistic, search and fit of a job."""
    return _written(spark, features_from(spark, root), "features")


def _split(features: DataFrame) -> DataFrame:
    return ordered_split(modelling_rows(features))


def job_daily_features(spark, root):
    return features_from(spark, root)


def job_next_night_targets(spark, root):
    return next_targets(features_from(spark, root))


def job_feature_summary(spark, root):
    return stats.describe(features_from(spark, root), FEATURES)


def job_feature_histograms(spark, root, bins: int = 30):
    return stats.histograms(features_from(spark, root), FEATURES, bins)


def job_feature_correlations(spark, root, target: str = TARGET, top: int = 8):
    rows = modelling_rows(features_from(spark, root))
    c = stats.correlations(rows, FEATURES + TARGETS)
    eligible = (F.col("right") == target) & F.col("left").isin(FEATURES)
    w = Window.partitionBy(eligible).orderBy(F.abs("correlation").desc_nulls_last(), F.col("left").asc())
    r = F.row_number().over(w)
    return c.withColumn("rank_for_target", F.when(eligible & (r <= top), r).cast("int"))


def job_standardize_features(spark, root):
    f = features_from(spark, root)
    return stats.standardize(f, FEATURES).withColumn("workout_count", F.col("workout_count").cast("double"))


def job_minmax_features(spark, root):
    f = features_from(spark, root)
    return stats.minmax_scale(f, FEATURES).withColumn("workout_count", F.col("workout_count").cast("double"))


def job_nearest_days(spark, root, k: int = 6):
    return nearest_days(_written_features(spark, root), k)


def job_knn_target_estimate(spark, root, k: int = 5):
    return knn_estimate(_written_features(spark, root), k)


def job_ordered_split(spark, root):
    return _split(features_from(spark, root)).select("record_date", "person", "split")


def job_linear_sleep_model(spark, root):
    return linear_model(_split(_written_features(spark, root)))


FOREST_VARIANTS = {"base": FEATURES, "knn": [*FEATURES, "knn_estimate"]}


def forest_rows(features: DataFrame) -> DataFrame:
    """Split rows with the neighbour estimate, which only one of the two forests uses."""
    return _split(features).join(knn_estimate(features), KEY, "left")


def forest_models(features: DataFrame) -> DataFrame:
    """The forest without and with the neighbour estimate as a feature."""
    rows = forest_rows(features)
    base, knn = (forest_model(rows, cols, variant) for variant, cols in FOREST_VARIANTS.items())
    return base.unionByName(knn)


def forest_importances(rows: DataFrame, trees: int = 200) -> DataFrame:
    """How much each feature counts in each fitted forest: its share in the reduction of squared error, and its rank.

    One row per variant and feature, 1 in sum per variant, or 0 throughout where no tree splits; no rows without train rows.
    """
    found = []
    for variant, cols in FOREST_VARIANTS.items():
        forest = fit_forest(rows, cols, trees)
        shares = zip(cols, forest.featureImportances.toArray().tolist()) if forest else ()
        ranked = sorted(shares, key=lambda share: (-share[1], share[0]))
        found += [(variant, name, share, rank) for rank, (name, share) in enumerate(ranked, 1)]
    return rows.sparkSession.createDataFrame(found, "variant string, feature string, importance double, importance_rank int")


def job_forest_sleep_model(spark, root):
    return forest_models(_written_features(spark, root))


def job_forest_importances(spark, root):
    return forest_importances(_written(spark, forest_rows(_written_features(spark, root)), "forest"))


def job_model_evaluation(spark, root):
    rows = _written_features(spark, root)
    linear = linear_model(_split(rows)).select(F.lit("linear").alias("model"), "actual", "prediction")
    forests = forest_models(rows).select(F.concat(F.lit("forest_"), F.col("variant")).alias("model"), "actual", "prediction")
    return evaluate(linear.unionByName(forests))
