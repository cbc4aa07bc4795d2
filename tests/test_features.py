"""Feature rows and models: plain SQL for the rows, closed-form least squares and invariants for the models."""

from __future__ import annotations

import numpy as np
import pytest

from oracle import assert_same
from tidewater.plans import features, features_sql


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", ["features", "targets", "split", "standardized", "summary", "histograms", "minmax",
                                  "correlations", "knn"])
def test_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    job, sql = {
        "features": (features.job_daily_features, features_sql.DAILY_FEATURES_SQL),
        "targets": (features.job_next_night_targets, features_sql.NEXT_NIGHT_TARGETS_SQL),
        "split": (features.job_ordered_split, features_sql.ORDERED_SPLIT_SQL),
        "standardized": (features.job_standardize_features, features_sql.STANDARDIZE_FEATURES_SQL),
        "summary": (features.job_feature_summary, features_sql.FEATURE_SUMMARY_SQL),
        "histograms": (features.job_feature_histograms, features_sql.FEATURE_HISTOGRAMS_SQL),
        "minmax": (features.job_minmax_features, features_sql.MINMAX_FEATURES_SQL),
        "correlations": (features.job_feature_correlations, features_sql.FEATURE_CORRELATIONS_SQL),
        "knn": (features.job_knn_target_estimate, features_sql.KNN_TARGET_ESTIMATE_SQL),
    }[name]
    assert_same(job(spark, root), root, sql)


def test_linear_model_is_least_squares(spark, data_root):
    root = f"{data_root}/sf0.1"
    split = features._split(features.features_from(spark, root))
    rows = split.toPandas()
    cols = features.FEATURES
    train = rows[rows.split == "train"]
    x = train[cols].astype(float).fillna(0.0).to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0

    def z(frame):
        v = frame[cols].astype(float).to_numpy()
        out = (v - mean) / std
        out[:, x.std(axis=0) == 0] = 0.0
        return np.nan_to_num(out)

    design = np.column_stack([np.ones(len(train)), z(train)])
    coef, *_ = np.linalg.lstsq(design, train[features.TARGET].astype(float).to_numpy(), rcond=None)
    test = rows[rows.split == "test"].sort_values(["record_date", "person"])
    expected = np.column_stack([np.ones(len(test)), z(test)]) @ coef
    got = features.linear_model(split).toPandas().sort_values(["record_date", "person"])
    assert len(got) == len(test) > 0
    np.testing.assert_allclose(got.prediction.to_numpy(), expected, rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(got.residual.to_numpy(), got.actual.to_numpy() - got.prediction.to_numpy())


def test_forest_predictions_stay_in_train_range(spark, data_root):
    root = f"{data_root}/sf0.1"
    split = features._split(features.features_from(spark, root))
    train = split.filter("split = 'train'").toPandas()[features.TARGET]
    preds = features.job_forest_sleep_model(spark, root).toPandas()
    assert set(preds.variant) == {"base", "knn"}
    assert preds.prediction.between(train.min() - 1e-9, train.max() + 1e-9).all()
    n_test = split.filter("split = 'test'").count()
    assert (preds.groupby("variant").size() == n_test).all()
