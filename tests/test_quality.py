"""Data-quality checks: violating rows, NULL never failing a range, and fused failure counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import quality as Q


def test_row_checks(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "b", None), (2, None, 120.0), (None, "c", -1.0)],
                               "id long, kind string, x double")
    assert Q.not_null(df, "kind").count() == 1
    assert [tuple(r) for r in Q.unique(df, ["id"]).collect()] == [(1, 2)]
    assert Q.accepted_values(df, "kind", ["a", "b"]).count() == 1  # 'c'; NULL is not a violation
    assert sorted(r.x for r in Q.accepted_range(df, "x", 0, 100).collect()) == [-1.0, 120.0]
    parent = spark.createDataFrame([(1,)], "id long")
    assert [r.id for r in Q.relationships(df, "id", parent, "id").collect()] == [2]
    assert Q.violations(df, F.col("x") > 100).count() == 1


def test_fused_counts_and_report(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 500.0)], "id long, x double")
    counts = Q.count_failures(df, {"x_range": Q.range_violation(F.col("x"), 0, 100), "id_not_null": F.col("id").isNull()})
    report = {r.check_name: (r.failures, r.status) for r in Q.quality_report(spark, [counts]).collect()}
    assert report == {"x_range": (1, "fail"), "id_not_null": (0, "pass")}
