"""Global positions from a distributed sort: consecutive, in order, and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.ordering import number_in_order


def test_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b")).repartition(17)
    rows = number_in_order(df, ["a", "b"], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    ordered = [(r.a, r.b) for r in sorted(rows, key=lambda r: r.pos)]
    assert ordered == sorted(ordered)


def test_every_position_once_in_a_wide_table(spark):
    n = 2_000_000
    df = spark.range(0, n, numPartitions=16).select(
        (F.col("id") * 7919 % 1_000_003).alias("a"), F.md5(F.col("id").cast("string")).alias("text"))
    numbered = number_in_order(df, ["a", "text"], "pos")
    got = numbered.agg(F.countDistinct("pos").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi")).first()
    assert tuple(got) == (n, 1, n)


def test_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("a"))
    assert number_in_order(df, ["a"], "pos").count() == 0
