"""Keyed merge operators: upsert with NULL overwrite and replay, key and group replacement, marks, column sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.merge import (
    after_high_water,
    latest_per_key,
    replace_groups,
    replace_keys,
    sync_columns,
    unseen,
    upsert,
)

T0 = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_overwrites_with_null_keeps_created_and_replays(spark):
    target = spark.createDataFrame([(1, "a", 10.0, T0), (2, "b", 20.0, T0)], "k long, v string, x double, created timestamp")
    batch = spark.createDataFrame([(1, None, 11.0, T0 + dt.timedelta(days=1), 1), (1, "late", 9.0, T0, 0),
                                   (3, "c", 30.0, T0 + dt.timedelta(days=2), 2)],
                                  "k long, v string, x double, created timestamp, seq long")
    out = upsert(target, batch.drop("created").withColumn("created", F.lit(T0 + dt.timedelta(days=5))), ["k"],
                 ["seq"], update_cols=["v", "x"])
    got = {r.k: (r.v, r.x, r.created) for r in out.collect()}
    assert got[1] == (None, 11.0, T0)  # the batch's latest row wins, NULL included; created survives
    assert got[2] == ("b", 20.0, T0) and got[3][0] == "c"
    again = upsert(out, batch.drop("created").withColumn("created", F.lit(T0 + dt.timedelta(days=5))), ["k"],
                   ["seq"], update_cols=["v", "x"])
    assert _rows(again) == _rows(out)


def test_replace_keys_groups_and_unseen(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")], "doc long, n long, v string")
    batch = spark.createDataFrame([(1, 1, "A")], "doc long, n long, v string")
    assert _rows(replace_keys(target, batch, ["doc", "n"])) == [(1, 1, "A"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")]
    groups = spark.createDataFrame([(1,), (2,)], "doc long")
    # document 2 was reprocessed with no rows, so it ends up empty
    assert _rows(replace_groups(target, batch, groups, "doc")) == [(1, 1, "A"), (3, 1, "d")]
    assert _rows(unseen(target, batch, ["doc", "n"])) == [(1, 2, "b"), (2, 1, "c"), (3, 1, "d")]


def test_high_water_marks(spark):
    src = spark.createDataFrame([("p", 1), ("p", 5), ("q", 2), ("q", 4)], "who string, t long")
    tgt = spark.createDataFrame([("p", 5), ("q", 2)], "who string, t long")
    assert _rows(after_high_water(src, tgt, "t")) == []
    assert _rows(after_high_water(src, tgt, "t", inclusive=True)) == [("p", 5)]
    # one mark per person keeps the slower person's later rows
    assert _rows(after_high_water(src, tgt, "t", by=["who"])) == [("q", 4)]
    assert _rows(after_high_water(src, None, "t")) == _rows(src)


def test_sync_columns_and_latest(spark):
    old = spark.createDataFrame([(1, "a")], "k long, v string")
    new = spark.createDataFrame([(2, "b", 7)], "k long, v string, extra int")
    synced = sync_columns(old, new, defaults={"extra": 0})
    assert synced.columns == ["k", "v", "extra"] and _rows(synced) == [(1, "a", 0), (2, "b", 7)]
    revs = spark.createDataFrame([(1, 1, "x"), (1, 3, "z"), (1, 2, "y"), (2, 1, "w")], "k long, rev long, v string")
    assert _rows(latest_per_key(revs, ["k"], ["rev"])) == [(1, 3, "z"), (2, 1, "w")]
