"""Text times: wall clock with the offset dropped, instants with offsets, strict local times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.timeparse import floor_hour, instant, strict_wall_clock, wall_clock


def test_time_texts(spark):
    df = spark.createDataFrame([("2025-01-06 23:30:00 -0500",), ("2025-09-07T17:00Z",), ("2025-02-30T10:00",),
                                ("2025-03-01T10:15",), ("not a time",), (None,)], "t string")
    rows = df.select(wall_clock(F.col("t")).alias("w"), instant(F.col("t")).alias("i"),
                     strict_wall_clock(F.col("t")).alias("s")).collect()
    assert rows[0].w == dt.datetime(2025, 1, 6, 23, 30)  # offset dropped, not applied
    assert rows[0].i == dt.datetime(2025, 1, 7, 4, 30)  # the instant, shown in UTC
    assert rows[1].i == dt.datetime(2025, 9, 7, 17, 0)  # no seconds, 'Z' offset
    assert rows[2].s is None  # an impossible date
    assert rows[3].s == dt.datetime(2025, 3, 1, 10, 15)
    assert rows[4].w is None and rows[4].i is None and rows[5].s is None


def test_floor_hour_stays_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 45, 10),)], "t timestamp_ntz")
    row = df.select(floor_hour(F.col("t")).alias("h")).first()
    assert row.h == dt.datetime(2025, 3, 9, 2, 0)
