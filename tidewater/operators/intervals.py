"""Point-in-interval joins without a nested loop.

Spark has no native range join.  Both sides are keyed on an entity (such as
a person) plus a day bucket: each interval is exploded into the days it
covers, each point falls in one day, and the equi-join on ``(entity, day)``
is followed by the exact ``start <= t <= end`` test.  The join shuffles on a
high-cardinality key, so one busy entity is spread over many days (tasks)
instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covered_days(start: Column, end: Column) -> Column:
    """Array of the calendar days an interval touches (one day for an empty interval)."""
    s, e = F.to_date(start), F.to_date(end)
    return F.when(e > s, F.sequence(s, e)).otherwise(F.array(s))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: Column,
    end: Column,
    how: str = "inner",
    prefix: str = "iv_",
) -> DataFrame:
    """Join each point to every interval of the same key that contains its time (bounds inclusive).

    Interval columns are returned with ``prefix``; ``start`` and ``end`` are
    expressions over the interval frame (for example an end plus a grace
    period).  ``how='left'`` keeps points without an interval.
    """
    iv = intervals.select(
        *[F.col(c).alias(f"{prefix}{c}") for c in intervals.columns],
        start.alias("_iv_start"),
        end.alias("_iv_end"),
    ).withColumn("_day", F.explode(covered_days(F.col("_iv_start"), F.col("_iv_end"))))
    p = points.withColumn("_day", F.to_date(F.col(time_col)))
    cond = [p[k] == iv[f"{prefix}{k}"] for k in keys] + [p["_day"] == iv["_day"]]
    cond += [p[time_col] >= iv["_iv_start"], p[time_col] <= iv["_iv_end"]]
    joined = p.join(iv, on=cond, how=how)
    return joined.drop(p["_day"]).drop(iv["_day"]).drop("_iv_start", "_iv_end")
