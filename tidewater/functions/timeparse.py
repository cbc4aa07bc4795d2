"""Parsing of the text times found in exports, feeds and messages.

All helpers are pure column expressions and independent of the session time
zone: wall-clock texts become TIMESTAMP_NTZ, texts with an offset or ``Z``
become instants (TIMESTAMP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_MINUTES = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$"


def wall_clock(col: Column) -> Column:
    """Wall-clock time of a text, dropping any UTC offset; NULL if it does not parse.

    ``2025-01-06 23:30:00 -0500`` and ``2025-01-06T23:30`` both give
    ``2025-01-06 23:30:00``.
    """
    return _try_cast(col, "timestamp_ntz")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def strict_wall_clock(col: Column) -> Column:
    """``YYYY-MM-DDTHH:MM[:SS]`` local time, NULL for any other shape or an impossible date."""
    return F.when(col.rlike(WALL_CLOCK_MINUTES), _try_cast(col, "timestamp_ntz"))


def instant(col: Column) -> Column:
    """An ISO or offset text as an instant; ``...T17:00Z`` without seconds is accepted."""
    fixed = F.regexp_replace(col, r"(T\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})$", "$1:00$2")
    return _try_cast(fixed, "timestamp")


def floor_hour(col: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, staying NTZ."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def floor_minute(col: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the minute, staying NTZ."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), F.lit(0))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double (works for NTZ and instants)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 1e6
