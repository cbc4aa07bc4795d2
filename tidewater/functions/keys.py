"""Deterministic text keys for rows (surrogate keys)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"


def surrogate_key(*cols, sep: str = "-", null_text: str = NULL_SENTINEL) -> Column:
    """MD5 of the columns' texts joined by ``sep``, with a sentinel for NULL.

    Timestamps and doubles are cast to text explicitly, so equal values give
    equal keys and the sentinel keeps NULL apart from any real text.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
